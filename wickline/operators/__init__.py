"""DataFrame-to-DataFrame transformations, which chain with ``DataFrame.transform``."""
