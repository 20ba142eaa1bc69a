"""Machine-learning stages, forecasters and a trading policy built on the indicators."""
