"""Preparation of text corpora for training language models: filtering, deduplication and packing.

Documents are rows with ``doc_id`` and ``text`` columns. Multi-pass operators checkpoint their
intermediate results under ``spark.checkpoint.dir``, so they trigger Spark jobs eagerly.
"""

from wickline.cluster import pickle_module_by_value

pickle_module_by_value(__name__)
