"""Preparing text collections for language-model training.

Each module holds one operator over a table of documents (or embeddings) and returns a DataFrame:
duplicates (``chunk_dedup``, ``line_dedup``, ``simhash``), filters (``quality``, ``toxicity``,
``secret_scan``), layout of the training set (``mixing``, ``packing``, ``sharding``) and exact
nearest-neighbour search over binary codes (``hamming_search``).  ``jobs`` binds them to stored tables.
"""

import sys

from pyspark import cloudpickle

# Functions travel with their tasks, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
