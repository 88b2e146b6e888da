"""Operators that prepare a text corpus for language model training. See this package's README.md.

Text operators take a DataFrame with ``doc_id`` and ``text`` columns. Spark handles partitioning and
shuffling, and each task processes its rows as NumPy arrays, one size-bounded block at a time.
"""

import sys

from pyspark import cloudpickle

# Serialize kernels and models with the plan, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
