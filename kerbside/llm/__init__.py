"""Text corpus preprocessing for language-model training.

The operators take DataFrames with the columns ``doc_id`` and ``text`` (or ``vec_id`` and
``embedding``). Spark handles partitioning and shuffling; each task processes batches of a few
megabytes as Arrow and NumPy arrays.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
