"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` and ignore all other columns, regardless of
name. Spark handles all partitioning and shuffling; tasks process bounded Arrow batches with NumPy.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
