"""Operators that prepare text corpora for training language models.

Spark handles partitioning, joins and aggregation; within each task, NumPy and Arrow process batches of
a few megabytes. Unless otherwise documented, a document is a row with an integer ``doc_id`` and a
``text`` column, null text is treated as empty, and an empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
