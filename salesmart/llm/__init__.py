"""Operators that prepare text and embeddings for training language models.

Each module holds one operator working on DataFrames, and one job of
``(spark, root)`` that applies it to a whole table below ``root``.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so it
# needs to be installed only where jobs are started.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
