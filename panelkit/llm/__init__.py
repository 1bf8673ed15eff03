"""Operators that prepare text corpora for training language models.

Each module holds one operator over plain DataFrames; ``queries`` applies them to the corpus tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job that uses them, so the package
# need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
