"""Spark operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Task functions travel by value, so executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
