"""Convert Parquet uploads to JSON Lines on Spark and track the conversion jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so that executors need PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
