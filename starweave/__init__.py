"""Starweave: rating prediction on Spark, from raw rating files to a blended submission."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task functions by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
