"""Operators that prepare text for training language models. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies (NumPy, Arrow, etc.) installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
