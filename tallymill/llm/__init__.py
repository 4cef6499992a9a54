"""Operators that prepare text corpora for training language models. Nothing else in the library imports them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task. Executors need numpy and pyarrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
