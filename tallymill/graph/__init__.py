"""Iterative graph algorithms over ``(src, dst)`` edges. A null ``dst`` declares a page without adding an edge.

Each function runs its iterations eagerly and returns a result backed by checkpoints.
"""

import sys

from pyspark import cloudpickle

# Pickle the block-processing code by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
