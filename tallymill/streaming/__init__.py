"""Structured Streaming jobs that incrementally update a table as deliveries arrive.

Records in these feeds can arrive months late and must still be counted, so no job sets a watermark.
"""

import sys

from pyspark import cloudpickle

# Pickle the state update code by value, so executors need pandas and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
