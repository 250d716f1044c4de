"""Build labelled, scored and validated fault detection datasets from sensor histories with Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
