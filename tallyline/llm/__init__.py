"""Text corpus preparation for language model training: filtering, deduplication, mixing and sharding."""

import sys

from pyspark import cloudpickle

# Pickle functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
