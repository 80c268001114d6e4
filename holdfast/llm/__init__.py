"""Text corpus preparation for language-model training: filtering, deduplication, tokenization and packing."""

import sys

from pyspark import cloudpickle

from holdfast import errors

# Pickle the array kernels by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
