"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
