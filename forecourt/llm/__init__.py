"""Text preprocessing operators for language model training. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# This package is pickled by value and shipped to executors, so its task code must not call the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
