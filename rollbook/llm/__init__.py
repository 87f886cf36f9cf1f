"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
