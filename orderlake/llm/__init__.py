"""Operators for preparing training text, vectors and web pages at scale.

Each module holds one operator over DataFrames and the query that applies it
to a stored table. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so the executors
# need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
