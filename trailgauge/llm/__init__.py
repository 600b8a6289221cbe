"""Text corpus preparation for language model training: scoring, filtering, deduplication, tokenization and sharding.

Spark handles partitioning and shuffles, and NumPy does the computation inside tasks on batches of bounded size. Nothing
else in the library imports this subpackage. See README.md in this directory for a description of the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the numerical libraries but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
