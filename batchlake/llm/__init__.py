"""Operators that turn a document corpus into training data.

Each module holds one operator with its own general interface; ``queries`` applies
them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Executors get the functions of this package with each job, so it needn't be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
