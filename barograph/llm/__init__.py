"""Text corpus preprocessing for language model training.

Each operator has its own module and takes and returns DataFrames; ``jobs`` applies them to a
directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
