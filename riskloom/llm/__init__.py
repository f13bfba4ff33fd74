"""Operators that prepare text corpora for training language models. Nothing else in the library imports them.

Operators that add columns preserve all input columns, except that an output column overwrites one with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
