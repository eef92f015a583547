"""Operators that prepare text for language-model training.

Functions that run in Python workers are shipped by value, so executors need
no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
