"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. ``jobs`` applies each operator to a whole
table; ``documents`` defines the edge-case handling shared by all operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need NumPy, PyArrow and zstandard installed, but not
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
