"""Operators that prepare a text corpus for training a language model.

Each operator takes DataFrames and returns a DataFrame. It reads only the columns named in its
docstring, so other columns may have any name. Columns listed in ``keep`` are passed through to the
output, unless a result column of the same name replaces them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
