"""NumPy routines that run on executors, each on one bounded group such as a single series.

They import nothing else from this library and are pickled by value, so executors need only NumPy
and pandas.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
