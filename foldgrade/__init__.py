"""Grade predicted protein structures on Spark, from raw submissions to quality classes."""

import sys

from pyspark import cloudpickle

# Pickle the array kernels by value so they ship with each task. Executors need NumPy and PyArrow,
# but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
