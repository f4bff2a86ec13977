"""Python functions that process Arrow batches inside Spark tasks.

These modules import nothing from the rest of the library and are pickled by value with each task,
so executors need only PyArrow and NumPy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
