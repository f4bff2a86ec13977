"""NumPy and Arrow kernels for the corpus operators. Each processes one bounded chunk of rows.

These modules import nothing from the library except other task modules, and are pickled by value
with each task, so the library does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
