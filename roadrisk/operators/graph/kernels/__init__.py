"""NumPy and Arrow kernels that each task runs on a subgraph of bounded size.

These modules are pickled by value, so executors need NumPy and Arrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
