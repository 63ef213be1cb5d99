"""Text corpus preparation for language model training.

Unless documented otherwise, an operator reads only `doc_id` and `text`, ignores all other columns
regardless of their names, treats null text as empty, and returns no rows for an empty table.

Task code is pickled by value, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
