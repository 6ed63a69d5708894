"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. See `README.md` in this directory for usage.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
