"""Operators that prepare text corpora for training language models.

Every operator is a function from DataFrames to a DataFrame; ``queries.py``
applies them to whole tables.  Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Executors get the functions of this package with each task, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
