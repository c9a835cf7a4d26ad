"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames; ``queries`` holds one function
per job taking ``(spark, data_dir)``.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job: executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
