"""Preparation of text corpora for language-model training, on Spark.

Each module holds one operator with its own general interface; ``jobs`` applies
them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Tasks get the functions of this package themselves, not their import path, so
# executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
