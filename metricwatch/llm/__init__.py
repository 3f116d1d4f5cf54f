"""Preparation of text corpora for language-model training: cleaning, de-duplication, mixing, tokenising, search."""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry this package's code, so workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
