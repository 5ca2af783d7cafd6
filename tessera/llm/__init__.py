"""Operators that prepare text and vectors for training language models."""

import sys

from pyspark import cloudpickle

# Tasks carry the code of this package, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
