"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# tasks carry the code they run, so that executors need no installed package
cloudpickle.register_pickle_by_value(sys.modules[__name__])
