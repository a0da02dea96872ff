"""Learner retention analytics on Spark: dropout risk, course similarity and recommendations."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors need
# NumPy, pandas and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
