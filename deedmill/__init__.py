"""Spark jobs that turn property-deed listings and PDF extracts into tables."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run inside tasks by value, so the package does not need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
