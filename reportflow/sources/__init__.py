"""Readers and writers for input tables, stored results, files and workbooks."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
