"""Operators that turn a corpus into training data. Nothing outside this subpackage depends on it."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so its code ships with task closures and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
