"""Clustering of very large point tables on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so they ship with task closures and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
