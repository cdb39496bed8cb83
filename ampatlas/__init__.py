"""Demand, supply and expansion analytics for electric-vehicle charging networks on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
