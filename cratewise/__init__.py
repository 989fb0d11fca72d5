"""Spark jobs for a beverage distributor's star schema.

The package generates synthetic data at any scale, injects known data quality defects, detects and
repairs them, and computes sales, outlet, promotion and demand analytics.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
