"""kerbside: a PySpark toolkit for a vehicle-test warehouse.

It loads Parquet and CSV data into catalog tables, reports on them, keeps the
vehicle register current from its change feed, ingests raw delivered test
files, and answers the analytic questions asked of the register and its tests.
Every job is a lazy Spark DataFrame plan; Spark does all planning and execution.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors (pandas and Arrow UDFs, user-defined sources,
# sinks and operators) are shipped by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["config", "sources", "functions", "operators", "plans", "streaming", "warehouse"]
