"""tripflow: Spark jobs that load raw taxi-trip deliveries into a stored trip table
and answer the trip dashboard's report queries over it.

The package is a set of plain functions from DataFrames (or paths) to DataFrames.
Every function takes the caller's SparkSession or DataFrame; none collects trip rows
to the Spark driver.
"""

from tripflow.operators.filters import Filters

__all__ = ["Filters"]
