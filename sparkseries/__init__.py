"""Spark-native store and operators for large collections of numeric time series.

Every operator is a function from DataFrames to DataFrames that handles all
series of a batch in one Spark job.  Jobs in :mod:`sparkseries.plans` read the
store's tables from a folder, run the operators and write their results.
"""

__version__ = "0.1.0"
