"""tidecast: Spark-native demand forecasting and market-risk analytics.

Operators are functions over Spark DataFrames with the key, time and value
columns as parameters. Jobs in ``tidecast.plans`` read the Parquet tables of a
data folder and run the operators end to end.
"""

__version__ = "0.1.0"
