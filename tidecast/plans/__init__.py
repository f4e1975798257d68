"""End-to-end jobs over the Parquet tables of a data folder.

Every job takes ``(spark, data_dir)`` and keyword parameters, reads the tables
it needs from ``data_dir``, writes the tables its workflow calls for under
``out_dir`` (default: the session's warehouse folder) and returns its result
as a DataFrame. SQL constants beside the jobs state the same result for DuckDB
over views named like the tables; the tests compare the two.
"""
