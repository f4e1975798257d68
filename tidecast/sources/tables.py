"""Reading the input tables of a data folder, and small literal tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def csv_scan(spark: SparkSession, path: str, schema: str, header: bool = True) -> DataFrame:
    """A CSV file or folder with a header, read with a declared DDL schema (no inference)."""
    return spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE").csv(path)


def inline_table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """A small table from literal rows, such as a portfolio typed in by hand."""
    return spark.createDataFrame(list(rows), schema)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table or temporary view by name."""
    return spark.table(name)


def timeseries_scan(spark: SparkSession, path: str, time_col: str, fmt: str | None = None) -> DataFrame:
    """A Parquet dataset whose ``time_col`` is typed as a timestamp without time zone."""
    df = spark.read.parquet(path)
    col = F.col(time_col)
    typed = F.to_timestamp_ntz(col, F.lit(fmt)) if fmt else col.cast("timestamp_ntz")
    return df.withColumn(time_col, typed)


def nan_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Missing is NULL: turn floating-point NaN into NULL in ``cols``."""
    for c in cols:
        df = df.withColumn(c, F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(F.col(c)))
    return df
