"""Writers: partitioned Parquet, named tables, registration and forecast history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def partitioned_sink(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "overwrite") -> None:
    """Writes Parquet partitioned by ``partition_by``.

    A rebalance on the partition columns gives each partition value few files,
    and adaptive execution splits a hot value over several tasks.
    """
    (df.hint("rebalance", *partition_by).write.mode(mode)
     .partitionBy(*partition_by).parquet(path))


def parquet_export(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes an unpartitioned Parquet dataset."""
    df.write.mode(mode).parquet(path)


def table_sink(df: DataFrame, name: str, path: str, mode: str = "overwrite",
               partition_by: Sequence[str] = ()) -> None:
    """Saves ``df`` as the named table stored at ``path``; ``mode="error"`` refuses to replace it."""
    writer = df.write.mode(mode).format("parquet").option("path", path)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
        writer = df.write.mode(mode).format("parquet").option("path", path).partitionBy(*partition_by)
    writer.saveAsTable(name)


def register_table(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> DataFrame:
    """Drops the catalog entry ``name`` and recreates it over the files at ``path``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def reset_table(source: DataFrame, name: str, path: str) -> None:
    """Replaces a working table with a fresh copy of ``source``."""
    table_sink(source, name, path, "overwrite")


def namespace_setup(spark: SparkSession, name: str, location: str | None = None,
                    comment: str | None = None) -> DataFrame:
    """Creates a schema if absent, selects it and describes it."""
    ddl = f"CREATE SCHEMA IF NOT EXISTS {name}"
    if comment:
        ddl += " COMMENT '" + comment.replace("'", "''") + "'"
    if location:
        ddl += f" LOCATION '{location}'"
    spark.sql(ddl)
    spark.sql(f"USE {name}")
    return spark.sql(f"DESCRIBE SCHEMA EXTENDED {name}")


def forecast_history_sink(df: DataFrame, path: str, partition_col: str = "training_date",
                          days: Sequence[str] = ()) -> None:
    """Stores forecasts by ``partition_col``: partitions present in ``df`` are replaced,
    every other stored partition stays, so a rerun never duplicates.

    ``days`` lists the days this run replaces. Each gets one row without values besides
    its forecasts, so a day that has none any more loses its old ones; ``stored_history``
    leaves these rows out.
    """
    if days:
        marks = df.sparkSession.createDataFrame([(str(d),) for d in days], "d string").select(
            F.col("d").cast("date").alias(partition_col))
        df = df.unionByName(marks, allowMissingColumns=True)
    (df.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def stored_history(spark: SparkSession, path: str, days: Sequence[str], time: str = "ds",
                   partition_col: str = "training_date") -> DataFrame:
    """The stored forecasts of ``days``."""
    return spark.read.parquet(path).filter(
        F.col(partition_col).isin(*[F.lit(str(d)).cast("date") for d in days]) & F.col(time).isNotNull())
