"""Append-only history tables versioned by a load number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_as_of(df: DataFrame, load_id: int | None = None, version_col: str = "load_id") -> DataFrame:
    """The table as of load ``load_id`` (every load up to it); all loads by default."""
    if load_id is None:
        return df
    return df.filter(F.col(version_col) <= F.lit(load_id))


def latest_load(df: DataFrame, version_col: str = "load_id") -> DataFrame:
    """One row with the latest load number of the table."""
    return df.agg(F.max(version_col).alias(version_col))
