"""Selecting, splitting and reshaping panels of daily series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.calendar import days_since_epoch


def holdout_split(df: DataFrame, time: str, cutoff: str, label: str = "split") -> DataFrame:
    """Labels rows 'train' (time < cutoff) or 'test' (time >= cutoff); a NULL time is in neither."""
    t = F.col(time)
    return df.filter(t.isNotNull()).withColumn(
        label, F.when(t < F.to_date(F.lit(cutoff)), "train").otherwise("test"))


def train_rows(df: DataFrame, time: str, cutoff: str) -> DataFrame:
    return df.filter(F.col(time) < F.to_date(F.lit(cutoff)))


def test_rows(df: DataFrame, time: str, cutoff: str) -> DataFrame:
    return df.filter(F.col(time) >= F.to_date(F.lit(cutoff)))


def series_slice(df: DataFrame, **equals) -> DataFrame:
    """Equality filter on one or more columns, pushed down to the scan."""
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.filter(cond)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drops rows missing any column, or any of ``subset``."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def to_series(df: DataFrame, keys: Sequence[str], time: str, value: str, **tags) -> DataFrame:
    """Renames to ``ds`` and ``y``, keeps the key columns and adds constant tags."""
    cols = [F.col(k) for k in keys] + [F.col(time).alias("ds"), F.col(value).alias("y")]
    cols += [F.lit(v).alias(k) for k, v in tags.items()]
    return df.select(*cols)


def gap_days(df: DataFrame, keys: Sequence[str], time: str, out: str = "missing_date") -> DataFrame:
    """Per series, every day strictly between its first and last day with no row.

    Consecutive present days are paired with ``lead`` inside each series, and
    only the holes are expanded, so the work is proportional to the gaps, not
    to the calendar.
    """
    from pyspark.sql import Window
    days = df.select(*keys, F.col(time).alias("_d")).dropDuplicates()
    w = Window.partitionBy(*keys).orderBy("_d")
    nxt = days.withColumn("_next", F.lead("_d").over(w))
    holes = nxt.filter(F.datediff("_next", "_d") > 1)
    return holes.select(*keys, F.explode(F.sequence(F.date_add("_d", 1), F.date_sub("_next", 1))).alias(out))


def with_day_number(df: DataFrame, time: str, out: str = "t") -> DataFrame:
    return df.withColumn(out, days_since_epoch(time))
