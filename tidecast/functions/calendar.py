"""Calendar expressions over DATE columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = "1970-01-01"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_since_epoch(c: str | Column) -> Column:
    """Whole days since 1970-01-01 as a BIGINT."""
    return F.unix_date(col_of(c)).cast("bigint")


def weekday_sat0(c: str | Column) -> Column:
    """Weekday numbered Saturday 0, Sunday 1, Monday 2, ..., Friday 6."""
    return (F.dayofweek(col_of(c)) % 7).cast("int")


def weekday_mon0(c: str | Column) -> Column:
    """Weekday numbered Monday 0 ... Sunday 6."""
    return ((F.dayofweek(col_of(c)) + 5) % 7).cast("int")


def is_business_day(c: str | Column) -> Column:
    """Monday to Friday."""
    return weekday_mon0(c) < 5


def utc_day(ts: str | Column) -> Column:
    """Calendar day of a timestamp instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))


def calendar_columns(df: DataFrame, time: str) -> DataFrame:
    """Adds year, month, month_start, weekday (Saturday 0) and ISO date text."""
    t = F.col(time)
    return df.select("*",
                     F.year(t).alias("year"),
                     F.month(t).alias("month"),
                     F.trunc(t, "MM").alias("month_start"),
                     weekday_sat0(t).alias("weekday"),
                     F.date_format(t, "yyyy-MM-dd").alias("date_text"))


def day_range(start: str | Column, end_exclusive: str | Column) -> Column:
    """Array of the days in [start, end); empty when end <= start."""
    s, e = col_of(start), col_of(end_exclusive)
    return F.when(s < e, F.sequence(s, F.date_sub(e, 1))).otherwise(F.array().cast("array<date>"))


def date_spine(bounds: DataFrame, start: str, end: str, out: str = "ds",
               business: bool = False) -> DataFrame:
    """One row per input row and day in [start, end), optionally Monday to Friday only."""
    spine = bounds.select("*", F.explode(day_range(start, end)).alias(out))
    if business:
        spine = spine.filter(is_business_day(out))
    return spine
