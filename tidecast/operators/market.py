"""Quotes: business-day alignment, log returns and factor tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.calendar import is_business_day

QUOTE_VALUES = ("open", "high", "low", "close", "volume")


def business_day_fill(df: DataFrame, keys: Sequence[str] = ("ticker",), time: str = "date",
                      values: Sequence[str] = QUOTE_VALUES) -> DataFrame:
    """Backward as-of fill onto Monday-Friday days.

    For each business day from a key's first to its last row, the whole row
    with the latest date on or before that day is copied: weekend rows can
    fill a Monday, NULLs inside a copied row stay, holidays are ignored. Each
    row owns the days up to the next row of its key (``lead``), so the fill is
    one window per key and an ``explode``, with no join against a calendar.
    """
    w = Window.partitionBy(*keys).orderBy(time)
    nxt = F.lead(time).over(w)
    owned = df.select(*keys, time, *values, nxt.alias("_next"))
    last = F.coalesce(F.date_sub(F.col("_next"), 1), F.col(time))
    days = owned.select(*keys, *values, F.explode(F.sequence(F.col(time), last)).alias(time))
    return days.filter(is_business_day(time)).select(*keys, time, *values)


def ratio_log(cur: Column, prev: Column) -> Column:
    """ln(cur / prev), NULL when the ratio is undefined or not positive."""
    ratio = F.try_divide(cur, prev)
    return F.when(ratio > 0, F.ln(ratio))


def log_returns(df: DataFrame, keys: Sequence[str], time: str, price: str, out: str = "return",
                first_value: float | None = 0.0) -> DataFrame:
    """Drops rows with a NULL price, then ``ln(price / previous price)`` per key.

    The first row of each key gets ``first_value`` (0.0; None gives NULL).
    """
    w = Window.partitionBy(*keys).orderBy(time)
    rows = df.filter(F.col(price).isNotNull())
    prev = F.lag(price).over(w)
    ret = F.when(prev.isNull(), F.lit(first_value).cast("double")).otherwise(ratio_log(F.col(price), prev))
    return rows.withColumn(out, ret)


def observed_returns(quotes: DataFrame, keys: Sequence[str] = ("ticker",), time: str = "date",
                     price: str = "close", out: str = "r") -> DataFrame:
    """Defined log returns only: the first row and undefined ratios give no return."""
    rets = log_returns(quotes.select(*keys, time, price), keys, time, price, out, first_value=None)
    return rets.filter(F.col(out).isNotNull()).select(*keys, time, out)


def factor_returns(filled: DataFrame, key: str = "ticker", time: str = "date", price: str = "close",
                   inverted: bool = False, out: str = "return") -> DataFrame:
    """Log return of every key on the shared calendar (the union of filled days).

    One row per key and calendar day; the return is NULL on the first calendar
    day, when the key has no filled row on that day or the one before, or when
    a close is NULL or the ratio not positive. ``inverted`` gives
    ``ln(previous / current)``. The calendar's bounds are a one-row aggregate;
    each key then walks the days between them and keeps the calendar days
    (an equi-join), so no key pairs are formed.
    """
    calendar = filled.select(time).distinct()
    bounds = filled.agg(F.min(time).alias("lo"), F.max(time).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return filled.select(time, key, F.lit(None).cast("double").alias(out)).limit(0)
    keys = filled.select(key).distinct()
    days = keys.select(key, F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))).alias(time))
    grid = days.join(calendar, time, "left_semi")
    w_cal = Window.partitionBy(key).orderBy(time)
    joined = grid.join(filled.select(key, time, price), [key, time], "left")
    prev = F.lag(price).over(w_cal)
    ret = ratio_log(prev, F.col(price)) if inverted else ratio_log(F.col(price), prev)
    return joined.select(time, key, ret.alias(out))


def restrict_to_calendar(df: DataFrame, calendar: DataFrame, time: str = "date") -> DataFrame:
    """Keeps rows whose day is in the calendar (a semi-join on the day)."""
    cal = calendar.select(F.col(time).cast("date").alias(time)).distinct()
    return df.join(cal, df[time].cast("date") == cal[time], "left_semi")


def factor_matrix(filled: DataFrame, names: Sequence[str], key: str = "ticker", time: str = "date",
                  value: str = "close") -> DataFrame:
    """Wide table for display: one row per day, one column per name, from the long form."""
    return filled.groupBy(time).pivot(key, list(names)).agg(F.first(value)).orderBy(time)
