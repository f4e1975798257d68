"""Features of a series' own past, as it was known on each day.

A figure has two dates: the day it is about and the moment it arrived. While it is the newest figure for its
day, it can be seen from the day after its arrival until the day after the next one's. Within that span it
feeds the days at fixed lags, and the mean of the days before from the day it enters the window to the day
it leaves. So every figure is turned into a few changes, and one running sum per series gives all means; no
series is joined with itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.calendar import utc_day

LAGS = (7, 364)
MEAN_DAYS = 28


def known_spans(raw: DataFrame, keys: Sequence[str], time: str, value: str, arrival: str) -> DataFrame:
    """Each distinct figure with the days on which it was the newest known: ``_from`` up to but not ``_until``.

    Figures for one key, day and moment of arrival are copies and count once. One that a later arrival of
    the same day replaced was never seen and is left out; the newest figure has no ``_until``.
    """
    figures = raw.groupBy(*keys, time, arrival).agg(F.max(value).alias(value))
    versions = Window.partitionBy(*keys, time).orderBy(arrival)
    return (figures.repartition(*keys)
            .withColumn("_from", F.date_add(utc_day(arrival), 1))
            .withColumn("_until", F.date_add(utc_day(F.lead(arrival).over(versions)), 1))
            .filter(F.col("_until").isNull() | (F.col("_from") < F.col("_until"))))


def point_in_time_features(raw: DataFrame, keys: Sequence[str], time: str, value: str, arrival: str,
                           before: str | Column, lags: Sequence[int] = LAGS, mean_days: int = MEAN_DAYS) -> DataFrame:
    """A training row for each current record dated before ``before``, with what was known at its day's start.

    Columns: time, keys, ``<value>_lag_<n>`` for each lag, ``mean_<n>`` and ``days_<n>`` over the figures known for the
    ``mean_days`` days before, and ``label``, the current figure. Days without a known figure do not count. A record
    that arrives on or after a day never changes the features of that day's row.
    """
    spans = known_spans(raw.filter(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in [*keys, time]))), keys, time, value, arrival)
    day, figure = F.col(time), F.col(value)

    def change(at: Column, **parts: Column) -> Column:
        """What happens to a series on day ``at``."""
        filled = {"total": F.lit(0), "days": F.lit(0), "label": None, "is_row": F.lit(False), **dict.fromkeys(map(_lag, lags)),
                  **parts}
        kinds = {"total": "bigint", "days": "bigint", "is_row": "boolean"}
        return F.struct(at.alias(time), *[(F.lit(None) if c is None else c).cast(kinds.get(n, kind)).alias(n)
                                          for n, c in filled.items()])

    def seen_on(at: Column) -> Column:
        return (F.col("_from") <= at) & (F.col("_until").isNull() | (at < F.col("_until")))

    kind = raw.schema[value].dataType.simpleString()
    enters = F.greatest(F.date_add(day, 1), F.col("_from"))
    leaves = F.least(F.date_add(day, mean_days + 1), F.col("_until"))  # ignores a missing end
    counts = figure.isNotNull() & (enters < leaves)
    changes = F.array(
        F.when(F.col("_until").isNull() & (day < F.lit(before).cast("date")), change(day, label=figure, is_row=F.lit(True))),
        F.when(counts, change(enters, total=figure, days=F.lit(1))),
        F.when(counts, change(leaves, total=-figure, days=F.lit(-1))),
        *[F.when(figure.isNotNull() & seen_on(F.date_add(day, n)), change(F.date_add(day, n), **{_lag(n): figure})) for n in lags])
    by_day = spans.select(*keys, F.inline(F.filter(changes, lambda c: c.isNotNull()))).groupBy(*keys, time).agg(
        F.sum("total").alias("total"), F.sum("days").alias("days"), F.max("label").alias("label"),
        F.max("is_row").alias("is_row"), *[F.max(_lag(n)).alias(_lag(n)) for n in lags])
    upto = Window.partitionBy(*keys).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    known = by_day.withColumn("total", F.sum("total").over(upto)).withColumn("days", F.sum("days").over(upto)).filter("is_row")
    return known.select(time, *keys, *[F.col(_lag(n)).alias(f"{value}_{_lag(n)}") for n in lags],
                        F.try_divide("total", "days").alias(f"mean_{mean_days}"), F.col("days").alias(f"days_{mean_days}"), "label")


def _lag(days: int) -> str:
    return f"lag_{days}"
