"""Sales profiles: split summary, totals by period and seasonal profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.calendar import weekday_sat0


def split_summary(df: DataFrame, time: str, cutoff: str) -> DataFrame:
    """Latest date, row counts either side of the cutoff and the training share in percent."""
    t = F.col(time)
    c = F.to_date(F.lit(cutoff))
    agg = df.agg(F.max(t).alias("max_date"),
                 F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(t < c).alias("train_rows"),
                 F.count_if(t >= c).alias("test_rows"))
    return agg.select("max_date", "total_rows", "train_rows", "test_rows",
                      F.try_divide(F.col("train_rows") * F.lit(100.0), F.col("total_rows")).alias("train_pct"))


def distinct_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys).distinct()


def yearly_totals(df: DataFrame, time: str, value: str) -> DataFrame:
    return (df.groupBy(F.year(time).cast("int").alias("year"))
            .agg(F.sum(value).cast("bigint").alias("total")))


def monthly_totals(df: DataFrame, time: str, value: str) -> DataFrame:
    return (df.groupBy(F.trunc(time, "MM").alias("month"))
            .agg(F.sum(value).cast("bigint").alias("total")))


def weekday_profile(df: DataFrame, time: str, value: str) -> DataFrame:
    """Totals per day, then their mean per (year, weekday), Saturday being weekday 0.

    Days whose values are all NULL have no total and are skipped.
    """
    daily = (df.groupBy(F.col(time).alias("_d")).agg(F.sum(value).alias("_total"))
             .filter(F.col("_total").isNotNull()))
    return (daily.groupBy(F.year("_d").cast("int").alias("year"), weekday_sat0("_d").alias("weekday"))
            .agg(F.avg(F.col("_total").cast("double")).alias("avg_total")))


def month_profile(df: DataFrame, time: str, value: str, by: Sequence[str]) -> DataFrame:
    """Sums per (calendar month, by), then the mean of those per (by, month of year)."""
    monthly = (df.groupBy(*by, F.trunc(time, "MM").alias("_m")).agg(F.sum(value).alias("_total"))
               .filter(F.col("_total").isNotNull()))
    return (monthly.groupBy(*by, F.month("_m").cast("int").alias("month"))
            .agg(F.avg(F.col("_total").cast("double")).alias("avg_total")))


def ordered_series(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.orderBy(*by)


def preview(df: DataFrame, n: int, by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``by`` order: a top-n, so only n rows per task leave the map side."""
    return df.orderBy(*by).limit(n)


def stack_results(*dfs: DataFrame) -> DataFrame:
    """Concatenates results by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
