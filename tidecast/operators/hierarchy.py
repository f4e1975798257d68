"""Top-down hierarchy: parent series, child shares and allocation of parent forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate_series(df: DataFrame, parent_keys: Sequence[str], time: str, value: str,
                     count_as: str | None = "n_children") -> DataFrame:
    """Sums child rows to one row per parent and day; NULL when every child value is NULL."""
    aggs = [F.sum(value).cast("bigint").alias(value)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*parent_keys, time).agg(*aggs)


def share_of_parent(df: DataFrame, keys: Sequence[str], parent_keys: Sequence[str], value: str,
                    child_total: str = "child_total", parent_total: str = "parent_total",
                    ratio: str = "ratio") -> DataFrame:
    """Each child's share of its parent's total over the whole input.

    Child totals and parent totals are both partial aggregates, and the parent
    total is joined back on the parent key, so a parent with very many
    children is never gathered into one task (a hot parent key is a skewed
    join, which adaptive execution splits).
    """
    child = df.groupBy(*keys).agg(F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(child_total))
    parent = child.groupBy(*parent_keys).agg(F.sum(child_total).cast("bigint").alias(parent_total))
    return (child.join(parent, list(parent_keys), "inner")
            .select(*keys, child_total, parent_total)
            .withColumn(ratio, F.try_divide(F.col(child_total).cast("double"), F.col(parent_total))))


def allocate_forecast(parent_fc: DataFrame, shares: DataFrame, on: Sequence[str],
                      value: str = "yhat", ratio: str = "ratio", how: str = "full") -> DataFrame:
    """Joins parent forecasts to child shares and scales the forecast by the share.

    ``how="full"`` keeps parents without shares and children without a forecast;
    ``how="inner"`` keeps only matched pairs.
    """
    joined = parent_fc.join(shares, list(on), how)
    return joined.withColumn(value, F.col(value) * F.col(ratio))


def forecast_overview(actuals: DataFrame, fine: DataFrame, allocated: DataFrame,
                      keys: Sequence[str], time: str = "date") -> DataFrame:
    """Actuals beside the fine and the allocated forecast, with their differences."""
    a = actuals.select(*keys, time, "y")
    f = fine.select(*keys, F.col("ds").alias(time), "yhat", "yhat_lower", "yhat_upper")
    g = allocated.select(*keys, F.col("ds").alias(time), F.col("yhat").alias("yhat_agg"))
    out = a.join(f, [*keys, time], "inner").join(g, [*keys, time], "inner")
    return out.select(time, *keys, "y", "yhat", "yhat_lower", "yhat_upper", "yhat_agg",
                      (F.col("yhat") - F.col("yhat_agg")).alias("pred_diff"),
                      (F.col("y") - F.col("yhat")).alias("miss"),
                      (F.col("y") - F.col("yhat_agg")).alias("agg_miss"))
