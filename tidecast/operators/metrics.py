"""Forecast error and interval coverage, per series, per origin or overall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.sources.tables import nan_to_null

FORECAST_VALUES = ("yhat", "yhat_lower", "yhat_upper")


def clean_forecasts(fc: DataFrame, values: Sequence[str] = FORECAST_VALUES) -> DataFrame:
    """Stored forecasts with repeated identical rows counted once and NaN read as NULL."""
    return nan_to_null(fc.dropDuplicates(), [v for v in values if v in fc.columns])


def attach_actuals(forecasts: DataFrame, actuals: DataFrame, keys: Sequence[str],
                   time: str = "date", value: str = "sales", y: str = "y") -> DataFrame:
    """Inner join of forecasts to actuals on the keys and ``ds = time``, adding ``y``."""
    a = actuals.select(*keys, F.col(time).alias("ds"), F.col(value).alias(y))
    return forecasts.join(a, [*keys, "ds"], "inner")


def _inside(y: Column) -> Column:
    return (F.col("yhat_lower") < y) & (y < F.col("yhat_upper"))


def _below(y: Column) -> Column:
    return y < F.col("yhat_upper")


def point_metrics(pairs: DataFrame, keys: Sequence[str], model: str | None = None,
                  y: str = "y", yhat: str = "yhat", count_as: str | None = None) -> DataFrame:
    """Per group over pairs with both values: mse, rmse and mae (and the pair count)."""
    e = F.col(y) - F.col(yhat)
    scored = pairs.filter(F.col(y).isNotNull() & F.col(yhat).isNotNull())
    aggs = []
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    aggs += [F.avg(e * e).alias("mse"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae")]
    out = scored.groupBy(*keys).agg(*aggs)
    return out.withColumn("model", F.lit(model)) if model is not None else out


def interval_metrics(pairs: DataFrame, keys: Sequence[str], model: str | None = None,
                     y: str = "y", yhat: str = "yhat", count_as: str | None = None) -> DataFrame:
    """Point metrics over pairs with a forecast, plus interval coverage over all pairs.

    ``accuracy`` is the share with lower < y < upper and ``stocked`` the share with
    y < upper; bounds are strict and a NULL comparison counts as a miss.
    """
    yc = F.col(y)
    e = F.when(F.col(yhat).isNotNull(), yc - F.col(yhat))
    scored = pairs.filter(yc.isNotNull())
    aggs = []
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    aggs += [F.avg(e * e).alias("mse"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
             (F.count_if(_inside(yc)) / F.count(F.lit(1))).alias("accuracy"),
             (F.count_if(_below(yc)) / F.count(F.lit(1))).alias("stocked")]
    out = scored.groupBy(*keys).agg(*aggs)
    return out.withColumn("model", F.lit(model)) if model is not None else out


def coverage(pairs: DataFrame, by: Sequence[str] = (), y: str = "y", yhat: str = "yhat",
             with_mae: bool = False) -> DataFrame:
    """Pair count, accuracy and stocked shares (NULL when there are no pairs), optionally mae."""
    yc = F.col(y)
    n = F.count(F.lit(1))
    aggs = [n.alias("n"),
            F.try_divide(F.count_if(_inside(yc)).cast("double"), n).alias("accuracy"),
            F.try_divide(F.count_if(_below(yc)).cast("double"), n).alias("stocked")]
    if with_mae:
        aggs.append(F.avg(F.abs(yc - F.col(yhat))).alias("mae"))
    scored = pairs.filter(yc.isNotNull())
    return scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)


def overall_coverage(pairs: DataFrame, y: str = "y") -> DataFrame:
    """Pair count, accuracy and stocked shares over all pairs; both NULL without pairs."""
    return coverage(pairs, (), y)


def select_best_model(metrics: DataFrame, keys: Sequence[str], metric: str = "rmse",
                      model: str = "model") -> DataFrame:
    """Per group the candidate with the lowest metric; ties go by model name ascending.

    Groups hold one row per candidate model, so the window partitions stay small.
    """
    ranked = metrics.filter(F.col(metric).isNotNull())
    w = Window.partitionBy(*keys).orderBy(F.col(metric).asc(), F.col(model).asc())
    return ranked.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")
