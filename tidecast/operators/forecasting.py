"""Model-agnostic forecasting steps: top-down allocation and rolling-origin backtests.

A model is named: ``"seasonal_index"`` (closed form, fitted from cell
statistics) or ``"trend_seasonal"`` (per-series trend times seasonality,
fitted in parallel). Each provides a forecast and an efficient backtest that
reads the history once for all origins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.operators import seasonal_index as si
from tidecast.operators import trend_seasonal as ts
from tidecast.operators.hierarchy import aggregate_series, share_of_parent

MODELS = ("seasonal_index", "trend_seasonal")


def forecast(df: DataFrame, keys: Sequence[str], time: str, value: str, horizon: int = 30,
             model: str = "seasonal_index") -> DataFrame:
    """``horizon`` days per series after its last row: keys, ds, yhat, yhat_lower, yhat_upper."""
    if model == "seasonal_index":
        return si.forecast_seasonal_index(df, keys, time, value, horizon)
    if model == "trend_seasonal":
        return ts.forecast_trend_seasonal(df, keys, time, value, horizon)
    raise ValueError(f"unknown model {model!r}; choose one of {MODELS}")


def rolling_backtest(df: DataFrame, keys: Sequence[str], time: str, value: str, origins: Sequence[str],
                     horizon: int = 1, model: str = "seasonal_index",
                     origin_col: str = "training_date") -> DataFrame:
    """For each origin, refits every series on rows dated on or before it and forecasts
    the ``horizon`` days after the origin (counted from the origin, not from the
    series' last row), tagged with ``origin_col``."""
    if model == "seasonal_index":
        return si.seasonal_index_backtest(df, keys, time, value, origins, horizon, origin_col=origin_col)
    if model == "trend_seasonal":
        fitted = ts.fit_trend_seasonal_origins(df, keys, time, value, origins, origin_col)
        return ts.forecast_from_trend_model(fitted, keys, horizon, start=F.date_add(F.col(origin_col), 1),
                                            extra=[origin_col])
    raise ValueError(f"unknown model {model!r}; choose one of {MODELS}")


def forecast_top_down(df: DataFrame, keys: Sequence[str], parent_keys: Sequence[str], time: str, value: str,
                      horizon: int = 30, model: str = "seasonal_index") -> DataFrame:
    """Forecasts each parent's total and allocates it to children by their share of
    the parent's total over ``df``; children of a parent without a forecast get none."""
    rows = df.filter(F.col(value).isNotNull())
    parents = aggregate_series(rows, parent_keys, time, value, count_as=None)
    parent_fc = forecast(parents, parent_keys, time, value, horizon, model)
    shares = share_of_parent(rows, keys, parent_keys, value).select(*keys, "ratio")
    out = parent_fc.select(*parent_keys, "ds", F.col("yhat").alias("_parent")).join(shares, list(parent_keys))
    return out.select(*keys, "ds", (F.col("_parent") * F.col("ratio")).alias("yhat"))


def _z(interval: float) -> float:
    from statistics import NormalDist
    return NormalDist().inv_cdf(0.5 + interval / 2.0)


def forecast_series(df: DataFrame, keys: Sequence[str], time: str, value: str, horizon: int = 30,
                    interval: float = 0.95) -> DataFrame:
    """One trend-seasonality model per series: the ``horizon`` days after that series'
    last row, with a central ``interval`` prediction interval."""
    return ts.forecast_trend_seasonal(df, keys, time, value, horizon, z=_z(interval))


def model_table(df: DataFrame, keys: Sequence[str], time: str, value: str,
                model: str = "trend_seasonal") -> DataFrame:
    """One row per series with its settings and fitted coefficients, enough to
    forecast any day without refitting."""
    if model == "seasonal_index":
        return si.fit_seasonal_index(si.seasonal_cells(df, keys, time, value), keys)
    if model == "trend_seasonal":
        settings = F.create_map(*[x for k, v in ts.SETTINGS.items() for x in (F.lit(k), F.lit(str(v)))])
        return ts.fit_trend_seasonal(df, keys, time, value).withColumn("settings", settings)
    raise ValueError(f"unknown model {model!r}; choose one of {MODELS}")


def training_lineage(df: DataFrame, keys: Sequence[str], time: str, origins: Sequence[str],
                     version_col: str = "arrived_at", origin_col: str = "training_date") -> DataFrame:
    """Per origin, what a refit on rows dated on or before it sees: rows, distinct
    series and the latest version (load number or arrival time) among them.

    Rows are bucketed by the first origin that sees them and aggregated per
    bucket, then the buckets are summed cumulatively, so the history is read
    once for any number of origins.
    """
    arr = F.array(*[F.lit(str(d)).cast("date") for d in sorted({str(o) for o in origins})])
    bucketed = df.withColumn("_b", F.array_min(F.filter(arr, lambda o: o >= F.col(time)))) \
        .filter(F.col("_b").isNotNull())
    per_bucket = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"), F.max(version_col).alias("_v"))
    firsts = (bucketed.groupBy(*keys).agg(F.min("_b").alias("_b"))
              .groupBy("_b").agg(F.count(F.lit(1)).alias("_s")))
    both = per_bucket.join(firsts, "_b", "full").withColumn(
        origin_col, F.explode(F.filter(arr, lambda o: o >= F.col("_b"))))
    return both.groupBy(origin_col).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("n_series"),
        F.max("_v").alias("data_as_of"))
