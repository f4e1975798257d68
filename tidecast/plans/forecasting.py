"""Per-series trend-seasonality forecasting jobs: 30-day, item level, top-down and daily retraining."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import forecasting as fc_ops
from tidecast.operators import metrics, series
from tidecast.operators import trend_seasonal as ts
from tidecast.operators.hierarchy import aggregate_series
from tidecast.plans.common import CUTOFF, SERIES, TRAINING_DAYS, sales_now
from tidecast.plans.evaluation import training_shares
from tidecast.plans.sales import append_days
from tidecast.session import output_path, shuffle_partitions
from tidecast.sources import sinks

MODEL_VERSION = "trend_seasonal-1"


def _series_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales hash-partitioned by series once: the dedupe and the per-series
    fit run in the same stage, with a single shuffle of the raw rows."""
    return sales_now(spark, data_dir, partition_by=SERIES, num_partitions=shuffle_partitions(spark))


def training_rows(spark: SparkSession, data_dir: str, cutoff: str) -> DataFrame:
    """Current sales with a figure dated before the cutoff, partitioned by series."""
    rows = _series_rows(spark, data_dir).filter(F.col("sales").isNotNull())
    return series.train_rows(rows, "date", cutoff)


def series_model_table(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
                       out_dir: str | None = None) -> DataFrame:
    """Stores each series' fitted settings and coefficients for later forecasting."""
    model = ts.fit_trend_seasonal(training_rows(spark, data_dir, cutoff), SERIES, "date", "sales",
                                  prepartitioned=True)
    path = output_path(spark, "trend_seasonal_model", out_dir, data_dir)
    sinks.parquet_export(model.withColumn("model_version", F.lit(MODEL_VERSION)), path)
    return spark.read.parquet(path)


def series_forecast_30d(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, horizon: int = 30,
                        out_dir: str | None = None) -> DataFrame:
    """Every store-item series forecast 30 days past its last training day with a
    95% interval; written as a named table that a rerun replaces."""
    fc = ts.forecast_trend_seasonal(training_rows(spark, data_dir, cutoff), SERIES, "date", "sales", horizon,
                                    prepartitioned=True)
    path = output_path(spark, "series_forecast", out_dir, data_dir)
    sinks.table_sink(fc, "series_forecast", path)
    return spark.read.parquet(path).select("store", "item", "ds", "yhat", "yhat_lower", "yhat_upper")


def _item_training(spark: SparkSession, data_dir: str, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """(store-item training rows with a figure, their daily totals per item)."""
    rows = sales_now(spark, data_dir).filter(F.col("sales").isNotNull())
    train = series.train_rows(rows, "date", cutoff)
    return train, aggregate_series(train, ["item"], "date", "sales", count_as=None)


def item_forecast_30d(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
                      horizon: int = 30) -> DataFrame:
    """Each item's daily total across stores forecast 30 days with a 95% interval."""
    _, items = _item_training(spark, data_dir, cutoff)
    return ts.forecast_trend_seasonal(items, ["item"], "date", "sales", horizon).select(
        "item", "ds", "yhat", "yhat_lower", "yhat_upper")


def top_down_forecast(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, horizon: int = 30,
                      out_dir: str | None = None) -> DataFrame:
    """Item totals forecast and split to stores by training share; writes the item
    forecasts, the shares and the allocated forecasts."""
    train, items = _item_training(spark, data_dir, cutoff)
    item_fc = ts.forecast_trend_seasonal(items, ["item"], "date", "sales", horizon)
    item_path = output_path(spark, "item_forecast", out_dir, data_dir)
    sinks.parquet_export(item_fc, item_path)
    shares = training_shares(train, cutoff)
    share_path = output_path(spark, "item_store_shares", out_dir, data_dir)
    sinks.parquet_export(shares, share_path)
    alloc = (spark.read.parquet(item_path).join(spark.read.parquet(share_path).select("item", "store", "ratio"),
                                                "item", "inner")
             .select("store", "item", "ds", (F.col("yhat") * F.col("ratio")).alias("yhat")))
    alloc_path = output_path(spark, "top_down_forecast", out_dir, data_dir)
    sinks.parquet_export(alloc, alloc_path)
    return spark.read.parquet(alloc_path).select("store", "item", "ds", "yhat")


def daily_retrain_backtest(spark: SparkSession, data_dir: str, training_days: Sequence[str] = TRAINING_DAYS,
                           out_dir: str | None = None) -> DataFrame:
    """Replays daily retraining: the working history is reset to the rows up to the
    first training day and each later day is appended as its own load; every
    series is refitted for each training day on the loads up to it and the
    next-day forecasts are stored partitioned by training day (a rerun replaces
    only its days), with the data and model version of each day beside them.
    """
    days = sorted(str(d) for d in training_days)
    history = output_path(spark, "daily_retrain_history", out_dir, data_dir)
    current = sales_now(spark, data_dir).select("date", "store", "item", "sales").persist()
    try:
        base = current.filter(F.col("date") <= F.to_date(F.lit(days[0]))).withColumn(
            "load_id", F.lit(0).cast("bigint"))
        sinks.partitioned_sink(base, history, ["load_id"])
        later = [date.fromisoformat(d) for d in days[1:]]
        consecutive = all((b - a).days == 1 for a, b in zip([date.fromisoformat(days[0])] + later, later))
        if later and consecutive:
            append_days(current, history, "date", days[1], days[-1], 1)
        else:
            # Each load carries every row after the previous training day up to its own.
            for load, (prev, day) in enumerate(zip(days, days[1:]), start=1):
                after, upto = F.to_date(F.lit(prev)), F.to_date(F.lit(day))
                rows = current.filter((F.col("date") > after) & (F.col("date") <= upto))
                sinks.forecast_history_sink(rows.withColumn("load_id", F.lit(load).cast("bigint")), history, "load_id")
    finally:
        current.unpersist()
    stored = spark.read.parquet(history).filter(F.col("sales").isNotNull())
    models = output_path(spark, "daily_retrain_models", out_dir, data_dir)
    sinks.forecast_history_sink(ts.fit_trend_seasonal_origins(stored, SERIES, "date", "sales", days), models,
                                "training_date", days)
    model = sinks.stored_history(spark, models, days, "last_date")
    fc = ts.forecast_from_trend_model(model, SERIES, 1, start=F.date_add(F.col("training_date"), 1),
                                      extra=["training_date"])
    path = output_path(spark, "daily_forecast_history", out_dir, data_dir)
    sinks.forecast_history_sink(fc, path, "training_date", days)
    versions = spark.createDataFrame(list(enumerate(days)), "data_version long, day string").select(
        F.col("day").cast("date").alias("training_date"), "data_version", F.lit(MODEL_VERSION).alias("model_version"))
    sinks.parquet_export(versions, output_path(spark, "daily_retrain_versions", out_dir, data_dir))
    return (sinks.stored_history(spark, path, days)
            .select("training_date", "store", "item", "ds", "yhat", "yhat_lower", "yhat_upper"))


def forecast_model_selection(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
                             horizon: int = 30) -> DataFrame:
    """Fits both forecasters to every series' training rows, scores each against the
    holdout actuals and keeps, per series, the model with the lowest RMSE (ties go
    to the model name first in order), with its pair count, RMSE and coverage."""
    current = sales_now(spark, data_dir)
    fit_rows = series.train_rows(current.filter(F.col("sales").isNotNull()), "date", cutoff)
    actuals = series.test_rows(current, "date", cutoff).filter(F.col("sales").isNotNull())
    scored = []
    for model in fc_ops.MODELS:
        fc = fc_ops.forecast(fit_rows, SERIES, "date", "sales", horizon, model)
        pairs = metrics.attach_actuals(fc, actuals, SERIES)
        scored.append(metrics.interval_metrics(pairs, SERIES, model, count_as="n"))
    best = metrics.select_best_model(scored[0].unionByName(scored[1]), SERIES, "rmse")
    return best.select("store", "item", "model", "n", "rmse", "mae", "accuracy")
