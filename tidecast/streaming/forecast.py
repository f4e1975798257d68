"""Streaming reforecast: each arriving batch is stored under a load number and the
affected training days are refitted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators.forecasting import rolling_backtest
from tidecast.session import bounded_tasks
from tidecast.sources.sinks import forecast_history_sink
from tidecast.streaming.runner import path_exists, read_output, run_available
from tidecast.streaming.sales import merge_batch_into_current, sales_stream


def stream_reforecast(spark: SparkSession, source: str, history: str, current: str, forecasts: str,
                      checkpoint: str, training_days: Sequence[str], keys: Sequence[str] = ("store", "item"),
                      files_per_trigger: int | None = None, model: str = "seasonal_index") -> DataFrame:
    """For every micro-batch: keep its rows in the history under ``load_id`` = batch id
    (replacing that load on replay), rebuild the months it touches in the current
    table, then refit every
    series for each training day on or after the batch's earliest sale day
    (a late row feeds every later fit) with ``model`` and replace those days'
    next-day forecasts in the history partitioned by training day.
    """
    days = sorted(str(d) for d in training_days)
    known = set(days)
    if path_exists(spark, forecasts):
        known.update(r[0].isoformat() for r in spark.read.parquet(forecasts).select("training_date").distinct().collect())

    def batch(df: DataFrame, epoch: int) -> None:
        merge_batch_into_current(spark, df, current, epoch, history)
        first = df.filter(F.col("date").isNotNull() & F.col("item").isNotNull()).agg(F.min("date")).first()[0]
        if first is None:
            return
        # Every sale day that arrives from the first training day on is a training day too.
        arrived = df.filter(F.col("date") >= F.to_date(F.lit(days[0]))).select("date").distinct().collect()
        known.update(r[0].isoformat() for r in arrived)
        refit = sorted(d for d in known if d >= first.isoformat())
        if not refit:
            return
        cur = spark.read.parquet(current).filter(F.col("sales").isNotNull())
        # A series has up to 84 cells of weekday and month for each day refitted.
        series = cur.agg(F.approx_count_distinct(F.xxhash64(*keys))).first()[0]
        with bounded_tasks(spark, series * 84 * len(refit)):
            forecast_history_sink(rolling_backtest(cur, keys, "date", "sales", refit, 1, model), forecasts)

    run_available(sales_stream(spark, source, files_per_trigger), checkpoint, batch, name="reforecast")
    schema = ("training_date date, " + ", ".join(f"{k} bigint" for k in keys) +
              ", ds date, yhat double, yhat_lower double, yhat_upper double")
    return read_output(spark, forecasts, schema).select("training_date", *keys, "ds", "yhat", "yhat_lower",
                                                        "yhat_upper")
