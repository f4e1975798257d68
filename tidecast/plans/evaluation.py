"""Scoring stored forecasts against actual sales, and top-down allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import hierarchy, metrics, series
from tidecast.plans.common import CUTOFF, SERIES, sales_now, stored_forecasts, with_views
from tidecast.session import output_path
from tidecast.sources import sinks


def training_shares(current: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Each store's share of its item's sales before the cutoff."""
    train = series.train_rows(current, "date", cutoff)
    return hierarchy.share_of_parent(train, ["item", "store"], ["item"], "sales",
                                     child_total="store_item_sales", parent_total="item_sales")


def allocated_top_down(spark: SparkSession, data_dir: str, current: DataFrame,
                       cutoff: str = CUTOFF) -> DataFrame:
    """Stored item-total forecasts times each store's training share (matched pairs only)."""
    items = stored_forecasts(spark, data_dir, "top_down").drop("store")
    shares = training_shares(current, cutoff).select("item", "store", "ratio")
    return hierarchy.allocate_forecast(items, shares, ["item"], how="inner")


def actuals_of(forecasts: DataFrame, current: DataFrame) -> DataFrame:
    """The current sales of the days that ``forecasts`` cover.

    Their first and last day are looked up beforehand and filter the sales scan, so scoring a few days
    does not read and merge the whole history.
    """
    days = forecasts.agg(F.min("ds").alias("first"), F.max("ds").alias("last")).first()
    return current.filter(F.col("date").between(F.lit(days["first"]), F.lit(days["last"])))


def attach_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored next-day forecast beside the observed sales of its target day.

    Forecast rows are taken as stored, so a training day that was appended
    twice shows twice; NaN bounds stay NaN.
    """
    fc = stored_forecasts(spark, data_dir, "daily", clean=False)
    pairs = metrics.attach_actuals(fc, actuals_of(fc, sales_now(spark, data_dir)), SERIES)
    return pairs.select("ds", "training_date", "store", "item", "yhat_lower", "yhat_upper", "yhat", "y")


ATTACH_ACTUALS_SQL = with_views("""
WITH {cur}
SELECT f.ds, f.training_date, f.store, f.item, f.yhat_lower, f.yhat_upper, f.yhat, c.sales AS y
FROM forecast_log f JOIN cur c ON f.store = c.store AND f.item = c.item AND f.ds = c.date
WHERE f.model = 'daily'""")


def _daily_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    fc = stored_forecasts(spark, data_dir, "daily")
    return metrics.attach_actuals(fc, actuals_of(fc, sales_now(spark, data_dir)), SERIES)


def point_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series error of the stored 30-day per-series forecast."""
    fc = stored_forecasts(spark, data_dir, "per_series")
    pairs = metrics.attach_actuals(fc, actuals_of(fc, sales_now(spark, data_dir)), SERIES)
    return metrics.point_metrics(pairs, SERIES, "per_series").select(
        "store", "item", "mse", "rmse", "mae", "model")


POINT_METRICS_SQL = with_views("""
WITH {cur}, {fc},
p AS (SELECT c.sales AS y, f.* FROM fc f JOIN cur c ON f.store = c.store AND f.item = c.item AND f.ds = c.date
      WHERE f.model = 'per_series' AND c.sales IS NOT NULL AND f.yhat IS NOT NULL)
SELECT store, item, avg((y - yhat) * (y - yhat)) AS mse, sqrt(avg((y - yhat) * (y - yhat))) AS rmse,
       avg(abs(y - yhat)) AS mae, 'per_series' AS model
FROM p GROUP BY store, item""")


def interval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series error and interval coverage of the stored next-day forecasts."""
    return metrics.interval_metrics(_daily_pairs(spark, data_dir), SERIES, "daily").select(
        "store", "item", "mse", "rmse", "mae", "accuracy", "stocked", "model")


_DAILY_PAIRS_SQL = """
p AS (SELECT c.sales AS y, f.* FROM fc f JOIN cur c ON f.store = c.store AND f.item = c.item AND f.ds = c.date
      WHERE f.model = 'daily' AND c.sales IS NOT NULL)"""

INTERVAL_METRICS_SQL = with_views("""
WITH {cur}, {fc},""" + _DAILY_PAIRS_SQL + """
SELECT store, item, avg((y - yhat) * (y - yhat)) AS mse, sqrt(avg((y - yhat) * (y - yhat))) AS rmse,
       avg(abs(y - yhat)) AS mae,
       avg(CASE WHEN yhat_lower < y AND y < yhat_upper THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CASE WHEN y < yhat_upper THEN 1.0 ELSE 0.0 END) AS stocked, 'daily' AS model
FROM p GROUP BY store, item""")


def overall_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of next-day actuals inside the stored interval and below its upper bound."""
    return metrics.coverage(_daily_pairs(spark, data_dir))


OVERALL_COVERAGE_SQL = with_views("""
WITH {cur}, {fc},""" + _DAILY_PAIRS_SQL + """
SELECT count(*) AS n,
       CAST(count(*) FILTER (WHERE yhat_lower < y AND y < yhat_upper) AS DOUBLE) / NULLIF(count(*), 0) AS accuracy,
       CAST(count(*) FILTER (WHERE y < yhat_upper) AS DOUBLE) / NULLIF(count(*), 0) AS stocked
FROM p""")


def daily_forecast_evaluation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the forecasts-with-actuals table and the per-training-day metrics table."""
    pairs = _daily_pairs(spark, data_dir).select(
        "ds", "training_date", "store", "item", "yhat_lower", "yhat_upper", "yhat", "y")
    pairs_path = output_path(spark, "daily_forecasts_with_actuals", out_dir, data_dir)
    sinks.partitioned_sink(pairs, pairs_path, ["training_date"])
    stored = spark.read.parquet(pairs_path)
    report = metrics.coverage(stored, ["training_date"], with_mae=True)
    report_path = output_path(spark, "daily_forecast_metrics", out_dir, data_dir)
    sinks.parquet_export(report, report_path)
    return spark.read.parquet(report_path).select("training_date", "n", "accuracy", "stocked", "mae")


DAILY_FORECAST_EVALUATION_SQL = with_views("""
WITH {cur}, {fc},""" + _DAILY_PAIRS_SQL + """
SELECT training_date, count(*) AS n,
       CAST(count(*) FILTER (WHERE yhat_lower < y AND y < yhat_upper) AS DOUBLE) / count(*) AS accuracy,
       CAST(count(*) FILTER (WHERE y < yhat_upper) AS DOUBLE) / count(*) AS stocked,
       avg(abs(y - yhat)) AS mae
FROM p GROUP BY training_date""")


def share_of_parent(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Each store's share of its item's training sales."""
    return training_shares(sales_now(spark, data_dir), cutoff).select(
        "item", "store", "ratio", "store_item_sales", "item_sales")


SHARE_OF_PARENT_SQL = with_views("""
WITH {cur}, {shares}
SELECT item, store, ratio, store_item_sales, item_sales FROM shares""")


def aggregate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily series per item: the sum over stores and the number of stores."""
    return hierarchy.aggregate_series(sales_now(spark, data_dir), ["item"], "date", "sales",
                                      count_as="n_stores").select("item", "date", "sales", "n_stores")


AGGREGATE_SERIES_SQL = with_views("""
WITH {cur}
SELECT item, date, CAST(sum(sales) AS BIGINT) AS sales, count(*) AS n_stores FROM cur GROUP BY item, date""")


def allocate_forecast(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Stored item-total forecasts split to stores by training share, keeping
    unmatched items from both sides (full outer join); bounds are dropped."""
    items = stored_forecasts(spark, data_dir, "top_down").select("item", "ds", "yhat")
    shares = training_shares(sales_now(spark, data_dir), cutoff).select("item", "store", "ratio")
    out = hierarchy.allocate_forecast(items, shares, ["item"], how="full")
    return out.select("item", "store", "ds", "ratio", "yhat")


ALLOCATE_FORECAST_SQL = with_views("""
WITH {cur}, {fc}, {shares},
items AS (SELECT item, ds, yhat FROM fc WHERE model = 'top_down')
SELECT COALESCE(i.item, s.item) AS item, s.store, i.ds, s.ratio, i.yhat * s.ratio AS yhat
FROM items i FULL OUTER JOIN shares s ON i.item = s.item""")


def forecast_overview(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """December actuals beside the per-series and the allocated top-down forecast."""
    current = sales_now(spark, data_dir)
    actuals = series.test_rows(current, "date", cutoff).withColumnRenamed("sales", "y")
    fine = stored_forecasts(spark, data_dir, "per_series")
    allocated = allocated_top_down(spark, data_dir, current, cutoff)
    return hierarchy.forecast_overview(actuals, fine, allocated, SERIES)


_ALLOCATED_SQL = """
alloc AS (SELECT s.store, f.item, f.ds, f.yhat * s.ratio AS yhat
          FROM fc f JOIN shares s ON f.item = s.item WHERE f.model = 'top_down')"""

FORECAST_OVERVIEW_SQL = with_views("""
WITH {cur}, {fc}, {shares},""" + _ALLOCATED_SQL + """
SELECT c.date, c.store, c.item, c.sales AS y, f.yhat, f.yhat_lower, f.yhat_upper, a.yhat AS yhat_agg,
       f.yhat - a.yhat AS pred_diff, c.sales - f.yhat AS miss, c.sales - a.yhat AS agg_miss
FROM cur c
JOIN fc f ON f.model = 'per_series' AND f.store = c.store AND f.item = c.item AND f.ds = c.date
JOIN alloc a ON a.store = c.store AND a.item = c.item AND a.ds = c.date
WHERE c.date >= DATE '2025-12-01'""")


def _candidate_metrics(spark: SparkSession, data_dir: str, cutoff: str, training_date: str | None,
                       actual_from: str | None) -> DataFrame:
    current = sales_now(spark, data_dir)
    fine = stored_forecasts(spark, data_dir, "per_series")
    alloc = allocated_top_down(spark, data_dir, current, cutoff)
    if training_date is not None:
        fine = fine.filter(F.col("training_date") == F.to_date(F.lit(training_date)))
        alloc = alloc.filter(F.col("training_date") == F.to_date(F.lit(training_date)))
    stored = stored_forecasts(spark, data_dir).filter(F.col("model").isin("per_series", "top_down"))
    actuals = actuals_of(stored, current)
    if actual_from is not None:
        actuals = series.test_rows(actuals, "date", actual_from)
    columns = [F.col(c) for c in (*SERIES, "ds", "yhat")]
    both = fine.select(*columns, F.lit("per_series").alias("model")).unionByName(
        alloc.select(*columns, F.lit("top_down").alias("model")))
    return metrics.point_metrics(metrics.attach_actuals(both, actuals, SERIES), [*SERIES, "model"], count_as="n")


def holdout_model_comparison(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
                             training_date: str = "2025-11-30", out_dir: str | None = None) -> DataFrame:
    """Scores the stored per-series and allocated top-down forecasts per series
    against the holdout actuals; writes the overview and the metrics table."""
    overview = forecast_overview(spark, data_dir, cutoff)
    sinks.parquet_export(overview, output_path(spark, "holdout_overview", out_dir, data_dir))
    result = _candidate_metrics(spark, data_dir, cutoff, training_date, cutoff)
    path = output_path(spark, "holdout_model_metrics", out_dir, data_dir)
    sinks.parquet_export(result, path)
    return spark.read.parquet(path).select("store", "item", "model", "n", "mse", "rmse", "mae")


_CANDIDATES_SQL = """
cand AS (SELECT 'per_series' AS model, store, item, ds, yhat, training_date FROM fc WHERE model = 'per_series'
         UNION ALL
         SELECT 'top_down', s.store, f.item, f.ds, f.yhat * s.ratio, f.training_date
         FROM fc f JOIN shares s ON f.item = s.item WHERE f.model = 'top_down')"""

HOLDOUT_MODEL_COMPARISON_SQL = with_views("""
WITH {cur}, {fc}, {shares},""" + _CANDIDATES_SQL + """,
p AS (SELECT k.*, c.sales AS y FROM cand k JOIN cur c ON k.store = c.store AND k.item = c.item AND k.ds = c.date
      WHERE c.date >= DATE '2025-12-01' AND c.sales IS NOT NULL AND k.yhat IS NOT NULL
        AND k.training_date = DATE '2025-11-30')
SELECT store, item, model, count(*) AS n, avg((y - yhat) * (y - yhat)) AS mse,
       sqrt(avg((y - yhat) * (y - yhat))) AS rmse, avg(abs(y - yhat)) AS mae
FROM p GROUP BY store, item, model""")


def select_best_model(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Per series, the candidate (per-series or allocated top-down) with the lowest RMSE."""
    scored = _candidate_metrics(spark, data_dir, cutoff, None, None)
    return metrics.select_best_model(scored, SERIES, "rmse").select("store", "item", "model", "rmse")


SELECT_BEST_MODEL_SQL = with_views("""
WITH {cur}, {fc}, {shares},""" + _CANDIDATES_SQL + """,
p AS (SELECT k.*, c.sales AS y FROM cand k JOIN cur c ON k.store = c.store AND k.item = c.item AND k.ds = c.date
      WHERE c.sales IS NOT NULL AND k.yhat IS NOT NULL),
m AS (SELECT store, item, model, sqrt(avg((y - yhat) * (y - yhat))) AS rmse FROM p GROUP BY store, item, model)
SELECT store, item, model, rmse FROM (
  SELECT *, row_number() OVER (PARTITION BY store, item ORDER BY rmse, model) AS rk FROM m) WHERE rk = 1""")
