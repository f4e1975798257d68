"""Inputs shared by the jobs: current sales, training rows and stored forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators.metrics import clean_forecasts
from tidecast.sources.sales import current_sales
from tidecast.sources.tables import read_table

# Holdout cutoff of the sales history: training is everything before it.
CUTOFF = "2025-12-01"
# Training days of the daily retraining replay.
TRAINING_DAYS = ("2025-11-30", "2025-12-01", "2025-12-02", "2025-12-03",
                 "2025-12-04", "2025-12-05", "2025-12-06")
SERIES = ("store", "item")

# DuckDB view of current sales: latest arrival per (date, store, item).
CURRENT_SALES_SQL = """
cur AS (
  SELECT date, store, item, sales, arrived_at FROM (
    SELECT date, store, item, sales, arrived_at,
           row_number() OVER (PARTITION BY date, store, item ORDER BY arrived_at DESC) AS rn
    FROM daily_sales WHERE date IS NOT NULL AND item IS NOT NULL) WHERE rn = 1)"""

# DuckDB stored forecasts, repeated rows once and NaN as NULL.
CLEAN_FORECASTS_SQL = """
fc AS (
  SELECT DISTINCT training_date, model, store, item, ds,
         CASE WHEN CAST(yhat AS VARCHAR) ILIKE '%nan' THEN NULL ELSE yhat END AS yhat,
         CASE WHEN CAST(yhat_lower AS VARCHAR) ILIKE '%nan' THEN NULL ELSE yhat_lower END AS yhat_lower,
         CASE WHEN CAST(yhat_upper AS VARCHAR) ILIKE '%nan' THEN NULL ELSE yhat_upper END AS yhat_upper
  FROM forecast_log)"""

# DuckDB training shares per (item, store).
SHARES_SQL = """
shares AS (
  SELECT item, store, store_item_sales, item_sales,
         CAST(store_item_sales AS DOUBLE) / NULLIF(item_sales, 0) AS ratio
  FROM (SELECT item, store, store_item_sales,
               CAST(SUM(store_item_sales) OVER (PARTITION BY item) AS BIGINT) AS item_sales
        FROM (SELECT item, store, CAST(COALESCE(SUM(sales), 0) AS BIGINT) AS store_item_sales
              FROM cur WHERE date < DATE '2025-12-01' GROUP BY item, store)))"""


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_sales")


# Session setting naming a maintained current-sales table (as written by the
# upsert merge); when set, jobs read it instead of merging the raw records again.
CURRENT_TABLE_CONF = "tidecast.sales.currentTable"


def sales_now(spark: SparkSession, data_dir: str, partition_by: Sequence[str] | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Current sales (latest arrival per date, store and item).

    Merged from the raw records of the data folder, or read from the table
    named by the ``tidecast.sales.currentTable`` setting when a pipeline
    keeps one, so the merge is not repeated by every job.
    """
    kept = spark.conf.get(CURRENT_TABLE_CONF, None)
    if kept:
        df = spark.read.parquet(kept).select("date", "store", "item", "sales", "arrived_at")
        if partition_by:
            df = df.repartition(num_partitions, *partition_by) if num_partitions else df.repartition(*partition_by)
        return df
    return current_sales(raw_sales(spark, data_dir), partition_by=partition_by, num_partitions=num_partitions)


def stored_forecasts(spark: SparkSession, data_dir: str, model: str | None = None,
                     clean: bool = True) -> DataFrame:
    fc = read_table(spark, data_dir, "forecast_log")
    if model is not None:
        fc = fc.filter(F.col("model") == model)
    return clean_forecasts(fc) if clean else fc


def with_views(sql: str) -> str:
    """Expands the shared DuckDB views ``{cur}``, ``{fc}`` and ``{shares}`` in a query."""
    return (sql.replace("{cur}", CURRENT_SALES_SQL.strip())
            .replace("{fc}", CLEAN_FORECASTS_SQL.strip())
            .replace("{shares}", SHARES_SQL.strip()))
