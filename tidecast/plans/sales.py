"""Sales ingestion, validation, snapshots and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.calendar import utc_day
from tidecast.operators import profile, series
from tidecast.operators import history_features
from tidecast.operators.features import feature_lookup as lookup_features
from tidecast.plans.common import CUTOFF, SERIES, raw_sales, sales_now, with_views
from tidecast.session import bounded_tasks, output_path, source_tag
from tidecast.sources import sinks
from tidecast.sources.sales import SALES_KEY, SALES_SCHEMA, current_by_month, current_records, quarantine_sales
from tidecast.sources.tables import csv_scan, read_table, timeseries_scan
from tidecast.streaming.runner import read_output
from tidecast.streaming.sales import CURRENT_COLUMNS, CURRENT_SCHEMA, merge_batch_into_current

# ---------------------------------------------------------------- current table


def sales_upsert_merge(spark: SparkSession, data_dir: str, table: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Merges the records delivered in ``data_dir`` into the current-sales table at the path ``table``.

    The merge keeps, per (date, store, item), the record with the latest
    arrival, so late rows replace earlier figures, earlier arrivals never win,
    re-deliveries change nothing and replaying a delivery is a no-op. Deliveries
    from several folders add up in one table; by default each folder has its own.
    """
    path = table or output_path(spark, "sales_current", out_dir, data_dir)
    merge_batch_into_current(spark, raw_sales(spark, data_dir), path, epoch=int(source_tag(data_dir), 16))
    return read_output(spark, path, CURRENT_SCHEMA).select(*CURRENT_COLUMNS)


def with_sale_month(df: DataFrame) -> DataFrame:
    """Adds the month partition column of the sales tables.

    Months, not days: a day holds too few rows to be worth a directory, and a
    month still lets a late row rewrite only the month it belongs to.
    """
    return df.withColumn("sale_month", F.date_format("date", "yyyy-MM"))


SALES_UPSERT_MERGE_SQL = with_views("""
WITH {cur}
SELECT date, store, item, sales, arrived_at FROM cur""")

# ------------------------------------------------------------------- ingestion


def sales_ingest_split(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
                       out_dir: str | None = None, csv_path: str | None = None) -> DataFrame:
    """Reads landed records, quarantines unusable rows, keeps current records,
    writes the train table (partitioned by date) and the test table, registers
    both by name and reports the split.

    The records are the folder's Parquet table or, with ``csv_path``, CSV files
    with a header."""
    raw = csv_scan(spark, csv_path, SALES_SCHEMA) if csv_path else (
        spark.read.schema(SALES_SCHEMA).parquet(f"{data_dir.rstrip('/')}/daily_sales.parquet"))
    bad = raw.filter(F.col("date").isNull() | F.col("item").isNull()).withColumn(
        "reason", F.when(F.col("date").isNull(), "null_date").otherwise("null_item"))
    sinks.parquet_export(bad, output_path(spark, "sales_ingest_quarantine", out_dir, data_dir))
    # Kept once: both tables and the report come from the same current records
    # without recomputing the merge.
    current = current_records(raw).persist()
    try:
        train_path = output_path(spark, "sales_train", out_dir, data_dir)
        test_path = output_path(spark, "sales_test", out_dir, data_dir)
        sinks.partitioned_sink(series.train_rows(current, "date", cutoff), train_path, ["date"])
        sinks.parquet_export(series.test_rows(current, "date", cutoff), test_path)
        sinks.register_table(spark, "sales_train", train_path, partitioned=True)
        sinks.register_table(spark, "sales_test", test_path)
        report = profile.split_summary(current, "date", cutoff).collect()
    finally:
        current.unpersist()
    return spark.createDataFrame(report, "max_date date, total_rows bigint, train_rows bigint, "
                                         "test_rows bigint, train_pct double")


SALES_INGEST_SPLIT_SQL = with_views("""
WITH {cur}
SELECT max(date) AS max_date, count(*) AS total_rows,
       count(*) FILTER (WHERE date < DATE '2025-12-01') AS train_rows,
       count(*) FILTER (WHERE date >= DATE '2025-12-01') AS test_rows,
       100.0 * count(*) FILTER (WHERE date < DATE '2025-12-01') / NULLIF(count(*), 0) AS train_pct
FROM cur""")


def sales_quality_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lists every rejected or superseded record with its reason and writes the
    quarantine and the clean (accepted) tables."""
    raw = raw_sales(spark, data_dir)
    stores = read_table(spark, data_dir, "stores")
    rejected = quarantine_sales(raw, stores)
    q_path = output_path(spark, "sales_quarantine", out_dir, data_dir)
    known = stores.select(F.col("store_id").alias("store"))
    clean = current_by_month(raw.join(known, "store", "left_semi"), ("sales", "source_file"))
    with bounded_tasks(spark, raw.count()):
        sinks.parquet_export(rejected, q_path)
        (clean.write.mode("overwrite").partitionBy("sale_month")
         .parquet(output_path(spark, "sales_clean", out_dir, data_dir)))
    return spark.read.parquet(q_path)


SALES_QUALITY_QUARANTINE_SQL = with_views("""
WITH tagged AS (
  SELECT d.*, CASE WHEN date IS NULL THEN 'null_date'
                   WHEN item IS NULL THEN 'null_item'
                   WHEN store NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) THEN 'unknown_store'
              END AS early
  FROM daily_sales d),
valid AS (SELECT * EXCLUDE (early) FROM tagged WHERE early IS NULL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY date, store, item, sales, arrived_at, source_file) AS copy_no,
         max(arrived_at) OVER (PARTITION BY date, store, item) AS latest
  FROM valid)
SELECT date, store, item, sales, arrived_at, source_file, early AS reason FROM tagged WHERE early IS NOT NULL
UNION ALL
SELECT date, store, item, sales, arrived_at, source_file, 'repeat' FROM numbered WHERE copy_no > 1
UNION ALL
SELECT date, store, item, sales, arrived_at, source_file, 'superseded' FROM numbered
WHERE copy_no = 1 AND arrived_at < latest""")


def sales_snapshot_as_of(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Current sales as they stood at ``as_of`` (default: the latest arrival),
    arrival times serving as load versions."""
    raw = raw_sales(spark, data_dir)
    if as_of is not None:
        raw = raw.filter(F.col("arrived_at") <= F.to_timestamp(F.lit(as_of)))
    return current_records(raw).select("date", "store", "item", "sales", "arrived_at")


SALES_SNAPSHOT_AS_OF_SQL = SALES_UPSERT_MERGE_SQL


def append_sales_day(spark: SparkSession, data_dir: str, last_day: str = "2025-12-06",
                     cutoff: str = CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Resets a history table to the training rows (load 0), then appends the
    current rows of each day from ``cutoff`` to ``last_day`` as loads 1, 2, ...

    Appends replace only their own ``load_id`` partitions, so earlier loads are
    never rewritten and replaying a day does not duplicate it. The current
    records are computed once and kept for both writes.
    """
    path = output_path(spark, "sales_history", out_dir, data_dir)
    current = sales_now(spark, data_dir).select("date", "store", "item", "sales").persist()
    try:
        base = series.train_rows(current, "date", cutoff).withColumn("load_id", F.lit(0).cast("bigint"))
        sinks.partitioned_sink(base, path, ["load_id"])
        append_days(current, path, "date", cutoff, last_day, 1)
    finally:
        current.unpersist()
    # Partition values are read back as the narrowest type that fits: restore BIGINT.
    return spark.read.parquet(path).select("date", "store", "item", "sales", F.col("load_id").cast("bigint"))


def append_day(df: DataFrame, path: str, time: str, day: str, load_id: int) -> None:
    """Appends the rows of one day to a history table as load ``load_id``."""
    append_days(df, path, time, day, day, load_id)


def append_days(df: DataFrame, path: str, time: str, first_day: str, last_day: str, first_load: int) -> None:
    """Appends each day from ``first_day`` to ``last_day`` as its own load, numbered
    from ``first_load``; only those loads' partitions are replaced."""
    start = F.to_date(F.lit(first_day))
    rows = df.filter((F.col(time) >= start) & (F.col(time) <= F.to_date(F.lit(last_day))))
    rows = rows.withColumn("load_id", (F.lit(first_load) + F.datediff(F.col(time), start)).cast("bigint"))
    sinks.forecast_history_sink(rows, path, "load_id")


APPEND_SALES_DAY_SQL = with_views("""
WITH {cur}
SELECT date, store, item, sales,
       CAST(CASE WHEN date < DATE '2025-12-01' THEN 0 ELSE date_diff('day', DATE '2025-12-01', date) + 1 END AS BIGINT)
         AS load_id
FROM cur WHERE date <= DATE '2025-12-06'""")


def training_data_export(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
                         out_dir: str | None = None) -> DataFrame:
    """Exports training rows as unpartitioned Parquet with a ``timestamp`` column at
    midnight of each day and registers it as a time-series dataset."""
    current = sales_now(spark, data_dir)
    rows = series.train_rows(current, "date", cutoff).select(
        F.col("date").cast("timestamp_ntz").alias("timestamp"), "store", "item", "sales")
    path = output_path(spark, "training_export", out_dir, data_dir)
    sinks.parquet_export(rows, path)
    sinks.register_table(spark, "training_export", path)
    spark.sql("ALTER TABLE training_export SET TBLPROPERTIES ('time_column' = 'timestamp')")
    return timeseries_scan(spark, path, "timestamp").select("timestamp", "store", "item", "sales")


TRAINING_DATA_EXPORT_SQL = with_views("""
WITH {cur}
SELECT CAST(date AS TIMESTAMP) AS timestamp, store, item, sales FROM cur WHERE date < DATE '2025-12-01'""")

# ---------------------------------------------------------------------- slices


def holdout_split(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Labels every dated record 'train' or 'test' around the cutoff; repeats stay."""
    raw = raw_sales(spark, data_dir).select("date", "store", "item", "sales", "arrived_at")
    return series.holdout_split(raw, "date", cutoff)


HOLDOUT_SPLIT_SQL = with_views("""
SELECT date, store, item, sales, arrived_at,
       CASE WHEN date < DATE '2025-12-01' THEN 'train' ELSE 'test' END AS split
FROM daily_sales WHERE date IS NOT NULL""")


def distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct store-item series present in current sales."""
    return profile.distinct_series(sales_now(spark, data_dir), SERIES)


DISTINCT_SERIES_SQL = with_views("""
WITH {cur}
SELECT DISTINCT store, item FROM cur""")


def series_slice(spark: SparkSession, data_dir: str, store: int | None = None,
                 item: int | None = None) -> DataFrame:
    """One store-item series of current sales; by default the first series in key order."""
    if (store is None) != (item is None):
        raise ValueError("name both the store and the item of a series, or neither")
    current = sales_now(spark, data_dir)
    if store is not None:
        picked = series.series_slice(current, store=store, item=item)
    else:
        first = current.select(*SERIES).orderBy(*SERIES).limit(1)
        picked = current.join(first, list(SERIES), "left_semi")
    return picked.select("date", "sales", "arrived_at")


SERIES_SLICE_SQL = with_views("""
WITH {cur}, first AS (SELECT store, item FROM cur ORDER BY store, item LIMIT 1)
SELECT date, sales, arrived_at FROM cur JOIN first USING (store, item)""")


def sales_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` current rows in (date, store, item) order."""
    return profile.preview(sales_now(spark, data_dir).select("date", "store", "item", "sales"),
                           n, list(SALES_KEY))


SALES_PREVIEW_SQL = with_views("""
WITH {cur}
SELECT date, store, item, sales FROM cur ORDER BY date, store, item LIMIT 5""")


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, each day between its first and last day with no current record."""
    return series.gap_days(sales_now(spark, data_dir), SERIES, "date")


SERIES_GAP_REPORT_SQL = with_views("""
WITH {cur},
b AS (SELECT store, item, min(date) AS lo, max(date) AS hi FROM cur GROUP BY store, item),
days AS (SELECT store, item, CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS d
         FROM b WHERE hi - lo > 1)
SELECT store, item, d AS missing_date FROM days
WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.store = days.store AND cur.item = days.item AND cur.date = days.d)""")

# -------------------------------------------------------------------- profiles


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per calendar year over all stores and items; misdated rows form their own year."""
    return profile.yearly_totals(sales_now(spark, data_dir), "date", "sales")


YEARLY_TOTALS_SQL = with_views("""
WITH {cur}
SELECT CAST(year(date) AS INTEGER) AS year, CAST(sum(sales) AS BIGINT) AS total FROM cur GROUP BY 1""")


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per calendar month (labelled by its first day) over all stores and items."""
    return profile.monthly_totals(sales_now(spark, data_dir), "date", "sales")


MONTHLY_TOTALS_SQL = with_views("""
WITH {cur}
SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(sales) AS BIGINT) AS total FROM cur GROUP BY 1""")


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily total per (year, weekday), Saturday 0 through Friday 6."""
    return profile.weekday_profile(sales_now(spark, data_dir), "date", "sales")


WEEKDAY_PROFILE_SQL = with_views("""
WITH {cur},
daily AS (SELECT date, sum(sales) AS total FROM cur GROUP BY date HAVING sum(sales) IS NOT NULL)
SELECT CAST(year(date) AS INTEGER) AS year, CAST((dayofweek(date) + 1) % 7 AS INTEGER) AS weekday,
       avg(CAST(total AS DOUBLE)) AS avg_total
FROM daily GROUP BY 1, 2""")


def month_profile(spark: SparkSession, data_dir: str, item: int | None = None) -> DataFrame:
    """For one item (default: the smallest item id), mean monthly sales per store and month."""
    current = sales_now(spark, data_dir)
    if item is not None:
        rows = current.filter(F.col("item") == F.lit(item))
    else:
        rows = current.join(current.agg(F.min("item").alias("item")), "item", "left_semi")
    return profile.month_profile(rows, "date", "sales", ["store"])


MONTH_PROFILE_SQL = with_views("""
WITH {cur},
rows AS (SELECT * FROM cur WHERE item = (SELECT min(item) FROM cur)),
monthly AS (SELECT store, date_trunc('month', date) AS m, sum(sales) AS total
            FROM rows GROUP BY 1, 2 HAVING sum(sales) IS NOT NULL)
SELECT store, CAST(month(m) AS INTEGER) AS month, avg(CAST(total AS DOUBLE)) AS avg_total FROM monthly GROUP BY 1, 2""")

# ---------------------------------------------------------------- audit, joins


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and arrival day (UTC): records, late records (lag over one day),
    the largest lag and the earliest sale day among the late ones."""
    raw = raw_sales(spark, data_dir).filter(F.col("date").isNotNull())
    day = utc_day("arrived_at")
    rows = raw.select("store", "date", day.alias("arrival_day"),
                      F.datediff(day, F.col("date")).alias("lag"))
    late = F.col("lag") > 1
    return rows.groupBy("store", "arrival_day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late"),
        F.max("lag").cast("int").alias("max_lag"), F.min(F.when(late, F.col("date"))).alias("earliest_date"))


LATE_ARRIVAL_AUDIT_SQL = with_views("""
WITH r AS (SELECT store, date, CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_day FROM daily_sales
           WHERE date IS NOT NULL),
l AS (SELECT *, date_diff('day', date, arrival_day) AS lag FROM r)
SELECT store, arrival_day, count(*) AS n_rows, count(*) FILTER (WHERE lag > 1) AS n_late,
       CAST(max(lag) AS INTEGER) AS max_lag, min(date) FILTER (WHERE lag > 1) AS earliest_date
FROM l GROUP BY 1, 2""")


def feature_lookup(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Training rows with the store's region, format and size, and ``label = sales``."""
    current = sales_now(spark, data_dir)
    train = series.train_rows(current, "date", cutoff).select("date", "store", "item", "sales")
    stores = read_table(spark, data_dir, "stores").select(
        F.col("store_id"), "region", "format", "size_sqm")
    out = lookup_features(train, stores, "store", "store_id", label="sales")
    return out.select("date", "store", "item", "region", "format", "size_sqm", "label")


FEATURE_LOOKUP_SQL = with_views("""
WITH {cur}
SELECT c.date, c.store, c.item, s.region, s.format, s.size_sqm, c.sales AS label
FROM cur c LEFT JOIN stores s ON c.store = s.store_id WHERE c.date < DATE '2025-12-01'""")


def region_format_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total units and active series per month, store region and store format.

    Stores join on their id (a small dimension that Spark broadcasts when its
    size allows); sales of stores missing from the store table fall under a
    NULL region and format instead of being dropped.
    """
    current = sales_now(spark, data_dir)
    stores = read_table(spark, data_dir, "stores").select(
        F.col("store_id").alias("store"), F.lower(F.trim("region")).alias("region"),
        F.lower(F.trim("format")).alias("format"))
    rows = current.join(stores, "store", "left")
    return rows.groupBy(F.trunc("date", "MM").alias("month"), "region", "format").agg(
        F.sum("sales").cast("bigint").alias("total"),
        F.countDistinct("store", "item").alias("n_series"))


REGION_FORMAT_MONTHLY_TOTALS_SQL = with_views("""
WITH {cur}
SELECT CAST(date_trunc('month', c.date) AS DATE) AS month, lower(trim(s.region)) AS region,
       lower(trim(s.format)) AS format, CAST(sum(c.sales) AS BIGINT) AS total,
       count(DISTINCT (c.store, c.item)) AS n_series
FROM cur c LEFT JOIN stores s ON c.store = s.store_id
GROUP BY 1, 2, 3""")


# A figure enters and leaves the mean, feeds two lags and may be a row of its own.
FEATURE_CHANGES = 5


def point_in_time_features(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
                           out_dir: str | None = None) -> DataFrame:
    """Training rows with last week's, last year's and mean recent sales as they were known on each day.

    The table is saved as ``sales_features``."""
    raw = raw_sales(spark, data_dir)
    features = history_features.point_in_time_features(raw, SERIES, "date", "sales", "arrived_at", cutoff)
    path = output_path(spark, "sales_features", out_dir, data_dir)
    with bounded_tasks(spark, FEATURE_CHANGES * raw.count()):
        sinks.table_sink(features, "sales_features", path)
    return spark.read.parquet(path).select(*features.columns)


POINT_IN_TIME_FEATURES_SQL = with_views("""
WITH {cur},
v AS (SELECT DISTINCT date, store, item, sales, CAST(timezone('UTC', arrived_at) AS DATE) + 1 AS since, arrived_at FROM daily_sales
      WHERE date IS NOT NULL AND item IS NOT NULL),
target AS (SELECT date, store, item, sales FROM cur WHERE date < DATE '2025-12-01'),
known AS (SELECT t.date AS d, t.store, t.item, v.date AS day, arg_max(struct_pack(s := v.sales), v.arrived_at).s AS sales
          FROM target t JOIN v ON v.store = t.store AND v.item = t.item AND v.since <= t.date
               AND (v.date BETWEEN t.date - 28 AND t.date - 1 OR v.date = t.date - 364)
          GROUP BY ALL)
SELECT t.date, t.store, t.item, max(k.sales) FILTER (WHERE k.day = t.date - 7) AS sales_lag_7,
       max(k.sales) FILTER (WHERE k.day = t.date - 364) AS sales_lag_364,
       avg(k.sales) FILTER (WHERE k.day >= t.date - 28) AS mean_28,
       count(k.sales) FILTER (WHERE k.day >= t.date - 28) AS days_28, any_value(t.sales) AS label
FROM target t LEFT JOIN known k ON k.d = t.date AND k.store = t.store AND k.item = t.item
GROUP BY t.date, t.store, t.item""")
