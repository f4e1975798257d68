"""Daily sales records: the landing schema, the current-record rule and validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.rows import replicate_rows
from tidecast.session import shuffle_partitions

# Declared schema of a landed sales record.
SALES_SCHEMA = ("date DATE, store BIGINT, item BIGINT, sales INT, "
                "arrived_at TIMESTAMP, source_file STRING")
SALES_KEY = ("date", "store", "item")


def current_records(raw: DataFrame, key: Sequence[str] = SALES_KEY, version: str = "arrived_at",
                    values: Sequence[str] = ("sales",),
                    partition_by: Sequence[str] | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """The latest record per key: rows with a NULL key part are dropped, and of the
    rows sharing a key only the one with the greatest ``version`` counts.

    Rows tied on the version are identical re-deliveries, so any one of them is
    the answer. ``max_by`` is a partial aggregate, so copies and corrections
    collapse map-side before the shuffle. ``partition_by`` hash-partitions the
    raw rows first (for example by the series key) so that a later per-series
    step reuses this shuffle instead of adding one.
    """
    df = raw.filter(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in key)))
    if partition_by:
        df = df.repartition(num_partitions, *partition_by) if num_partitions else df.repartition(*partition_by)
    aggs = [F.max_by(v, version).alias(v) for v in values] + [F.max(version).alias(version)]
    return df.groupBy(*key).agg(*aggs)


def current_sales(raw: DataFrame, partition_by: Sequence[str] | None = None,
                  num_partitions: int | None = None) -> DataFrame:
    """Current sales: one row per (date, store, item) with its latest ``sales`` and ``arrived_at``."""
    return current_records(raw, SALES_KEY, "arrived_at", ("sales",), partition_by, num_partitions)


def current_by_month(raw: DataFrame, values: Sequence[str] = ("sales",),
                     month_rows: Mapping[str, int] | None = None) -> DataFrame:
    """The latest record per (date, store, item) with its ``sale_month``, ready to be written by month.

    The records are dealt once, by month and series: each task merges whole keys and holds a balanced share of
    one or a few months, so a month is written to few files without dealing the merged records again.

    Finding balanced shares takes a reading of the records of its own. It is left out if ``month_rows`` tells how
    many records each month has; ``raw`` has its ``sale_month`` then, and a task gets one month or a part of one.
    """
    key = (*SALES_KEY, "sale_month")
    if month_rows is None:
        dealt = raw.withColumn("sale_month", F.date_format("date", "yyyy-MM")).repartitionByRange(
            "sale_month", "store", "item")
        return current_records(dealt, key, values=values)
    spark = raw.sparkSession
    most = ceil(sum(month_rows.values()) / shuffle_partitions(spark))
    parts = {month: ceil(rows / most) for month, rows in month_rows.items()}
    first = accumulate(parts.values(), initial=0)
    tasks = spark.createDataFrame([(month, n, i) for (month, n), i in zip(parts.items(), first)],
                                  "sale_month string, _parts int, _first int")
    part = F.col("_first") + F.pmod(F.xxhash64("store", "item"), "_parts")
    dealt = raw.join(F.broadcast(tasks), "sale_month").withColumn("_task", part.cast("int")).repartitionById(
        sum(parts.values()), "_task")
    return current_records(dealt, (*key, "_task"), values=values).drop("_task")


def quarantine_sales(raw: DataFrame, stores: DataFrame, store_key: str = "store_id") -> DataFrame:
    """Every landed record that is not accepted, with the first reason that applies.

    Reasons in order: ``null_date``, ``null_item``, ``unknown_store``, ``repeat``
    (all but one of a set of identical rows) and ``superseded`` (the same date,
    store and item arrived again later). Identical rows are counted map-side
    first, so a huge set of copies never sits in one task, and each distinct row
    is judged once.
    """
    cols = raw.columns
    known = stores.select(F.col(store_key).alias("_sid")).dropDuplicates()
    copies = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    latest = F.max("arrived_at").over(Window.partitionBy(*SALES_KEY))
    judged = copies.withColumn("_latest", latest).join(known, F.col("store") == F.col("_sid"), "left")
    early = (F.when(F.col("date").isNull(), "null_date").when(F.col("item").isNull(), "null_item")
             .when(F.col("_sid").isNull(), "unknown_store"))
    late = F.coalesce(F.col("arrived_at") < F.col("_latest"), F.lit(False))

    def finding(reason: Column, times: Column) -> Column:
        return F.struct(reason.alias("reason"), times.cast("bigint").alias("_times"))

    findings = F.when(early.isNotNull(), F.array(finding(early, F.col("_n")))).otherwise(
        F.array(finding(F.lit("repeat"), F.col("_n") - 1), finding(F.lit("superseded"), late)))
    return replicate_rows(judged.select(*cols, F.inline(findings)), "_times")


def accepted_sales(raw: DataFrame, stores: DataFrame, store_key: str = "store_id") -> DataFrame:
    """The clean table: one row per (date, store, item) of a known store, latest arrival."""
    known = stores.select(F.col(store_key).alias("store")).dropDuplicates()
    return current_sales(raw.join(known, "store", "left_semi"))
