"""Deliveries merged into a kept table, CSV landings, fetched quotes and the days a scoring job reads."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tidecast.plans import evaluation, market, sales


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_two_deliveries_equal_one_merge(spark, data_dirs, scratch):
    raw = spark.read.parquet(data_dirs["sf0.001"] + "/daily_sales.parquet")
    middle = raw.agg(F.percentile_approx(F.col("arrived_at").cast("double"), 0.5)).first()[0]
    early = F.col("arrived_at").cast("double") <= middle
    for name, part in (("first", raw.filter(early)), ("second", raw.filter(~early))):
        part.write.parquet(f"{scratch}/deliveries/{name}/daily_sales.parquet")
    table = f"{scratch}/deliveries/current"
    for name in ("second", "first", "second"):
        merged = sales.sales_upsert_merge(spark, f"{scratch}/deliveries/{name}", table=table)
    assert_same_rows(_rows(merged), _rows(sales.sales_snapshot_as_of(spark, data_dirs["sf0.001"])))


def test_ingest_reads_csv_landings(spark, data_dirs, scratch):
    raw = spark.read.parquet(data_dirs["sf0.001"] + "/daily_sales.parquet").filter("date >= '2025-11-20'")
    raw.write.parquet(f"{scratch}/landed/daily_sales.parquet")
    raw.write.option("header", True).csv(f"{scratch}/landed/csv")
    from_csv = _rows(sales.sales_ingest_split(spark, f"{scratch}/landed", csv_path=f"{scratch}/landed/csv",
                                              out_dir=f"{scratch}/landed/a"))
    assert from_csv[0][1] > 0
    assert from_csv == _rows(sales.sales_ingest_split(spark, f"{scratch}/landed", out_dir=f"{scratch}/landed/b"))


def test_quotes_come_from_a_fetch_function(spark, data_dirs, scratch):
    held = sorted(r[0] for r in market.held_tickers(spark, data_dirs["sf0.001"]).filter("ticker is not null").collect())
    unknown = held[0]

    def fetch(ticker, start, end):
        if ticker == unknown:
            raise LookupError(ticker)
        day = pd.Timestamp("2025-01-06").date()  # a made-up quote of a Monday
        return pd.DataFrame([{"ticker": ticker, "date": day, "open": 1.0, "high": 2.0, "low": 1.0, "close": 2.0,
                              "volume": 5.0}])

    out = f"{scratch}/fetched"
    got = market.quotes_etl(spark, data_dirs["sf0.001"], out_dir=out, fetch=fetch)
    assert sorted(r["ticker"] for r in got.collect()) == held[1:]
    missing = spark.read.parquet(os.path.join(out, "quotes_missing_tickers")).filter("ticker is not null").collect()
    assert [(r["ticker"], r["reason"]) for r in missing] == [(unknown, f"LookupError: {unknown}")]


@pytest.mark.parametrize("job", [evaluation.attach_actuals, evaluation.interval_metrics, evaluation.point_metrics])
def test_scoring_reads_only_the_forecast_days(spark, data_dirs, job):
    plan = job(spark, data_dirs["sf0.001"])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"date#\d+ >= 20\d\d-", plan) and re.search(r"date#\d+ <= 20\d\d-", plan)


def test_a_series_needs_both_ids(spark, data_dirs):
    with pytest.raises(ValueError):
        sales.series_slice(spark, data_dirs["sf0.001"], store=1)
