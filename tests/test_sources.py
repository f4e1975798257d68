"""Readers, writers and catalog steps: round trips in fresh folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidecast.operators import forecasting
from tidecast.sources import sinks
from tidecast.sources.fetch import keyed_fetch
from tidecast.sources.history import snapshot_as_of
from tidecast.sources.tables import csv_scan, inline_table, table_scan, timeseries_scan

D = dt.date


@pytest.fixture()
def folder(scratch):
    return tempfile.mkdtemp(prefix="io-", dir=scratch)


def test_csv_scan_uses_declared_schema(spark, folder):
    path = os.path.join(folder, "sales.csv")
    with open(path, "w") as fh:
        fh.write("date,store,item,sales\n2017-01-01,1,1,13\n2017-01-02,1,1,\nnot-a-date,2,2,5\n")
    df = csv_scan(spark, path, "date DATE, store INT, item INT, sales INT")
    assert [f.dataType.simpleString() for f in df.schema] == ["date", "int", "int", "int"]
    rows = df.collect()
    assert rows[0].date == D(2017, 1, 1) and rows[1].sales is None and rows[2].date is None


def test_partitioned_round_trip_and_registration(spark, folder):
    df = inline_table(spark, [(D(2024, 1, 1), 1, 2), (D(2024, 1, 2), 1, 3)], "date date, store int, sales int")
    path = os.path.join(folder, "t")
    sinks.partitioned_sink(df, path, ["date"])
    back = sinks.register_table(spark, "io_partitioned", path, partitioned=True)
    assert sorted(map(tuple, back.select("date", "store", "sales").collect())) == sorted(map(tuple, df.collect()))
    assert table_scan(spark, "io_partitioned").count() == 2


def test_table_sink_modes_and_reset(spark, folder):
    df = inline_table(spark, [(1, "a")], "k int, v string")
    path = os.path.join(folder, "named")
    sinks.table_sink(df, "io_named", path)
    with pytest.raises(Exception):
        sinks.table_sink(df, "io_named", path, mode="error")
    sinks.reset_table(inline_table(spark, [(2, "b"), (3, "c")], "k int, v string"), "io_named", path)
    assert sorted(r.k for r in spark.table("io_named").collect()) == [2, 3]


def test_namespace_setup(spark, folder):
    desc = sinks.namespace_setup(spark, "io_space", os.path.join(folder, "space"), "made for a test")
    assert desc.count() > 0
    spark.sql("USE default")


def test_forecast_history_rerun_replaces_only_its_partition(spark, folder):
    path = os.path.join(folder, "history")
    day1 = inline_table(spark, [(D(2025, 11, 30), 1, 1.0)], "training_date date, k int, yhat double")
    day2 = inline_table(spark, [(D(2025, 12, 1), 1, 2.0)], "training_date date, k int, yhat double")
    sinks.forecast_history_sink(day1, path)
    sinks.forecast_history_sink(day2, path)
    sinks.forecast_history_sink(day2.withColumn("yhat", F.lit(5.0)), path)
    rows = sorted((r.training_date, r.yhat) for r in spark.read.parquet(path).collect())
    assert rows == [(D(2025, 11, 30), 1.0), (D(2025, 12, 1), 5.0)]


def test_timeseries_scan_types_time_column(spark, folder):
    path = os.path.join(folder, "ts")
    inline_table(spark, [("2024-01-01 00:00:00", 1)], "ts string, v int").write.parquet(path)
    df = timeseries_scan(spark, path, "ts", "yyyy-MM-dd HH:mm:ss")
    assert df.schema["ts"].dataType.simpleString() == "timestamp_ntz"


def test_snapshot_as_of_load(spark):
    df = inline_table(spark, [(1, 0), (2, 1), (3, 2)], "v int, load_id long")
    assert snapshot_as_of(df).count() == 3 and snapshot_as_of(df, 1).count() == 2


def test_keyed_fetch_reports_failures(spark, folder):
    quotes_dir = os.path.join(folder, "quotes")
    os.makedirs(quotes_dir)
    for t in ("AAA", "BBB"):
        pd.DataFrame({"ticker": [t, t], "close": [1.0, 2.0]}).to_parquet(os.path.join(quotes_dir, f"{t}.parquet"))

    def fetch(ticker, start, end):
        return pd.read_parquet(os.path.join(quotes_dir, f"{ticker}.parquet"))

    keys = inline_table(spark, [("AAA",), ("BBB",), ("ZZZ",), ("AAA",)], "ticker string")
    got = keyed_fetch(keys, "ticker", fetch, "ticker string, close double", on_error="report").collect()
    assert sorted((r.ticker, r.close) for r in got if r.fetch_error is None) == [
        ("AAA", 1.0), ("AAA", 2.0), ("BBB", 1.0), ("BBB", 2.0)]
    assert [r.ticker for r in got if r.fetch_error is not None] == ["ZZZ"]
    skipped = keyed_fetch(keys, "ticker", fetch, "ticker string, close double", on_error="skip")
    assert skipped.count() == 4
    with pytest.raises(Exception):
        keyed_fetch(keys, "ticker", fetch, "ticker string, close double").collect()


def test_top_down_allocations_sum_to_parent(spark):
    rows = [(s, 1, D(2024, 1, 1) + dt.timedelta(days=d), float(10 * s + d % 7)) for s in (1, 2, 3) for d in range(60)]
    df = spark.createDataFrame(rows, "store int, item int, date date, sales double")
    for model in forecasting.MODELS:
        alloc = forecasting.forecast_top_down(df, ["store", "item"], ["item"], "date", "sales", 10, model)
        parent = forecasting.forecast(df.groupBy("item", "date").agg(F.sum("sales").alias("sales")),
                                      ["item"], "date", "sales", 10, model)
        sums = {r.ds: r.s for r in alloc.groupBy("ds").agg(F.sum("yhat").alias("s")).collect()}
        for r in parent.collect():
            assert sums[r.ds] == pytest.approx(r.yhat, rel=1e-9)


def test_rolling_backtest_counts_from_origin(spark):
    rows = [(1, D(2024, 1, 1) + dt.timedelta(days=d), float(d % 7 + 5)) for d in range(40)]
    df = spark.createDataFrame(rows, "k int, date date, y double")
    origins = ["2024-02-20", "2024-02-21"]
    for model in forecasting.MODELS:
        out = forecasting.rolling_backtest(df, ["k"], "date", "y", origins, 2, model).collect()
        assert sorted((r.training_date.isoformat(), r.ds.isoformat()) for r in out) == [
            ("2024-02-20", "2024-02-21"), ("2024-02-20", "2024-02-22"),
            ("2024-02-21", "2024-02-22"), ("2024-02-21", "2024-02-23")]
