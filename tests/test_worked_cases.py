"""Small hand-built inputs with known answers, including NULLs and repeats."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidecast.functions.calendar import date_spine, utc_day, weekday_sat0
from tidecast.functions.rows import replicate_rows
from tidecast.operators import hierarchy, market, metrics, profile, risk, series
from tidecast.operators.features import FeatureLookupError, feature_lookup
from tidecast.sources.sales import current_sales, quarantine_sales

D = dt.date


def test_holdout_split_null_time_in_neither(spark):
    df = spark.createDataFrame([(D(2017, 11, 30),), (D(2017, 12, 1),), (None,)], "date date")
    out = {r.date: r.split for r in series.holdout_split(df, "date", "2017-12-01").collect()}
    assert out == {D(2017, 11, 30): "train", D(2017, 12, 1): "test"}


def test_weekday_profile_saturday_is_zero(spark):
    rows = [(D(2017, 12, 2), 3), (D(2017, 12, 2), 5), (D(2017, 12, 9), 4), (D(2017, 12, 3), 7),
            (D(2017, 12, 4), None)]
    df = spark.createDataFrame(rows, "date date, sales int")
    out = {(r.year, r.weekday): r.avg_total for r in profile.weekday_profile(df, "date", "sales").collect()}
    assert out == {(2017, 0): 6.0, (2017, 1): 7.0}


def test_weekday_numbering(spark):
    df = spark.createDataFrame([(D(2024, 1, 6) + dt.timedelta(days=i),) for i in range(7)], "d date")
    assert [r[0] for r in df.select(weekday_sat0("d")).collect()] == list(range(7))


def test_shares_and_allocation(spark):
    sales = spark.createDataFrame([(1, 10, 30), (1, 20, 10), (2, 10, 5)], "item int, store int, sales int")
    shares = hierarchy.share_of_parent(sales, ["item", "store"], ["item"], "sales")
    got = {(r.item, r.store): r.ratio for r in shares.collect()}
    assert got == {(1, 10): 0.75, (1, 20): 0.25, (2, 10): 1.0}
    fc = spark.createDataFrame([(1, D(2018, 1, 1), 20.0), (3, D(2018, 1, 1), 7.0)], "item int, ds date, yhat double")
    alloc = hierarchy.allocate_forecast(fc, shares.select("item", "store", "ratio"), ["item"]).collect()
    by = {(r.item, r.store): r.yhat for r in alloc}
    assert by[(1, 10)] == 15.0 and by[(1, 20)] == 5.0
    assert by[(2, 10)] is None and [r.ds for r in alloc if r.item == 2] == [None]
    assert by[(3, None)] is None


def test_interval_metrics_worked_case(spark):
    rows = [(1, 10, 9.0, 8.0, 12.0), (1, 8, 10.0, 8.0, 12.0), (1, 12, 10.0, 8.0, 12.0), (1, 11, 10.0, 8.0, 12.0)]
    df = spark.createDataFrame(rows, "k int, y int, yhat double, yhat_lower double, yhat_upper double")
    r = metrics.interval_metrics(df, ["k"]).first()
    assert r.mse == pytest.approx(2.5) and r.rmse == pytest.approx(1.5811, abs=1e-4) and r.mae == pytest.approx(1.5)
    assert r.accuracy == 0.5 and r.stocked == 0.75


def test_coverage_counts_null_bounds_as_miss(spark):
    df = spark.createDataFrame([(5, 4.0, 1.0, 9.0), (5, 4.0, None, None)],
                               "y int, yhat double, yhat_lower double, yhat_upper double")
    r = metrics.coverage(df).first()
    assert (r.n, r.accuracy, r.stocked) == (2, 0.5, 0.5)
    empty = metrics.coverage(df.limit(0)).first()
    assert empty.n == 0 and empty.accuracy is None


def test_business_day_fill_worked_case(spark):
    rows = [("A", D(2024, 1, 4), 10.0), ("A", D(2024, 1, 6), 12.0), ("A", D(2024, 1, 9), None),
            ("A", D(2024, 1, 11), 15.0)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    out = [(r.date, r.close) for r in market.business_day_fill(df, values=["close"]).orderBy("date").collect()]
    assert out == [(D(2024, 1, 4), 10.0), (D(2024, 1, 5), 10.0), (D(2024, 1, 8), 12.0), (D(2024, 1, 9), None),
                   (D(2024, 1, 10), None), (D(2024, 1, 11), 15.0)]


def test_log_returns_worked_case(spark):
    rows = [("A", D(2024, 1, i + 1), v) for i, v in enumerate([100.0, 110.0, None, 99.0])]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    out = [r["return"] for r in market.log_returns(df, ["ticker"], "date", "close").orderBy("date").collect()]
    assert out[0] == 0.0 and out[1] == pytest.approx(0.095310, abs=1e-6) and out[2] == pytest.approx(-0.105361, abs=1e-6)


def test_log_returns_sum_to_log_ratio(spark):
    closes = [5.0, 7.5, 6.0, 6.0, 9.25, 3.5]
    df = spark.createDataFrame([("A", D(2024, 1, i + 1), v) for i, v in enumerate(closes)],
                               "ticker string, date date, close double")
    total = market.log_returns(df, ["ticker"], "date", "close").agg(F.sum("return")).first()[0]
    assert total == pytest.approx(math.log(closes[-1] / closes[0]))


def test_factor_returns_inverted(spark):
    rows = [("A", D(2024, 1, 1), 100.0), ("A", D(2024, 1, 2), 110.0), ("A", D(2024, 1, 3), 99.0)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    out = [r["return"] for r in market.factor_returns(df, inverted=True).orderBy("date").collect()]
    assert out[0] is None and out[1] == pytest.approx(-0.095310, abs=1e-6) and out[2] == pytest.approx(0.105361, abs=1e-6)


def test_factor_returns_missing_days_are_null(spark):
    rows = [("A", D(2024, 1, 1), 1.0), ("A", D(2024, 1, 2), 2.0), ("B", D(2024, 1, 2), 3.0), ("B", D(2024, 1, 3), 6.0)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    out = {(r.ticker, r.date): r["return"] for r in market.factor_returns(df).collect()}
    assert len(out) == 6
    assert out[("B", D(2024, 1, 2))] is None and out[("A", D(2024, 1, 3))] is None
    assert out[("B", D(2024, 1, 3))] == pytest.approx(math.log(2.0))


def test_date_spine(spark):
    df = spark.createDataFrame([(D(2017, 11, 30), D(2017, 12, 7)), (D(2017, 12, 1), D(2017, 12, 1))], "s date, e date")
    days = [r.ds for r in date_spine(df, "s", "e").collect()]
    assert len(days) == 7 and max(days) == D(2017, 12, 6)


def test_distribution_and_var(spark):
    df = spark.createDataFrame([("A", float(v)) for v in [1, 2, 3, 4, 5]], "k string, r double")
    s = risk.distribution_summary(df, ["k"], "r").first()
    assert s.mean == 3 and s.sd == pytest.approx(1.414214, abs=1e-6)
    h = spark.createDataFrame([("A", v) for v in [-0.04, -0.02, 0.0, 0.01, 0.03]], "k string, r double")
    assert risk.historical_var(h, ["k"], "r").first().loss == pytest.approx(0.036)


def test_density_histogram_integrates_to_one(spark):
    vals = [0.0, 0.1, 0.1, 0.5, 0.99, 1.0, None]
    df = spark.createDataFrame([("A", v) for v in vals], "k string, r double")
    rows = risk.density_histogram(df, ["k"], "r", bins=50).collect()
    assert len(rows) == 50 and sum(r.n for r in rows) == 6
    assert sum(r.density * 0.02 for r in rows) == pytest.approx(1.0)
    assert [r.n for r in rows if r.bin == 50] == [2]


def test_approx_var_rank_close(spark):
    vals = [((i * 37) % 101) / 1000.0 - 0.05 for i in range(400)]
    df = spark.createDataFrame([("A", v) for v in vals], "k string, r double")
    loss = risk.historical_var(df, ["k"], "r", approximate=True).first().loss
    ranked = sorted(vals)
    pos = ranked.index(-loss)
    assert abs(pos - 0.05 * len(vals)) <= 0.01 * len(vals) + 1


def test_current_sales_latest_arrival_wins(spark):
    t = dt.datetime
    rows = [(D(2024, 1, 1), 1, 1, 5, t(2024, 1, 2)), (D(2024, 1, 1), 1, 1, 7, t(2024, 1, 9)),
            (D(2024, 1, 1), 1, 1, 7, t(2024, 1, 9)), (D(2024, 1, 2), 1, 1, None, t(2024, 1, 3)),
            (None, 1, 1, 3, t(2024, 1, 3)), (D(2024, 1, 3), 1, None, 3, t(2024, 1, 3))]
    df = spark.createDataFrame(rows, "date date, store long, item long, sales int, arrived_at timestamp")
    got = {r.date: r.sales for r in current_sales(df).collect()}
    assert got == {D(2024, 1, 1): 7, D(2024, 1, 2): None}


def test_quarantine_partitions_the_input(spark, data_dirs):
    raw = spark.read.parquet(data_dirs["odd"] + "/daily_sales.parquet")
    stores = spark.read.parquet(data_dirs["odd"] + "/stores.parquet")
    rejected = quarantine_sales(raw, stores)
    known = stores.select(F.col("store_id").alias("store"))
    accepted = current_sales(raw.join(known, "store", "left_semi"))
    assert rejected.count() + accepted.count() == raw.count()
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {
        "null_date", "null_item", "unknown_store", "repeat", "superseded"}
    back = rejected.drop("reason").unionByName(
        raw.join(accepted.select("date", "store", "item", "arrived_at"), ["date", "store", "item", "arrived_at"],
                 "left_semi").dropDuplicates())
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_replicate_rows_splits_large_counts(spark):
    df = spark.createDataFrame([("a", 5), ("b", 0), ("c", 23)], "k string, n long")
    out = replicate_rows(df, "n", chunk=4).groupBy("k").count().collect()
    assert {r.k: r["count"] for r in out} == {"a": 5, "c": 23}


def test_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30),)], "ts timestamp")
    assert df.select(utc_day("ts")).first()[0] == D(2024, 1, 1)


def test_feature_lookup_rejects_clash_and_repeats(spark):
    rows = spark.createDataFrame([(1, 5)], "store long, sales int")
    clash = spark.createDataFrame([(1, 3)], "store_id long, sales int")
    with pytest.raises(FeatureLookupError):
        feature_lookup(rows, clash, "store", "store_id")
    twice = spark.createDataFrame([(1, "n"), (1, "s")], "store_id long, region string")
    with pytest.raises(FeatureLookupError):
        feature_lookup(rows, twice, "store", "store_id")
    missing = spark.createDataFrame([(2, "n")], "store_id long, region string")
    assert feature_lookup(rows, missing, "store", "store_id", label="sales").first().region is None
