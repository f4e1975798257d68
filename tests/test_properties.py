"""Laws that hold on any data: shares, metric orderings, independence from partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidecast.plans import evaluation, market, seasonal


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shares_sum_to_one(spark, data_dirs, folder):
    shares = evaluation.share_of_parent(spark, data_dirs[folder])
    sums = shares.filter("item_sales != 0").groupBy("item").agg(F.sum("ratio").alias("s")).collect()
    assert sums and all(r.s == pytest.approx(1.0) for r in sums)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_metric_orderings(spark, data_dirs, folder):
    for r in evaluation.interval_metrics(spark, data_dirs[folder]).collect():
        assert r.accuracy <= r.stocked
        if r.mae is not None:
            assert r.mae <= r.rmse + 1e-12
    for r in seasonal.seasonal_index_coverage_report(spark, data_dirs[folder]).collect():
        assert r.accuracy <= r.stocked


def test_lineage_never_decreases(spark, data_dirs):
    rows = sorted(seasonal.training_lineage(spark, data_dirs["odd"]).collect())
    for a, b in zip(rows, rows[1:]):
        assert a.n_rows <= b.n_rows and a.n_series <= b.n_series and a.data_as_of <= b.data_as_of


@pytest.mark.parametrize("job", [seasonal.forecast_seasonal_index, evaluation.select_best_model,
                                 market.portfolio_var, market.historical_var])
def test_results_do_not_depend_on_partitioning(spark, data_dirs, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, job(spark, data_dirs["odd"]).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(map(tuple, job(spark, data_dirs["odd"]).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert u == pytest.approx(v, rel=1e-9) if isinstance(u, float) else u == v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_holdout_accuracy_laws(spark, data_dirs, folder):
    rows = seasonal.holdout_forecast_accuracy(spark, data_dirs[folder]).collect()
    assert rows
    for r in rows:
        assert r.n > 0 and r.accuracy <= r.stocked and r.mae <= r.rmse + 1e-12
        assert r.rmse == pytest.approx(r.mse ** 0.5)
    for r in evaluation.holdout_model_comparison(spark, data_dirs[folder]).collect():
        assert r.model in ("per_series", "top_down") and r.mae <= r.rmse + 1e-12
