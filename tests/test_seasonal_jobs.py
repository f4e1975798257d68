"""Seasonal-index jobs against their DuckDB statements."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import check_against_sql
from tidecast.plans import seasonal

JOBS = [
    (seasonal.forecast_seasonal_index, seasonal.FORECAST_SEASONAL_INDEX_SQL),
    (seasonal.holdout_forecast_accuracy, seasonal.HOLDOUT_FORECAST_ACCURACY_SQL),
    (seasonal.seasonal_index_backtest, seasonal.SEASONAL_INDEX_BACKTEST_SQL),
    (seasonal.training_day_models, seasonal.TRAINING_DAY_MODELS_SQL),
    (seasonal.forecasts_from_kept_models, seasonal.SEASONAL_INDEX_BACKTEST_SQL),
    (seasonal.seasonal_index_coverage_report, seasonal.SEASONAL_INDEX_COVERAGE_REPORT_SQL),
    (seasonal.seasonal_index_top_down, seasonal.SEASONAL_INDEX_TOP_DOWN_SQL),
    (seasonal.training_lineage, seasonal.TRAINING_LINEAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, data_dirs, folder, job, sql):
    check_against_sql(spark, data_dirs[folder], job, sql, digits=7)


SALES = "date string, store long, item long, sales long, arrived_at string"


def _land(spark, folder, rows):
    spark.createDataFrame(rows, SALES).withColumns({
        "date": F.to_date("date"), "arrived_at": F.to_timestamp("arrived_at")}).write.mode("append").parquet(f"{folder}/daily_sales.parquet")


def test_kept_models_give_past_forecasts_after_corrections(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    days = ["2025-11-20", "2025-11-21"]
    _land(spark, data, [(f"2025-11-{d:02}", 1, item, 10 * item + d % 5, f"2025-11-{d:02} 20:00:00")
                        for d in range(1, 25) for item in (1, 2)] + [("2025-11-03", 2, 1, 5, "2025-11-03 20:00:00")])
    first = {(r.training_date, r.item): r for r in seasonal.training_day_models(spark, data, days, out).collect()}
    assert len(first) == 4 and {r.n_rows for r in first.values()} == {20, 21}
    assert {r.data_as_of.day for r in first.values()} == {20, 21}
    before = sorted(map(tuple, seasonal.forecasts_from_kept_models(spark, data, days, 3, out).collect()))
    assert len(before) == 12

    _land(spark, data, [("2025-11-21", 1, 1, 900, "2025-11-30 08:00:00")])
    assert sorted(map(tuple, seasonal.forecasts_from_kept_models(spark, data, days, 3, out).collect())) == before
    later = seasonal.forecasts_from_kept_models(spark, data, ["2025-11-22"], 1, out).collect()
    assert max(r.yhat for r in later) > 50

    again = {(r.training_date, r.item): r for r in seasonal.training_day_models(spark, data, days[1:], out).collect()}
    assert {item: r.data_as_of == first[day, item].data_as_of for (day, item), r in again.items()} == {1: False, 2: True}
    for (day, item), r in again.items():
        assert (r.slope == pytest.approx(first[day, item].slope, rel=1e-9)) == (item == 2)
    assert spark.read.parquet(f"{out}/training_day_models").filter("n_rows is not null").count() == 6


def test_backtest_and_coverage_with_missing_and_repeated_records(spark, tmp_path):
    data, days = str(tmp_path / "data"), ["2025-11-20", "2025-11-21"]
    plain = [(f"2025-11-{d:02}", 1, item, 10 * item + d % 5, f"2025-11-{d:02} 20:00:00") for d in range(1, 23) for item in (1, 2)]
    odd = [(None, 1, 1, 7, "2025-11-02 20:00:00"), ("2025-11-02", 1, None, 7, "2025-11-02 20:00:00"),
           ("2025-11-03", 1, 1, None, "2025-11-04 20:00:00"), ("2025-11-22", 1, 2, None, "2025-11-23 20:00:00"),
           ("2025-11-21", 1, 1, 900, "2025-11-23 20:00:00"), ("2025-11-20", 3, 1, 4, "2025-11-20 20:00:00")]
    _land(spark, data, plain + plain[:9] + odd)
    got = {(str(r.training_date), r.item): r.yhat
           for r in seasonal.seasonal_index_backtest(spark, data, days, str(tmp_path / "out")).collect()}
    for day in days:
        cutoff = str(date.fromisoformat(day) + timedelta(days=1))
        alone = seasonal.forecast_seasonal_index(spark, data, cutoff, 1).collect()
        assert {r.item: pytest.approx(r.yhat, rel=1e-9) for r in alone} == {i: y for (d, i), y in got.items() if d == day}
    report = {str(r.training_date): r for r in seasonal.seasonal_index_coverage_report(spark, data, days).collect()}
    assert {day: r.n for day, r in report.items()} == {"2025-11-20": 2, "2025-11-21": 1}
    assert report["2025-11-20"].mae == pytest.approx(
        (abs(900 - got["2025-11-20", 1]) + abs(21 - got["2025-11-20", 2])) / 2)
