"""Physical plans: Python only where it is needed, filters pushed to the scan,
and no window that gathers a whole table into one partition."""

from __future__ import annotations

import re

import pytest

from tidecast.plans import evaluation, market, sales, seasonal

JVM_ONLY = [
    sales.yearly_totals, sales.weekday_profile, sales.series_gap_report, sales.late_arrival_audit,
    evaluation.interval_metrics, evaluation.forecast_overview, evaluation.select_best_model,
    seasonal.forecast_seasonal_index, seasonal.seasonal_index_coverage_report, seasonal.holdout_forecast_accuracy,
    market.business_day_fill, market.factor_returns, market.portfolio_var, market.return_density_histogram,
    market.monte_carlo_var,
]
PYTHON_NODES = re.compile(r"FlatMapGroupsInPandas|MapInPandas|ArrowEvalPython|BatchEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_jvm_only_jobs(spark, data_dirs, job):
    plan = _plan(job(spark, data_dirs["sf0.001"]))
    assert not PYTHON_NODES.search(plan)
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\](, \[|\s*$)", line), line


def test_series_fit_shuffles_once(spark, data_dirs):
    from tidecast.operators import trend_seasonal as ts
    from tidecast.plans import forecasting

    rows = forecasting.training_rows(spark, data_dirs["sf0.001"], "2025-12-01")
    plan = _plan(ts.forecast_trend_seasonal(rows, ["store", "item"], "date", "sales", prepartitioned=True))
    assert plan.count("Exchange") == 1 and "FlatMapGroupsInPandas" in plan


def test_refits_do_not_deal_the_cells_of_each_origin(spark):
    from tidecast.operators import seasonal_index as si

    rows = spark.createDataFrame([(1, "2025-01-01", 5)], "k int, d string, y int").selectExpr("k", "date(d) AS d", "y")
    plan = _plan(si.seasonal_index_backtest(rows, ["k"], "d", "y", ["2025-01-01", "2025-01-02"]))
    assert "Exchange" in plan and "hashpartitioning(training_date" not in plan


def test_refits_deal_the_rows_of_each_series_once(spark):
    from tidecast.operators import seasonal_index as si

    rows = spark.createDataFrame([(1, "2025-01-01", 5)], "k int, d string, y int").selectExpr("k", "date(d) AS d", "y")
    plan = _plan(si.seasonal_index_backtest(rows, ["k"], "d", "y", ["2025-01-01", "2025-01-02"]))
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 2


def test_coverage_merges_only_the_actuals_of_forecast_days(spark, data_dirs):
    plan = _plan(seasonal.seasonal_index_coverage_report(spark, data_dirs["sf0.001"], ["2025-11-30", "2025-12-01"]))
    assert "In(date, [2025-12-01,2025-12-02])" in plan


def test_current_records_are_dealt_once_for_their_months(spark):
    from tidecast.sources.sales import SALES_SCHEMA, current_by_month

    plan = _plan(current_by_month(spark.createDataFrame([], SALES_SCHEMA)))
    assert plan.count("Exchange") == 1


def test_months_of_known_size_are_dealt_without_reading_them_first(spark):
    from tidecast.sources.sales import current_by_month, current_sales

    # 400 series in January, each record delivered twice and corrected later; one in February; one without a store.
    rows = spark.range(1200).selectExpr(
        "date'2025-01-05' AS date", "id % 20 AS store", "id % 400 AS item", "int(if(id < 800, 1, null)) AS sales",
        "timestamp'2025-01-06' + make_interval(0, 0, 0, int(id >= 800)) AS arrived_at", "'2025-01' AS sale_month")
    rows = rows.union(spark.sql("SELECT date'2025-02-01', 1L, 1L, 5, timestamp'2025-02-02', '2025-02'")).union(
        spark.sql("SELECT date'2025-02-01', CAST(null AS BIGINT), 1L, 5, timestamp'2025-02-02', '2025-02'"))
    merged = current_by_month(rows, month_rows={"2025-01": 1200, "2025-02": 2})
    plan = _plan(merged)
    assert "rangepartitioning" not in plan and "ENSURE_REQUIREMENTS" not in plan
    parts = merged.groupBy("sale_month").agg({"*": "count"}).collect()
    assert {r[0]: r[1] for r in parts} == {"2025-01": 400, "2025-02": 1}
    assert merged.select("date", "store", "item", "sales", "arrived_at").exceptAll(current_sales(rows)).count() == 0


def test_quarantine_judges_records_without_joining_them_to_themselves(spark):
    from tidecast.sources.sales import SALES_SCHEMA, quarantine_sales

    plan = _plan(quarantine_sales(spark.createDataFrame([], SALES_SCHEMA), spark.range(1).withColumnRenamed("id", "store_id")))
    assert not re.search(r"Join \[date", plan)
