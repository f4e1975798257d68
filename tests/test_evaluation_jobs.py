"""Stored-forecast jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from tests.conftest import check_against_sql
from tidecast.plans import evaluation as ev

JOBS = [
    (ev.attach_actuals, ev.ATTACH_ACTUALS_SQL),
    (ev.point_metrics, ev.POINT_METRICS_SQL),
    (ev.interval_metrics, ev.INTERVAL_METRICS_SQL),
    (ev.overall_coverage, ev.OVERALL_COVERAGE_SQL),
    (ev.daily_forecast_evaluation, ev.DAILY_FORECAST_EVALUATION_SQL),
    (ev.share_of_parent, ev.SHARE_OF_PARENT_SQL),
    (ev.aggregate_series, ev.AGGREGATE_SERIES_SQL),
    (ev.allocate_forecast, ev.ALLOCATE_FORECAST_SQL),
    (ev.forecast_overview, ev.FORECAST_OVERVIEW_SQL),
    (ev.holdout_model_comparison, ev.HOLDOUT_MODEL_COMPARISON_SQL),
    (ev.select_best_model, ev.SELECT_BEST_MODEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, data_dirs, folder, job, sql):
    check_against_sql(spark, data_dirs[folder], job, sql)
