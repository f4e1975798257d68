"""Market jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from tests.conftest import check_against_sql
from tidecast.plans import market

JOBS = [
    (market.business_day_fill, market.BUSINESS_DAY_FILL_SQL),
    (market.quotes_etl, market.QUOTES_ETL_SQL),
    (market.factor_returns, market.FACTOR_RETURNS_SQL),
    (market.ticker_returns_table, market.TICKER_RETURNS_TABLE_SQL),
    (market.log_returns, market.LOG_RETURNS_SQL),
    (market.return_distribution_summary, market.RETURN_DISTRIBUTION_SUMMARY_SQL),
    (market.return_density_histogram, market.RETURN_DENSITY_HISTOGRAM_SQL),
    (market.normal_density_grid, market.NORMAL_DENSITY_GRID_SQL),
    (market.historical_var, market.HISTORICAL_VAR_SQL),
    (market.parametric_var, market.PARAMETRIC_VAR_SQL),
    (market.portfolio_var, market.PORTFOLIO_VAR_SQL),
    (market.portfolio_var_backtest, market.PORTFOLIO_VAR_BACKTEST_SQL),
    (market.portfolio_daily_returns, market.PORTFOLIO_DAILY_RETURNS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, data_dirs, folder, job, sql):
    check_against_sql(spark, data_dirs[folder], job, sql)
