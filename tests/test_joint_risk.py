"""Joint simulation of holdings and the backtest of value at risk, on returns made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tidecast.operators.joint_risk import joint_moments, portfolio_monte_carlo_var
from tidecast.operators.risk import portfolio_returns, var_backtest

START = dt.date(2024, 1, 1)


def _tables(spark, moves: dict[str, np.ndarray], holdings):
    rows = [(k, START + dt.timedelta(days=i), float(np.log1p(s))) for k, x in moves.items() for i, s in enumerate(x)]
    return (spark.createDataFrame(rows, "ticker string, date date, r double"),
            spark.createDataFrame(holdings, "portfolio_id long, exchange string, ticker string, weight double"))


@pytest.fixture(scope="module")
def tables(spark):
    """Portfolio 1: correlated holdings; 2: one holding twice over; 3: constant; 4: one date; 5: opposite weights."""
    draw = np.random.default_rng(1)
    shared = draw.normal(0, 0.02, 400)
    moves = {"A": 0.001 + shared + draw.normal(0, 0.005, 400), "B": -0.0005 + 0.7 * shared, "C": 0.002 + 0.7 * shared,
             "D": np.full(400, 0.001), "E": np.array([0.01])}
    held = [(1, "x", "A", 0.5), (1, "x", "B", 1.5), (2, "x", "B", None), (2, "x", "C", 3.0), (3, "x", "D", 2.0),
            (4, "x", "E", 1.0), (5, "x", "A", 1.0), (5, "x", "B", -1.0), (3, "x", "no quotes", 9.0), (1, "x", "A", 0.5)]
    return moves, *_tables(spark, moves, held)


def test_factor_reproduces_the_covariance(tables):
    moves, returns, holdings = tables
    found = {r.portfolio_id: r for r in joint_moments(returns, holdings).collect()}
    assert set(found) == {1, 2, 3, 5}
    for portfolio, names in ((1, "AB"), (2, "BC"), (3, "D")):
        row, x = found[portfolio], np.array([moves[k] for k in names])
        factor = np.array(row.factor).reshape(-1, len(names))
        assert np.allclose(factor.T @ factor, np.atleast_2d(np.cov(x, bias=True)), atol=1e-12)
        assert np.allclose(row.means, x.mean(axis=1)) and (row.n_dates, row.n_holdings) == (400, len(names))


def _reference(moves, weights, trials=200_000):
    """The same law drawn in another way, from Gaussian combinations of the observed days."""
    draw = np.random.default_rng(9)
    x = np.array(moves)
    centred, worth = x - x.mean(axis=1, keepdims=True), np.tile(weights, (trials, 1)).astype(float)
    covariance = np.atleast_2d(np.cov(x, bias=True))
    values, vectors = np.linalg.eigh(covariance)
    root = vectors * np.sqrt(np.maximum(values, 0))
    for _ in range(30):
        worth *= np.maximum(0, 1 + x.mean(axis=1) + draw.standard_normal((trials, len(centred))) @ root.T)
    total = worth.sum(axis=1)
    return total.mean(), 1 - np.quantile(total, 0.05), total.std()


def test_simulation_is_within_its_error(spark, tables):
    moves, returns, holdings = tables
    found = {r.portfolio_id: r for r in portfolio_monte_carlo_var(returns, holdings).collect()}
    for portfolio, names, weights in ((1, "AB", [0.25, 0.75]), (2, "BC", [0.5, 0.5])):
        mean, loss, spread = _reference([moves[k] for k in names], weights)
        assert abs(found[portfolio].mean_final - mean) < 0.05 * spread
        assert abs(found[portfolio].loss - loss) < 0.1 * spread
    assert found[3].mean_final == pytest.approx(1.001 ** 30) and found[3].loss == pytest.approx(1 - 1.001 ** 30)
    assert found[5].loss is None and found[5].mean_final is None


def test_simulation_repeats_for_any_partitioning(spark, tables):
    _, returns, holdings = tables
    first = sorted(map(tuple, portfolio_monte_carlo_var(returns, holdings, trials=1200).collect()), key=str)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = portfolio_monte_carlo_var(returns.repartition(7), holdings.repartition(2), trials=1200)
        assert sorted(map(tuple, again.collect()), key=str) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_backtest_ignores_the_day_and_what_follows(spark, tables):
    moves, returns, holdings = tables
    port = portfolio_returns(returns, holdings).filter("portfolio_id = 1")
    x = np.array([r.port_r for r in port.orderBy("date").collect()])
    losses = np.array([-np.quantile(x[i - 250:i], 0.05) for i in range(250, len(x))])
    breaches = np.flatnonzero(x[250:] < -losses) + 250
    [row] = var_backtest(port).collect()
    assert (row.n_tested, row.n_breaches) == (150, len(breaches)) and row.mean_loss == pytest.approx(losses.mean())
    assert row.last_breach == START + dt.timedelta(days=int(breaches[-1]))


def test_equal_returns_are_no_breach(spark):
    returns, holdings = _tables(spark, {"A": np.full(300, -0.01)}, [(1, "x", "A", 1.0)])
    [row] = var_backtest(portfolio_returns(returns, holdings)).collect()
    assert (row.n_tested, row.n_breaches, row.last_breach) == (50, 0, None)
