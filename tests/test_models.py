"""Forecast models and simulations: recovery, round trips, leakage, repeatability."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidecast.operators import seasonal_index as si
from tidecast.operators import trend_seasonal as ts

EPOCH = dt.date(1970, 1, 1)


def planted(t):
    return (50 + 0.02 * t) * (1 + 0.2 * np.sin(2 * np.pi * t / 7) + 0.1 * np.sin(2 * np.pi * t / 365.25))


@pytest.fixture(scope="module")
def planted_df(spark):
    start = 18000
    t = np.arange(3 * 365)
    rows = [(1, EPOCH + dt.timedelta(days=int(start + i)), float(v)) for i, v in zip(t, planted(t))]
    rows += [(2, EPOCH + dt.timedelta(days=int(start)), 5.0)]
    return spark.createDataFrame(rows, "k long, date date, y double"), start, len(t)


def test_trend_seasonal_recovers_planted_series(planted_df):
    df, start, n = planted_df
    fc = ts.forecast_trend_seasonal(df, ["k"], "date", "y", 30).orderBy("ds").collect()
    assert [r.k for r in fc] == [1] * 30
    assert fc[0].ds == EPOCH + dt.timedelta(days=start + n)
    truth = planted(np.arange(n, n + 30))
    err = np.abs(np.array([r.yhat for r in fc]) / truth - 1)
    assert err.max() < 0.01
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in fc)


def test_trend_model_table_forecasts_like_the_fit(spark, planted_df):
    df, _, _ = planted_df
    model = ts.fit_trend_seasonal(df, ["k"], "date", "y")
    direct = {r.ds: r.yhat for r in ts.forecast_from_trend_model(model, ["k"], 30).collect()}
    fit = ts.fit_arrays(np.array([(r.date - EPOCH).days for r in df.filter("k = 1").collect()]),
                        np.array([r.y for r in df.filter("k = 1").collect()]))
    assert fit["n_rows"] == 3 * 365
    stored = spark.createDataFrame(model.collect(), model.schema)
    again = {r.ds: r.yhat for r in ts.forecast_from_trend_model(stored, ["k"], 30).collect()}
    assert direct.keys() == again.keys()
    for d in direct:
        assert again[d] == pytest.approx(direct[d], rel=1e-12)


def test_seasonal_index_model_table_round_trip(spark, planted_df):
    df, _, _ = planted_df
    fc = {r.ds: r.yhat for r in si.forecast_seasonal_index(df, ["k"], "date", "y").filter("k = 1").collect()}
    model = si.fit_seasonal_index(si.seasonal_cells(df, ["k"], "date", "y"), ["k"])
    row = model.filter("k = 1").first()
    assert len(row.weekday_index) == 7 and len(row.month_index) == 12
    for ds, yhat in fc.items():
        t = (ds - EPOCH).days
        g = row.intercept + row.slope * t
        expect = g * row.weekday_index[ds.weekday()] * row.month_index[ds.month - 1]
        assert yhat == pytest.approx(expect, rel=1e-12)


def test_backtests_do_not_see_the_future(spark, planted_df):
    df, start, n = planted_df
    origin = EPOCH + dt.timedelta(days=start + n - 10)
    later = df.withColumn("y", F.when(F.col("date") > F.lit(origin), F.col("y") * 3).otherwise(F.col("y")))
    for fit in (
        lambda d: si.seasonal_index_backtest(d, ["k"], "date", "y", [origin.isoformat()]),
        lambda d: ts.forecast_from_trend_model(
            ts.fit_trend_seasonal_origins(d, ["k"], "date", "y", [origin.isoformat()]), ["k"], 1,
            start=F.date_add(F.col("training_date"), 1), extra=["training_date"]),
    ):
        a = {(r.k, r.ds): r.yhat for r in fit(df).collect()}
        b = {(r.k, r.ds): r.yhat for r in fit(later).collect()}
        assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k], rel=1e-12) for k in a)


def test_seasonal_backtest_equals_separate_fits(spark, planted_df):
    df, start, n = planted_df
    origins = [(EPOCH + dt.timedelta(days=start + n - k)).isoformat() for k in (3, 2, 1)]
    bt = {(r.training_date.isoformat(), r.k): r.yhat for r in
          si.seasonal_index_backtest(df, ["k"], "date", "y", origins).collect()}
    for o in origins:
        alone = si.forecast_seasonal_index(df.filter(F.col("date") <= F.lit(o)), ["k"], "date", "y", 1).collect()
        for r in alone:
            assert bt[(o, r.k)] == pytest.approx(r.yhat, rel=1e-9)


def _params(spark, sigma=0.04):
    return spark.createDataFrame([(1, 10.0, 0.05, sigma, 365, 10000), (2, 10.0, None, 0.1, 365, 10),
                                  (3, 10.0, 0.05, -0.1, 365, 10), (4, 0.0, 0.05, 0.1, 365, 10)],
                                 "instrument_id long, start_price double, mu double, sigma double, days int, trials int")


def test_forecast_series_interval_widens_with_level(planted_df):
    from tidecast.operators import forecasting

    df, _, _ = planted_df
    narrow = {r.ds: r.yhat_upper - r.yhat_lower for r in forecasting.forecast_series(df, ["k"], "date", "y", 5, 0.8)
              .filter("k = 1").collect()}
    wide = {r.ds: r.yhat_upper - r.yhat_lower for r in forecasting.forecast_series(df, ["k"], "date", "y", 5, 0.99)
            .filter("k = 1").collect()}
    assert narrow.keys() == wide.keys() and all(wide[d] > narrow[d] for d in wide)


def test_model_tables_have_one_row_per_fitted_series(planted_df):
    from tidecast.operators import forecasting

    df, _, _ = planted_df
    for model in forecasting.MODELS:
        table = forecasting.model_table(df, ["k"], "date", "y", model).collect()
        assert [r.k for r in table] == [1]


def test_model_selection_picks_lowest_rmse(spark, data_dirs):
    from tidecast.operators import forecasting, metrics
    from tidecast.plans import forecasting as jobs
    from tidecast.plans.common import sales_now

    d = data_dirs["sf0.001"]
    chosen = {(r.store, r.item): (r.model, r.rmse) for r in jobs.forecast_model_selection(spark, d).collect()}
    current = sales_now(spark, d)
    train = current.filter("sales IS NOT NULL AND date < DATE'2025-12-01'")
    actual = current.filter("sales IS NOT NULL AND date >= DATE'2025-12-01'")
    scores = {}
    for model in forecasting.MODELS:
        fc = forecasting.forecast(train, ["store", "item"], "date", "sales", 30, model)
        for r in metrics.point_metrics(metrics.attach_actuals(fc, actual, ["store", "item"]), ["store", "item"]).collect():
            scores.setdefault((r.store, r.item), []).append((r.rmse, model))
    assert chosen.keys() == scores.keys()
    for key, cands in scores.items():
        best = min(cands)
        assert chosen[key][0] == best[1] and chosen[key][1] == pytest.approx(best[0])


def test_every_row_counts_and_both_seasons_are_fitted():
    fit = ts.fit_arrays(np.array([0.0, 20000.0, 20001.0, 20002.0]), np.array([3.0, 5.0, 6.0, 7.0]))
    assert fit["n_rows"] == 4 and len(fit["weekly"]) == 6 and len(fit["yearly"]) == 20
    assert ts.fit_arrays(np.array([0.0, 20000.0]), np.array([3.0, 5.0]))["n_rows"] == 2


def test_one_misdated_row_barely_moves_the_forecast(spark):
    t = np.arange(3 * 365)
    rows = [(1, EPOCH, 60.0)] + [(1, EPOCH + dt.timedelta(days=int(18000 + i)), float(planted(i))) for i in t]
    df = spark.createDataFrame(rows, "k long, date date, y double")
    fc = ts.forecast_trend_seasonal(df, ["k"], "date", "y", 30).orderBy("ds").collect()
    assert np.abs(np.array([r.yhat for r in fc]) / planted(np.arange(3 * 365, 3 * 365 + 30)) - 1).max() < 0.03


def test_a_day_refitted_alone_equals_the_same_day_in_a_list(planted_df):
    df, start, n = planted_df
    days = [(EPOCH + dt.timedelta(days=start + n - k)).isoformat() for k in (3, 2, 1)]
    listed = {r.training_date: r for r in ts.fit_trend_seasonal_origins(df, ["k"], "date", "y", days).collect() if r.k == 1}
    alone = ts.fit_trend_seasonal_origins(df, ["k"], "date", "y", days[-1:]).filter("k = 1").first()
    assert listed[alone.training_date] == alone


def test_two_row_series_have_no_seasonal_index_deviation(spark):
    draw = np.random.default_rng(4)
    rows = [(k, EPOCH + dt.timedelta(days=int(d)), float(draw.integers(1, 200)))
            for k in range(200) for d in draw.choice(np.arange(18600, 20400), 2, replace=False)]
    df = spark.createDataFrame(rows, "k long, date date, y double")
    model = si.fit_seasonal_index(si.seasonal_cells(df, ["k"], "date", "y"), ["k"]).collect()
    assert len(model) == 200 and max(r.resid_sd for r in model) < 1e-7


def test_monte_carlo_from_quotes_estimates(spark, data_dirs):
    import pandas as pd

    from tidecast.plans import market

    d = data_dirs["sf0.001"]
    got = {r.ticker: r for r in market.monte_carlo_var_from_quotes(spark, d).collect()}
    q = pd.read_parquet(d + "/quotes.parquet").drop_duplicates()
    q = q[q["close"].notna() & (q["close"] > 0)].sort_values(["ticker", "date"])
    assert got
    for ticker, g in q.groupby("ticker"):
        s = (g["close"] / g["close"].shift(1) - 1).dropna()
        if len(s) < 2:
            assert ticker not in got
            continue
        r = got[ticker]
        mu, sigma = s.mean() * 365, s.std(ddof=0) * math.sqrt(365)
        assert r.mu == pytest.approx(mu, rel=1e-9) and r.sigma == pytest.approx(sigma, rel=1e-9)
        assert r.start_price == pytest.approx(g["close"].iloc[-1], rel=1e-12)
        ref = r.start_price * math.exp(364 * (mu / 365 - sigma ** 2 / 730)
                                       - 1.6448536269514722 * sigma * math.sqrt(364 / 365))
        assert r.price_quantile == pytest.approx(ref, rel=0.01 + 0.1 * sigma)
        assert r.loss == pytest.approx(r.start_price - r.price_quantile)


def test_daily_retrain_sees_rows_between_training_days(spark, data_dirs, scratch):
    import tempfile

    from tidecast.plans import forecasting
    from tidecast.plans.common import sales_now

    d = data_dirs["sf0.001"]
    out = tempfile.mkdtemp(prefix="retrain-", dir=scratch)
    forecasting.daily_retrain_backtest(spark, d, training_days=["2025-11-30", "2025-12-02"], out_dir=out)
    stored = spark.read.parquet(out + "/daily_retrain_history")
    current = sales_now(spark, d).filter("date <= DATE'2025-12-02'")
    assert stored.count() == current.count()
    assert stored.filter("date = DATE'2025-12-01'").count() == current.filter("date = DATE'2025-12-01'").count()


def test_origins_without_new_rows_are_not_fitted_again(monkeypatch):
    fitted = []
    fit_arrays = ts.fit_arrays
    monkeypatch.setattr(ts, "fit_arrays", lambda days, *rest: fitted.append(len(days)) or fit_arrays(days, *rest))
    days, y = np.arange(20_000, 20_100), np.arange(100.0)
    fits = ts.fit_prefixes(days, y, [19_000, 20_049, 20_099, 20_100, 20_101])
    assert fitted == [50, 100]
    assert fits == [None, fit_arrays(days[:50], y[:50])] + [fit_arrays(days, y)] * 3
