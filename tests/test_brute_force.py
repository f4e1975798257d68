"""Operators against plain-Python versions on small generated inputs with NULLs,
repeated rows and corrections."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidecast.operators import market, series
from tidecast.sources.sales import current_sales

DAY0 = dt.date(2024, 1, 1)
T0 = dt.datetime(2024, 1, 1)

sales_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 6)), st.integers(1, 2), st.one_of(st.none(), st.integers(1, 2)),
              st.one_of(st.none(), st.integers(-3, 9)), st.integers(0, 4)),
    min_size=0, max_size=30)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _sales_df(spark, rows):
    data = [(None if d is None else DAY0 + dt.timedelta(days=d), s, i, v, T0 + dt.timedelta(hours=h))
            for d, s, i, v, h in rows]
    # Identical copies of the first rows, as re-deliveries.
    data += data[:3]
    return spark.createDataFrame(data, "date date, store long, item long, sales int, arrived_at timestamp"), data


@SLOW
@given(rows=sales_rows)
def test_current_sales_matches_python(spark, rows):
    df, data = _sales_df(spark, rows)
    groups = {}
    for d, s, i, v, a in data:
        if d is not None and i is not None:
            groups.setdefault((d, s, i), []).append((a, v))
    got = {(r.date, r.store, r.item): (r.sales, r.arrived_at) for r in current_sales(df).collect()}
    assert set(got) == set(groups)
    for key, versions in groups.items():
        top = max(a for a, _ in versions)
        figures = {v for a, v in versions if a == top}
        # Different figures tied on the latest arrival are outside the input's promise: any one may win.
        assert got[key][1] == top and got[key][0] in figures


@SLOW
@given(days=st.lists(st.tuples(st.integers(1, 2), st.integers(0, 40)), min_size=0, max_size=25))
def test_gap_days_matches_python(spark, days):
    rows = [(k, DAY0 + dt.timedelta(days=d)) for k, d in days] + [(k, DAY0 + dt.timedelta(days=d)) for k, d in days[:2]]
    df = spark.createDataFrame(rows, "k long, date date")
    want = set()
    for k in {k for k, _ in days}:
        present = {d for kk, d in days if kk == k}
        want |= {(k, DAY0 + dt.timedelta(days=x)) for x in range(min(present) + 1, max(present)) if x not in present}
    got = {(r.k, r.missing_date) for r in series.gap_days(df, ["k"], "date").collect()}
    assert got == want


@SLOW
@given(quotes=st.dictionaries(st.integers(0, 30), st.one_of(st.none(), st.floats(1, 100)), max_size=15))
def test_business_day_fill_matches_python(spark, quotes):
    rows = [("A", DAY0 + dt.timedelta(days=d), c) for d, c in quotes.items()]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    want = {}
    if quotes:
        for x in range(min(quotes), max(quotes) + 1):
            day = DAY0 + dt.timedelta(days=x)
            if day.weekday() < 5:
                want[day] = quotes[max(d for d in quotes if d <= x)]
    got = {r.date: r.close for r in market.business_day_fill(df, values=["close"]).collect()}
    assert got == want


@SLOW
@given(closes=st.lists(st.one_of(st.none(), st.just(0.0), st.floats(0.5, 50)), min_size=0, max_size=20))
def test_log_returns_match_python(spark, closes):
    import math

    rows = [("A", DAY0 + dt.timedelta(days=i), c) for i, c in enumerate(closes)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    kept = [(DAY0 + dt.timedelta(days=i), c) for i, c in enumerate(closes) if c is not None]
    want = {}
    for n, (day, c) in enumerate(kept):
        if n == 0:
            want[day] = 0.0
        else:
            prev = kept[n - 1][1]
            want[day] = math.log(c / prev) if prev != 0 and c / prev > 0 else None
    got = {r.date: r["return"] for r in market.log_returns(df, ["ticker"], "date", "close").collect()}
    assert got.keys() == want.keys()
    for day, v in want.items():
        assert (got[day] is None) == (v is None)
        if v is not None:
            assert abs(got[day] - v) <= 1e-12 * max(1.0, abs(v))


@SLOW
@given(values=st.lists(st.floats(-1, 1), min_size=1, max_size=40))
def test_density_histogram_matches_python(spark, values):
    import math

    from tidecast.operators import risk

    df = spark.createDataFrame([("A", v) for v in values], "k string, r double")
    got = {r.bin: r.n for r in risk.density_histogram(df, ["k"], "r", bins=5).collect()}
    lo, hi = min(values), max(values)
    if lo == hi:
        assert got == {}
        return
    w = (hi - lo) / 5
    want = {b: 0 for b in range(1, 6)}
    for v in values:
        want[min(math.floor((v - lo) / w) + 1, 5)] += 1
    assert sum(got.values()) == len(values)
    assert got == want
