"""Features as known on each day, against a plain reading of the records."""

from __future__ import annotations

import datetime as dt
import random

from tidecast.operators.history_features import point_in_time_features

SCHEMA = "date date, store long, item long, sales int, arrived_at timestamp"
START = dt.date(2025, 1, 1)


def _records():
    """Made-up figures: late, corrected, missing, repeated, and some that arrive exactly at midnight."""
    draw = random.Random(11)
    rows = []
    for item in (1, 2):
        for n in range(420):
            if draw.random() < 0.2:
                continue
            arrival = dt.datetime.combine(START + dt.timedelta(days=n + draw.choice([0, 1, 1, 1, 2, 9, 30])), dt.time())
            for _ in range(draw.choice([1, 1, 2, 3])):
                arrival += dt.timedelta(hours=draw.choice([0, 3, 12, 24, 200]), seconds=1 if draw.random() < 0.5 else 0)
                if not any(r[0] == START + dt.timedelta(days=n) and r[2] == item and r[4] == arrival for r in rows):
                    rows.append((START + dt.timedelta(days=n), 5, item, draw.choice([None, -3, 0, 8, 13]), arrival))
    return rows + rows[:40] + [(None, 5, 1, 4, arrival), (START, 5, None, 4, arrival)]


def _expected(rows, before):
    series = {}
    for day, store, item, sales, arrival in rows:
        if day and item:
            series.setdefault((store, item), {}).setdefault(day, {})[arrival] = sales
    out = []
    for (store, item), days in series.items():
        for day, versions in days.items():
            if day >= before:
                continue
            start = dt.datetime.combine(day, dt.time())

            def known(back):
                seen = {a: s for a, s in days.get(day - dt.timedelta(days=back), {}).items() if a < start}
                return seen[max(seen)] if seen else None

            recent = [s for s in map(known, range(1, 29)) if s is not None]
            out.append((day, store, item, known(7), known(364), sum(recent) / len(recent) if recent else None, len(recent),
                        versions[max(versions)]))
    return sorted(out)


def _found(spark, rows, before):
    raw = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return sorted(map(tuple, point_in_time_features(raw, ("store", "item"), "date", "sales", "arrived_at", before.isoformat()).collect()))


def test_equals_a_plain_reading(spark):
    rows, before = _records(), START + dt.timedelta(days=400)
    assert _found(spark, rows, before) == _expected(rows, before)


def test_later_arrivals_change_nothing(spark):
    rows, day = _records(), START + dt.timedelta(days=380)
    start = dt.datetime.combine(day, dt.time())
    # The label may change with a later arrival, the features may not.
    before = {r[:3]: r[3:7] for r in _found(spark, rows, day + dt.timedelta(days=1)) if r[0] == day}
    early = {r[:3]: r[3:7] for r in _found(spark, [r for r in rows if r[4] < start or r[0] == day], day + dt.timedelta(days=1))
             if r[0] == day}
    assert before and before == early
