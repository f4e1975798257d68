"""Streams fed in several landed files, stopped and restarted, against batch results."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tidecast.operators import scoring as scoring_ops
from tidecast.operators import seasonal_index as si
from tidecast.sources.sales import current_sales
from tidecast.streaming import forecast, scoring


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def landing(data_dirs, scratch):
    """The odd sales table split into files per arrival week, landed in two phases."""
    table = pq.read_table(os.path.join(data_dirs["odd"], "daily_sales.parquet"))
    week = table.column("arrived_at").to_pandas().dt.strftime("%G-%V").to_numpy()
    weeks = sorted(set(week))
    folder = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    state = {"folder": folder, "work": tempfile.mkdtemp(prefix="work-", dir=scratch)}

    def land(part: list[str]) -> None:
        for w in part:
            pq.write_table(table.filter(pa.array(week == w)), os.path.join(folder, f"sales-{w}.parquet"))

    half = len(weeks) // 2
    state["first"] = lambda: land(weeks[:half])
    state["rest"] = lambda: land(weeks[half:])
    return state


def test_reforecast_equals_batch_backtest(spark, data_dirs, landing):
    w = landing["work"]
    days = ["2025-11-30", "2025-12-01", "2025-12-02"]
    landing["first"]()
    forecast.stream_reforecast(spark, landing["folder"], w + "/h", w + "/c", w + "/f", w + "/ckpt", days,
                               files_per_trigger=40)
    landing["rest"]()
    got = forecast.stream_reforecast(spark, landing["folder"], w + "/h", w + "/c", w + "/f", w + "/ckpt", days,
                                     files_per_trigger=40)
    cur = current_sales(spark.read.parquet(data_dirs["odd"] + "/daily_sales.parquet")).filter("sales IS NOT NULL")
    # Every sale day that arrived from the first training day on is refitted too.
    arrived = spark.read.parquet(data_dirs["odd"] + "/daily_sales.parquet").select("date").distinct().collect()
    every = sorted({*days, *(r.date.isoformat() for r in arrived if r.date and r.date.isoformat() >= min(days))})
    want = {(r.training_date, r.store, r.item): r.yhat for r in
            si.seasonal_index_backtest(cur, ["store", "item"], "date", "sales", every).collect()}
    have = {(r.training_date, r.store, r.item): r.yhat for r in got.collect()}
    assert want.keys() == have.keys()
    assert all(have[k] == pytest.approx(want[k], rel=1e-9) for k in want)


def test_stream_scoring_logs_each_request_once(spark, data_dirs, scratch):
    requests = pq.read_table(os.path.join(data_dirs["odd"], "scoring_requests.parquet"))
    folder = tempfile.mkdtemp(prefix="requests-", dir=scratch)
    w = tempfile.mkdtemp(prefix="scoring-", dir=scratch)
    contacts = spark.read.parquet(data_dirs["odd"] + "/marketing_contacts.parquet").dropDuplicates(["contact_id"])
    model, _ = scoring_ops.train_classifier(contacts)
    rows = pa.array([i % 3 for i in range(requests.num_rows)])
    for i in range(3):
        pq.write_table(requests.filter(pc.equal(rows, i)), os.path.join(folder, f"req-{i}.parquet"))
        log = scoring.stream_scoring(spark, folder, model, w + "/log", w + "/ckpt", files_per_trigger=1)
    batch = scoring_ops.scoring_log(spark.read.parquet(data_dirs["odd"] + "/scoring_requests.parquet")
                                    .dropDuplicates(), model)
    assert log.count() == log.select("request_id").distinct().count()
    assert _same(log, batch)
