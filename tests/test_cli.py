"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

import pytest

from tidecast.__main__ import main, resolve
from tidecast.plans import sales


def test_resolve_names_a_job():
    assert resolve("plans.sales.yearly_totals") is sales.yearly_totals
    with pytest.raises(SystemExit):
        resolve("yearly_totals")
    with pytest.raises(SystemExit):
        resolve("plans.sales.no_such_job")


def test_main_writes_the_result(spark, data_dirs, scratch):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir=scratch), "totals")
    assert main(["plans.sales.yearly_totals", data_dirs["sf0.001"], "--out", out]) == 0
    written = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert written == sorted(map(tuple, sales.yearly_totals(spark, data_dirs["sf0.001"]).collect()))
