"""Request parsing against its DuckDB statement."""

from __future__ import annotations

import pytest

from tests.conftest import check_against_sql
from tidecast.operators.drift import feature_drift
from tidecast.operators.scoring import parse_requests
from tidecast.plans import scoring


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_request_parse_matches_sql(spark, data_dirs, folder):
    check_against_sql(spark, data_dirs[folder], scoring.scoring_request_parse, scoring.SCORING_REQUEST_PARSE_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_drift_matches_sql(spark, data_dirs, folder):
    check_against_sql(spark, data_dirs[folder], scoring.scoring_feature_drift, scoring.SCORING_FEATURE_DRIFT_SQL)


def test_equal_samples_have_no_distance_and_disjoint_ones_all(spark):
    kinds = [("word", "string"), ("whole", "bigint"), ("real", "double"), ("empty", "double")]
    schema = "word string, whole long, real double, empty double"
    rows = [("a", 2 ** 60, 0.5, None), ("b", 2 ** 60 + 1, float("nan"), None), (None, 3, -0.0, None), ("a", None, 0.0, None)]
    same = spark.createDataFrame(rows, schema)
    equal = {r.feature: tuple(r)[1:] for r in feature_drift(same, same.union(same), kinds).collect()}
    assert equal == {"word": (3, 6, 1, 2, 0.0), "whole": (3, 6, 1, 2, 0.0), "real": (3, 6, 1, 2, 0.0), "empty": (0, 0, 4, 8, None)}
    other = spark.createDataFrame([("c", 2 ** 60 + 2, 1.0, None)], schema)
    assert {r.distance for r in feature_drift(same, other, kinds).collect()} == {1.0, None}
    assert all(r.distance is None and r.n_scored == 0 for r in feature_drift(same, same.limit(0), kinds).collect())


def test_repeated_keys_are_valid_and_the_last_value_counts(spark):
    body = '{"data": [{"age": 1, "age": 41}], "data": [{"age": 30, "age": 31}]}'
    [row] = parse_requests(spark.createDataFrame([(1, body)], "request_id long, payload string")).collect()
    assert (row.age, row.problem) == (31, "missing_field")


def test_unusable_records_are_quarantined(spark, data_dirs, tmp_path):
    parsed = scoring.scoring_request_parse(spark, data_dirs["sf0.001"], out_dir=str(tmp_path))
    kept = spark.read.parquet(str(tmp_path / "scoring_request_quarantine"))
    bad = parsed.filter("problem is not null")
    assert kept.count() == bad.count() > 0 and kept.exceptAll(bad).isEmpty()


def test_training_reports_all_contacts(spark, data_dirs, tmp_path):
    [row] = scoring.train_contact_classifier(spark, data_dirs["sf0.001"], out_dir=str(tmp_path)).collect()
    rows = scoring.contacts(spark, data_dirs["sf0.001"])
    assert (row.n_rows, row.n_yes) == (rows.count(), rows.filter("y = 'yes'").count()) and 0.5 < row.holdout_auc <= 1
