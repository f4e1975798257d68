"""Classifier scoring and JSON request handling."""

from __future__ import annotations

import json

import pytest

from tidecast.operators import scoring

# A made-up request record for the tests, with the client key names.
RECORD = {"age": 35, "job": "admin.", "marital": "single", "education": "master", "default": "no",
          "housing": "yes", "loan": "no", "contact": "cellular", "month": "may", "day_of_week": "mon",
          "duration": 120, "campaign": 1, "pdays": 999, "previous": 0, "poutcome": "none",
          "emp.var.rate": -1, "cons.price.idx": 93.2, "cons.conf.idx": -40.1, "euribor3m": 1.3,
          "nr.employed": 5099.1}


def _parsed(spark, *bodies):
    """The parsed records of each body, in order."""
    requests = spark.createDataFrame(list(enumerate(bodies)), "request_id long, payload string")
    found = [[] for _ in bodies]
    for row in scoring.parse_requests(requests).orderBy("request_id", "pos").collect():
        found[row.request_id].append(row)
    return found


def test_records_are_typed_and_numbered(spark):
    missing = {k: v for k, v in RECORD.items() if k != "loan"}
    ok, none, mixed = _parsed(spark, json.dumps({"data": [RECORD, dict(RECORD, extra=1)]}), json.dumps({"data": []}),
                              json.dumps({"data": [missing, 3, None, {}]}))
    assert [(r.pos, r.problem) for r in ok] == [(0, None), (1, None)] and none == []
    assert (ok[0].age, ok[0].credit_default, ok[0].emp_var_rate, ok[0].nr_employed) == (35, "no", -1.0, 5099.1)
    assert [r.problem for r in mixed] == ["missing_field", "bad_type", "bad_type", "missing_field"]


@pytest.mark.parametrize("change, problem", [
    ({"age": "forty"}, "bad_type"), ({"age": True}, "bad_type"), ({"age": 3.5}, "bad_type"), ({"age": 3.0}, "bad_type"),
    ({"job": 7}, "bad_type"), ({"job": None}, "missing_field"), ({"age": 10 ** 399}, "bad_type"),
    ({"euribor3m": 10 ** 399}, "bad_type"), ({"euribor3m": 10 ** 25}, None), ({"euribor3m": "1.3"}, "bad_type")])
def test_values_of_the_wrong_type(spark, change, problem):
    [[row]] = _parsed(spark, json.dumps({"data": [dict(RECORD, **change)]}))
    assert row.problem == problem
    assert (row[next(iter(change))] is None) == (problem is not None)


def test_large_integers_stay_exact_beside_missing_ones(spark):
    [rows] = _parsed(spark, json.dumps({"data": [dict(RECORD, duration=9007199254740993), dict(RECORD, duration=None)]}))
    assert [r.duration for r in rows] == [9007199254740993, None]


def test_unreadable_bodies_never_fail(spark):
    # Bodies broken on purpose for this test.
    good = json.dumps({"data": [RECORD]})
    bodies = ["", None, "  ", '{"data": 3}', '{"data": "[1]"}', '{"data": [{"age": 1', "[1]", "null", '{"data": [NaN]}',
              '{"data": ' + "[" * 5000 + "]" * 5000 + "}", good + " x", good + good, good + "," + good, good + "] x"]
    for rows in _parsed(spark, *bodies):
        assert [(r.pos, r.age, r.problem) for r in rows] == [(None, None, "bad_json")]


def test_parsing_stays_in_the_jvm(spark):
    requests = spark.createDataFrame([(1, "{}")], "request_id long, payload string")
    plan = scoring.parse_requests(requests)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InPandas" not in plan


@pytest.fixture(scope="module")
def model(spark, data_dirs):
    contacts = spark.read.parquet(data_dirs["sf0.01"] + "/marketing_contacts.parquet").dropDuplicates(["contact_id"])
    fitted, auc = scoring.train_classifier(contacts)
    assert auc >= 0.75
    return fitted, contacts


def test_labels_follow_probabilities(spark, model):
    fitted, contacts = model
    labels = {r.contact_id: r.prediction for r in scoring.score_labels(contacts, fitted).collect()}
    probs = {}
    for r in scoring.score_probabilities(contacts, fitted).collect():
        probs.setdefault(r.contact_id, {})[r["class"]] = r.probability
    assert labels.keys() == probs.keys()
    for cid, p in probs.items():
        assert abs(sum(p.values()) - 1) < 1e-9 and set(p) == {"no", "yes"}
        assert labels[cid] == max(p, key=p.get)
    again = {r.contact_id: r.prediction for r in scoring.score_labels(contacts.repartition(5), fitted).collect()}
    assert again == labels


def test_scoring_log_answers_every_request(spark, model):
    fitted, _ = model
    body = json.dumps({"data": [RECORD, RECORD]})
    rows = [(1, "predict", body), (2, "predict_proba", body), (3, "PREDICT", body), (4, None, body),
            (5, "predict", "{not json"), (6, "predict", json.dumps({"data": [dict(RECORD, age="x")]})),
            (7, "predict", json.dumps({"data": []}))]
    reqs = spark.createDataFrame([(i, None, m, p) for i, m, p in rows],
                                 "request_id long, received_at timestamp, method string, payload string")
    out = {r.request_id: r for r in scoring.scoring_log(reqs, fitted).collect()}
    assert out[1].ok and len(json.loads(out[1].result)["result"]) == 2 and out[1].error is None
    probs = json.loads(out[2].result)["result"]
    assert len(probs) == 2 and abs(sum(probs[0]) - 1) < 1e-9
    assert not out[3].ok and out[3].error == "Invalid predict method argument received (PREDICT)"
    assert all(not out[i].ok and out[i].result is None and out[i].error for i in (4, 5, 6))
    assert out[7].ok and json.loads(out[7].result) == {"result": []}
