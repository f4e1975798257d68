"""Toxicity scores on held-out rows and odd input."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tidecast.llm.toxicity import FollowTheLeader, text_features, toxicity_scores


@pytest.fixture(scope="module")
def labelled():
    """Made-up texts; toxic ones hold one of a few invented insults."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(500)]
    rows = []
    for i in range(1200):
        text, toxic = draw.choices(words, k=draw.randint(1, 80)), int(i % 6 == 0)
        if toxic:
            text.insert(draw.randint(0, len(text)), draw.choice(["zorgling", "Zorglings!", "vilequux", "(vilequux)"]))
        rows.append((i, " ".join(text), toxic))
    return rows


def test_held_out_documents_are_told_apart(spark, labelled):
    docs = spark.createDataFrame(labelled, "doc_id long, text string, toxic int")
    scores = toxicity_scores(docs.drop("toxic"), docs.filter("doc_id % 4 <> 2").select("doc_id", "toxic"))
    found = {r.doc_id: r for r in scores.collect()}
    assert len(found) == len(labelled)
    held = [(found[i].predicted, toxic) for i, _, toxic in labelled if i % 4 == 2]
    assert sum(p == t for p, t in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in found.values())


def test_missing_empty_repeated_and_unlabelled(spark, labelled, no_docs):
    rows = [(1, None), (2, ""), (3, "one two"), (3, "one two"), (None, "x " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in labelled[:10]] + [(3, None)], "doc_id long, toxic int")
    scored = toxicity_scores(docs, labels).collect()
    assert len(scored) == 5 and len({r.score for r in scored if r.doc_id in (1, 2)}) == 1
    assert {r.score for r in toxicity_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert toxicity_scores(no_docs, labels).collect() == []


def test_rare_features_get_no_weight():
    model = FollowTheLeader()
    for turn in range(200):
        model.learn(np.array([7, 1000 + turn]), 1.0)
        model.learn(np.array([8, 5000 + turn]), 0.0)
    weights = model.weights(np.arange(6000))
    assert weights[7] > 0 > weights[8] and np.count_nonzero(weights) == 2


def test_features_ignore_case_and_marks():
    owners, features = text_features(pa.array(["A b, c", None, "a B (c)"]))
    assert set(features[owners == 0]) == set(features[owners == 2]) and 1 not in owners
