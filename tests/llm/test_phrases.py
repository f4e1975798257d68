"""Collocations against counts in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tidecast.llm import phrases


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _counts(rows):
    found, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", _lower(text)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            found[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    return found, totals


def _expected(rows, least, top):
    out = []
    for lang, f in _counts(rows)[0].items():
        n = _counts(rows)[1][lang]
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        ranked = []
        for p, a in frequent.items():
            if p in inside:
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, w.decode(), -a, left, right, n, -s)
                for i, (s, a, w, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few words, some of which prefer company; odd separators and repeated rows."""
    draw = random.Random(5)
    words = ["a", "B", "é", "dd", "e\x01", "f-f", "gg", "h'h", " i"]
    fixed = [["a", "B", "dd"], ["new", "york", "city", "hall", "now"], ["É", "é"]]
    rows = []
    for i in range(300):
        text = "".join(" ".join(draw.choice(fixed) if draw.random() < 0.3 else [draw.choice(words)])
                       + draw.choice([" "] * 8 + ["\t ", ". ", ",", "\n", "\x0b", "\r\n"]) for _ in range(draw.randint(0, 60)))
        rows.append((i, text, draw.choice(["en", "en", "de", None, "und"])))
    return rows + rows[:20] + [(900, None, "en"), (901, "", None), (902, "new york " * 300, "en")]


@pytest.mark.parametrize("least,top", [(20, 2000), (5, 30), (100, 2000)])
def test_collocations_match_plain_counts(spark, texts, least, top):
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string").repartition(6)
    found = sorted(tuple(r) for r in phrases.collocations(docs, least, top).collect())
    assert found == _expected(texts, least, top)


def test_phrases_that_the_sample_misses_are_found(spark, texts, monkeypatch):
    """No document proposes anything, so every phrase comes from the expansion of the border."""
    monkeypatch.setattr(phrases, "SAMPLE_SHARE", 0.0)
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    found = {(r.lang, r.phrase): r.n for r in phrases.frequent_phrases(docs, 20).collect()}
    assert found == {(lang, " ".join(p)): n for lang, f in _counts(texts)[0].items() for p, n in f.items() if n >= 20}


def test_no_documents_no_phrases(no_docs):
    assert phrases.collocations(no_docs).collect() == []
