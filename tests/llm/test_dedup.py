"""Near copies, repeated passages and common lines against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tidecast.llm.components import components
from tidecast.llm.line_dedup import (CuckooFilter, add_documents, build_index, common_lines, remove_documents,
                                     without_common_lines)
from tidecast.llm.near_dedup import near_duplicates, one_of_each
from tidecast.llm.passages import without_repeats

BLANKS = " \t\n\x0b\x0c\r"


def _words(text):
    return (text or "").encode().split()


def _shingles(text, width):
    words = [w.lower() for w in _words(text)]
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _groups(rows, width, percent):
    sets = {r[0]: _shingles(r[1], width) for r in rows}
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: (len(sets[k]), find(k)) for k in sets}


def test_near_duplicates_match_brute_force(docs, rows):
    for width, percent in ((3, 85), (5, 80)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, width, percent).collect()}
        assert found == _groups(rows, width, percent)


def test_one_document_of_each_group_stays(docs, rows):
    groups = _groups(rows, 5, 80)
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(k for k, (_, root) in groups.items() if k == root)


def test_links_between_documents_that_miss_the_smallest(spark):
    """A chain: each document is like the next, but not like the first."""
    words = [f"w{i}" for i in range(400)]
    chain = [(i, " ".join(words[12 * i:12 * i + 200])) for i in range(10)]
    found = near_duplicates(spark.createDataFrame(chain, "doc_id long, text string"), 3, 85)
    assert {r.component_id for r in found.collect()} == {0}


def test_components_of_a_long_path(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(100, 130)] + [(7, 7), (5, 6)], "a long, b long")
    found = {r.node: r.root for r in components(path).collect()}
    assert found == {i: 100 for i in range(101, 131)} | {6: 5}


def test_repeated_passages_match_brute_force(docs, rows):
    width = 35
    texts = {r[0]: _words(r[1]) for r in rows}
    seen = Counter(tuple(w[i:i + width]) for w in texts.values() for i in range(len(w) - width + 1))
    for r in without_repeats(docs, width).collect():
        words = texts[r.doc_id]
        gone = {i + k for i in range(len(words) - width + 1) if seen[tuple(words[i:i + width])] > 1 for k in range(width)}
        assert (r.n_words, r.n_removed) == (len(words), len(gone))
        assert r.kept_text == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def test_repeated_passages_of_documents_with_any_id(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(-5, f"a {passage}"), (-1, f"{passage} b"), (2 ** 60 + 1, passage), (None, passage), (3, "c")],
                                 "doc_id long, text string")
    found = {r.doc_id: (r.n_removed, r.kept_text) for r in without_repeats(docs).collect()}
    assert found == {-5: (40, "a"), -1: (40, "b"), 2 ** 60 + 1: (40, ""), None: (0, passage), 3: (0, "c")}


def _key(line):
    return line.strip(BLANKS).encode().lower().decode()


def _cleaned(rows):
    holders = defaultdict(set)
    for r in rows:
        for line in (r[1] or "").split("\n"):
            if len(_key(line)) >= 20:
                holders[_key(line)].add(r[0])
    return {r[0]: "\n".join(line for line in (r[1] or "").split("\n")
                            if len(holders[_key(line)]) < 3 or max(holders[_key(line)]) == r[0]) for r in rows}


def test_common_lines_match_brute_force(docs, rows):
    found = without_common_lines(docs).select("row.doc_id", "clean_text", "n_lines", "n_dropped").collect()
    expected = _cleaned(rows)
    assert {r.doc_id: r.clean_text for r in found} == expected
    assert all(r.n_lines - r.n_dropped == (r.clean_text.count("\n") + 1 if r.n_dropped < r.n_lines else 0) for r in found)


def test_line_index_takes_and_gives_back_documents(docs):
    def lines(index):
        return {tuple(r) for r in common_lines(index).collect()}

    early, late = docs.filter("doc_id < 222"), docs.filter("doc_id >= 222")
    whole, part = build_index(docs), build_index(early)
    grown = add_documents(part, late)
    assert lines(grown) == lines(whole) != lines(part)
    assert lines(remove_documents(grown, late)) == lines(part)


def test_full_line_filters_are_built_anew(spark):
    def texts(start, end):
        lines = F.transform(F.sequence(F.lit(start), F.lit(end - 1)), lambda i: F.concat(F.lit("A long line with the number "), i))
        return spark.range(3 * start, 3 * start + 3).select(F.col("id").alias("doc_id"), F.concat_ws("\n", lines).alias("text"))

    grown = add_documents(build_index(texts(0, 10)), texts(10, 5_000))
    assert common_lines(grown).count() == 5_000
    assert common_lines(remove_documents(grown, texts(10, 5_000))).count() == 10


def test_cuckoo_filter_holds_and_forgets():
    keys = np.random.default_rng(1).integers(0, 2**63, 30_000).astype(np.uint64)
    held = CuckooFilter.of(keys[:10_000])
    assert held.has(keys[:10_000]).all()
    assert held.has(keys[10_000:]).mean() < 0.002
    held.remove(keys[:5_000])
    assert held.has(keys[5_000:10_000]).all()
    assert CuckooFilter.from_bytes(held.to_bytes()).has(keys[:5_000]).mean() < 0.002


def test_empty_tables(no_docs):
    for job in (near_duplicates, one_of_each, without_repeats, without_common_lines):
        assert job(no_docs).collect() == []
