"""Merkle proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tidecast.llm.manifest import FIELDS, proofs


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, **changed):
    values = [changed.get(f, row[f]) for f in FIELDS]
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    """The top digest, and for each node its siblings before and after on every level."""
    ways, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, (i, at) in zip(ways, enumerate(places)):
            run = nodes[at - at % 3:at - at % 3 + 3]
            way.append((run[:at % 3], run[at % 3 + 1:]))
            places[i] = at // 3
        nodes = [_digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


def _expected(docs, shorten):
    sources = {}
    for row in sorted(docs, key=lambda r: (r["doc_id"], _leaf(r))):
        sources.setdefault(row["source"], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([_leaf(r) for r in sources[s]]) for s in order]
    root, upper = _tree([top for top, _ in trees])
    out = []
    for source, (top, ways), above in zip(order, trees, upper):
        for row, way in zip(sources[source], ways):
            text = row["text"]
            folded = _leaf(row, text=text.replace("\n", "") if text and shorten(row) else text)
            for before, after in way + above:
                folded = _digest(*before, folded, *after)
            siblings = [x for before, after in way + above for x in before + after]
            out.append((row["doc_id"], _leaf(row), top, root, _digest(*siblings), folded, folded == root))
    return sorted(out)


def _check(docs):
    even = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = sorted(map(tuple, proofs(docs, even).collect()))
    assert found == _expected([r.asDict() for r in docs.collect()], lambda r: r["doc_id"] % 2 == 0)
    return found


def test_proofs_match_a_plain_tree(docs):
    found = _check(docs)
    assert {r[-1] for r in found} == {True, False}


def test_trees_higher_than_a_block_and_lone_documents(spark):
    """Made-up rows: one source above the size of a block, one of a single document, one missing; repeated rows."""
    rows = [(i, f"text\n{i}", "en", "large", 7) for i in range(2200)] + [(9000, "alone", None, "small", 5)]
    rows += [(9001 + i, None, "en", None, None) for i in range(3)] + [(5, "text\n5", "en", "large", 7), (5, "", "en", "large", 7)]
    _check(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"))


def test_one_document_is_its_own_root(spark):
    one = spark.createDataFrame([(1, "a\nb", "en", "s", 3)], "doc_id long, text string, lang string, source string, n_chars long")
    [row] = proofs(one).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified
    assert row.proof_sha256 == hashlib.sha256(b"").hexdigest()


def test_no_documents_no_proofs(no_docs):
    assert proofs(no_docs).collect() == []
