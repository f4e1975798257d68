"""A Merkle manifest of a dataset: one digest vouches for every document, and each document can prove its place.

Documents are the leaves of one tree per source, whose tops are the leaves of a last tree. Built levels are
stored in blocks: a row holds ``LEVELS`` levels of digests above up to ``FANOUT ** LEVELS`` neighbours, and
links to the block above. To prove a document, a recursive query climbs from block to block, appends the
siblings it passes and folds the document's digest with them up to the root.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.ordering import numbered
from tidecast.llm.storage import stored

FANOUT = 3
LEVELS = 6
BLOCK = FANOUT ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# One level of digests from the level below, and all levels of a block from its first.
LEVEL_UP = f"""transform(sequence(0, (size(below) - 1) div {FANOUT}),
                         i -> sha2(array_join(slice(below, int({FANOUT} * i + 1), {FANOUT}), ''), 256))"""
BLOCK_LEVELS = f"""aggregate(slice(sequence(1, {LEVELS}), 1, rounds), array(digests),
    (built, step) -> concat(built, array(transform(array(element_at(built, -1)), below -> {LEVEL_UP})[0])))"""

# A climb through one block: per level, the run's other digests are appended and the run is hashed anew.
CLIMB = f"""
WITH RECURSIVE climb(leaf_id, block, at, folded, proof) MAX RECURSION LEVEL 100 AS (
  SELECT leaf_id, block, at, folded, X'' FROM {{leaves}}
  UNION ALL
  SELECT leaf_id, above, above_at, passed.folded, passed.proof
  FROM (SELECT c.leaf_id, b.above, b.above_at, aggregate(
          slice(b.levels, 1, size(b.levels) - 1),
          named_struct('folded', c.folded, 'proof', c.proof, 'at', c.at),
          (state, level) -> transform(array(named_struct(
              'before', array_join(slice(level, state.at - state.at % {FANOUT} + 1, state.at % {FANOUT}), ''),
              'after', array_join(slice(level, state.at + 2, {FANOUT} - 1 - state.at % {FANOUT}), ''))),
            run -> named_struct('folded', unhex(sha2(concat(run.before, lower(hex(state.folded)), run.after), 256)),
                                'proof', concat(state.proof, unhex(run.before), unhex(run.after)),
                                'at', int(state.at div {FANOUT})))[0]) AS passed
        FROM climb c JOIN {{blocks}} b ON c.block = b.block))
SELECT leaf_id, lower(hex(folded)) AS folded_root, sha2(lower(hex(proof)), 256) AS proof_sha256
FROM climb WHERE block IS NULL"""


def record_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value's length in bytes, a colon and the value; a missing one is a dash."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, fields)), 256)


def _key(tree: Column, height: int, place: Column) -> Column:
    """A block's number: its tree (named by its first leaf), its height there and its place at that height."""
    return F.struct(tree.cast("long").alias("tree"), F.lit(height).alias("height"), place.cast("long").alias("place"))


def _built(nodes: DataFrame, base: int = 0) -> tuple[DataFrame, DataFrame]:
    """(blocks, tops) of the trees over ``nodes``: tree, size (leaves of the tree), place and digest.

    A block with nothing above it in its tree has no link yet. ``tops`` has one row a tree: tree, top and block.
    """
    blocks, tops, height = [], [], base
    while True:
        rows = nodes.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("place")).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda x: x["digest"]).alias("digests"))
        enough = sum((F.col("size") > FANOUT ** k).cast("int") for k in range(LEVELS))
        rows = rows.withColumn("rounds", enough).withColumn("levels", F.expr(BLOCK_LEVELS))
        last = F.col("size") <= BLOCK
        above = F.when(~last, _key(F.col("tree"), height + 1, F.floor(F.col("place") / BLOCK)))
        rows = stored(rows.select(
            "tree", "size", "place", _key(F.col("tree"), height, F.col("place")).alias("block"), "levels", last.alias("last"),
            F.element_at("levels", -1)[0].alias("digest"), above.alias("above"),
            F.when(~last, F.col("place") % BLOCK).cast("int").alias("above_at")))
        blocks.append(rows.select("block", "levels", "above", "above_at"))
        tops.append(rows.filter("last").select("tree", F.col("digest").alias("top"), "block"))
        nodes = rows.filter("not last").select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), "place", "digest")
        if nodes.isEmpty():
            break
        height += 1
    return _union(blocks), _union(tops)


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


@contextmanager
def _unlimited_recursion(spark: SparkSession) -> Iterator[None]:
    """Recursive queries may return any number of rows meanwhile."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name, None)
    spark.conf.set(name, -1)
    try:
        yield
    finally:
        spark.conf.set(name, before) if before is not None else spark.conf.unset(name)


def proofs(docs: DataFrame, delivered: Column | None = None, fields: Sequence[str] = FIELDS, key: str = "doc_id",
           source: str = "source") -> DataFrame:
    """The manifest of ``docs`` with, per document, the proof that it belongs to the dataset.

    Columns: ``key``, leaf, subroot (its source's digest), root, proof_sha256 (of all siblings on its way up),
    folded_root and verified. ``delivered`` is the text to check in place of the recorded one: folded_root is
    the root that it would give, so ``verified`` tells whether it is unchanged.

    Leaves are in order of the key; rows that repeat a key are leaves of their own, in order of their digests.
    Documents without a source form the first source. An empty table gives no rows.
    """
    shown = [delivered if f == "text" and delivered is not None else F.col(f) for f in fields]
    # Kept first: sorting by range reads its input twice, and texts should be hashed once.
    leaves = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                         F.unhex(record_digest([F.col(f) for f in fields])).alias("leaf"),
                         F.unhex(record_digest(shown)).alias("folded")))
    places = stored(numbered(leaves, F.col("source").asc_nulls_first(), F.col("key"), F.col("leaf"), name="leaf_id"))
    if places.isEmpty():
        return docs.limit(0).select(key, *[F.lit("").alias(c) for c in ("leaf", "subroot", "root", "proof_sha256",
                                                                        "folded_root")], F.lit(True).alias("verified"))
    sources = stored(places.groupBy("source").agg(F.min("leaf_id").alias("tree"), F.count(F.lit(1)).alias("size")))
    placed = places.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    place = F.col("leaf_id") - F.col("tree")
    blocks, tops = _built(placed.select("tree", "size", place.alias("place"), F.lower(F.hex("leaf")).alias("digest")))
    # Sources are in the order of their first leaves. The last tree has a number that no leaf has.
    ranked = stored(numbered(tops, F.col("tree"), name="place"))
    upper, root = _built(ranked.select(F.lit(-1).cast("long").alias("tree"), F.lit(ranked.count()).alias("size"),
                                       "place", F.col("top").alias("digest")))
    joined = ranked.select("block", _key(F.lit(-1), 0, F.floor(F.col("place") / BLOCK)).alias("_above"),
                           (F.col("place") % BLOCK).cast("int").alias("_at"))
    linked = blocks.join(joined, "block", "left").select("block", "levels", F.coalesce("above", "_above").alias("above"),
                                                         F.coalesce("above_at", "_at").alias("above_at"))
    start = placed.select("leaf_id", _key(F.col("tree"), 0, F.floor(place / BLOCK)).alias("block"),
                          (place % BLOCK).cast("int").alias("at"), "folded")
    spark = docs.sparkSession
    with _unlimited_recursion(spark):
        climbed = stored(spark.sql(CLIMB, leaves=start, blocks=stored(linked.unionByName(upper))))
    whole = root.first()["top"]
    return (placed.join(tops.select("tree", F.col("top").alias("subroot")), "tree").join(climbed, "leaf_id")
            .select(F.col("key").alias(key), F.lower(F.hex("leaf")).alias("leaf"), "subroot", F.lit(whole).alias("root"),
                    "proof_sha256", "folded_root", (F.col("folded_root") == whole).alias("verified")))
