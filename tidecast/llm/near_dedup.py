"""Groups of near-identical documents: similarity sketches, banding and exact confirmation.

1. Every document's set of word shingles gets a sketch of 80 values. Shingles are thrown into the 80
   places round after round until none is empty, so that short documents have full sketches too.
2. Documents that agree in four neighbouring values share a bucket. Two sets with a similarity of
   0.85 miss every one of the 20 buckets less than once in a million.
3. In each bucket, all documents are compared with its smallest id, on full sets. Documents that do
   not match it are compared with the others by what sets them apart from it (see ``_missed_links``).
4. Linked documents form components.

Documents with equal sets are one node throughout, so large groups of copies cost one comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.components import components
from tidecast.llm.storage import stored
from tidecast.llm.vectors import hashed_words, mix, slices, windows

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, ROWS = 20, 4
BLOCK = 500
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner and hash of the distinct word shingles of each text, sorted by both; case of A-Z aside."""
    hashes, owners = windows(hashed_words(texts, fold_case=True), width)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return owners[fresh], hashes[fresh]


def sketches(owners: np.ndarray, hashes: np.ndarray, count: int, places: int = BANDS * ROWS) -> np.ndarray:
    """A row of ``places`` values for each of ``count`` sets; equal values mean similar sets.

    In round i < places every element falls in a random place, in round places + i in place i. A
    place keeps the smallest value of the first round that reaches it, so every place is filled.
    """
    table = np.full(count * places, EMPTY)
    for turn in range(2 * places):
        if not len(hashes):
            break
        value = mix(hashes + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = (value % np.uint64(places)).astype(np.int64) if turn < places else np.int64(turn - places)
        at = owners * places + place
        free = table[at] == EMPTY
        np.minimum.at(table, at[free], (value[free] >> np.uint64(8)) | (np.uint64(turn) << np.uint64(56)))
        unfilled = (table.reshape(count, places) == EMPTY).any(axis=1)
        rest = unfilled[owners]
        hashes, owners = hashes[rest], owners[rest]
    return table.reshape(count, places)


def _sketched(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                owners, hashes = shingle_sets(part.column("text"), width)
                count = part.num_rows
                sizes = np.bincount(owners, minlength=count)
                sums = []
                for salt in (1, 2):
                    total = np.zeros(count, dtype=np.uint64)
                    np.add.at(total, owners, mix(hashes + np.uint64(salt)))
                    sums.append(total.view(np.int64))
                values = sketches(owners, hashes, count).reshape(count, BANDS, ROWS)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (count, BANDS))
                for k in range(ROWS):
                    keys = mix(keys * np.uint64(31) + values[:, :, k])
                bands = pa.ListArray.from_arrays(np.arange(0, count * BANDS + 1, BANDS, dtype=np.int32),
                                                 pa.array(keys.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes.astype(np.int64)), *map(pa.array, sums), bands],
                    names=["doc_id", "n_shingles", "high", "low", "bands"])
    return run


def linked(shared: np.ndarray, union: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * union


def _compared(width: int, percent: int):
    """Compare the two texts of each pair on full sets; tell in which shingles they differ."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                count = part.num_rows
                left, right = (shingle_sets(part.column(c), width) for c in ("text", "hub_text"))
                owners, hashes = (np.concatenate(x) for x in zip(left, right))
                order = np.lexsort((hashes, owners))
                owners, hashes = owners[order], hashes[order]
                again = np.zeros(len(owners) + 1, dtype=bool)
                again[1:-1] = (owners[1:] == owners[:-1]) & (hashes[1:] == hashes[:-1])
                shared = np.bincount(owners[again[:-1]], minlength=count)
                apart = ~(again[:-1] | again[1:])
                differing = np.bincount(owners[apart], minlength=count)
                offsets = np.concatenate([[0], np.cumsum(differing)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("hub"),
                     pa.array(linked(shared, shared + differing, percent)),
                     pa.array(np.bincount(left[0], minlength=count).astype(np.int64)),
                     pa.ListArray.from_arrays(offsets, pa.array(hashes[apart].view(np.int64)))],
                    names=["id", "hub", "linked", "size", "apart"])
    return run


def _block_links(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        """Roots of the components that the links between unmatched and all members of a block make."""
        group = group.drop_duplicates(["id", "probe"], ignore_index=True)
        probes, others = np.flatnonzero(group["probe"]), np.flatnonzero(~group["probe"])
        sizes, ids = group["size"].to_numpy(), group["id"].to_numpy()
        lengths = group["apart"].map(len).to_numpy()
        if not len(probes) or not len(others):
            return pd.DataFrame({"a": ids[:0], "b": ids[:0]})
        rows = np.repeat(np.arange(len(group)), lengths)
        _, tokens, counts = np.unique(np.concatenate(group["apart"].to_list()), return_inverse=True, return_counts=True)
        often = counts[tokens] > 1
        rows, tokens = rows[often], np.unique(tokens[often], return_inverse=True)[1]
        shared = np.zeros((len(probes), len(others)), dtype=np.float32)
        for start in range(0, int(tokens.max(initial=-1)) + 1, 1024):
            now = (tokens >= start) & (tokens < start + 1024)
            held = np.zeros((len(group), 1024), dtype=np.float32)
            held[rows[now], tokens[now] - start] = 1
            shared += held[probes] @ held[others].T
        apart = lengths[probes][:, None] + lengths[others][None, :] - 2 * shared.astype(np.int64)
        union = (sizes[probes][:, None] + sizes[others][None, :] + apart) // 2
        match = linked(union - apart, union, percent)
        left, right = ids[probes], ids[others]
        high = np.iinfo(np.int64).max
        while True:
            new_left = np.minimum(left, np.where(match, right[None, :], high).min(axis=1))
            new_right = np.minimum(right, np.where(match, new_left[:, None], high).min(axis=0))
            if (new_left == left).all() and (new_right == right).all():
                break
            left, right = new_left, new_right
        links = pd.DataFrame({"a": np.concatenate([ids[probes], ids[others]]), "b": np.concatenate([left, right])})
        return links[links["a"] != links["b"]]
    return run


def _missed_links(checks: DataFrame, percent: int) -> DataFrame:
    """Links between members of a bucket of which at least one does not match the bucket's smallest id.

    Two sets differ exactly where their differences from a third set differ, so the members' short
    lists of differences from the smallest id give exact similarities. A large bucket is dealt to
    blocks of about ``BLOCK`` x ``BLOCK`` documents; each block returns its components, not its pairs.
    """
    sizes = (checks.groupBy("hub").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("linked")).alias("n_probes"))
             .filter("n > 1 and n_probes > 0"))
    members = checks.join(sizes, "hub")

    def part(of: str):
        return F.ceil(F.col(of) / BLOCK).cast("int")

    def spread(of: str):
        return F.explode(F.sequence(F.lit(0), part(of) - 1))

    def own(of: str):
        return F.pmod(F.xxhash64("id"), part(of)).cast("int")

    others = members.select("hub", "id", "size", "apart", F.lit(False).alias("probe"), own("n").alias("column"),
                            spread("n_probes").alias("line"))
    probes = members.filter(~F.col("linked")).select(
        "hub", "id", "size", "apart", F.lit(True).alias("probe"), own("n_probes").alias("line"),
        spread("n").alias("column"))
    # Dealt by all three keys, since a bucket's blocks would otherwise follow it to one task.
    return (others.unionByName(probes).repartition("hub", "line", "column").groupBy("hub", "line", "column")
            .applyInPandas(_block_links(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (smallest id it is linked with, over any number of
    links) and ``kept`` (true for that smallest document).

    Two documents are linked if their sets of ``width``-word shingles have at least ``percent`` percent of
    their union in common. A shorter text is one shingle; one without words is linked with nothing.
    Documents without an id are left out; rows with the same id should have the same text.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    sketched = stored(docs.mapInArrow(
        _sketched(width), "doc_id long, n_shingles long, high long, low long, bands array<long>"))
    same = ["high", "low", "n_shingles"]
    nodes = stored(sketched.filter("n_shingles > 0").groupBy(*same)
                   .agg(F.min("doc_id").alias("id"), F.any_value("bands").alias("bands")))
    banded = nodes.select("id", F.explode("bands").alias("bucket"))
    hubs = banded.groupBy("bucket").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    pairs = stored(banded.join(hubs, "bucket").filter("id <> hub").select("id", "hub").distinct())
    wanted = pairs.select(F.explode(F.array("id", "hub")).alias("doc_id")).distinct()
    texts = stored(docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    both = (pairs.join(texts.select(F.col("doc_id").alias("id"), "text"), "id")
            .join(texts.select(F.col("doc_id").alias("hub"), F.col("text").alias("hub_text")), "hub"))
    checks = stored(both.select("id", "hub", "text", "hub_text").mapInArrow(
        _compared(width, percent), "id long, hub long, linked boolean, size long, apart array<long>"))
    links = checks.filter("linked").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    roots = components(links.unionByName(_missed_links(checks, percent)))
    labels = (nodes.drop("bands").join(roots, nodes["id"] == roots["node"], "left")
              .select(*same, F.coalesce("root", "id").alias("component_id")))
    return (sketched.drop("bands").join(labels, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def one_of_each(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id.

    Documents without an id stay; rows that repeat both id and text become one.
    """
    gone = near_duplicates(docs, width, percent).filter(~F.col("kept")).select(F.col("doc_id").alias("_gone")).distinct()
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("doc_id").alias("_id"),
                         F.col("text").alias("_text"))
    return (packed.join(gone, F.col("_id") == F.col("_gone"), "left_anti")
            .dropDuplicates(["_id", "_text"]).select("doc.*"))
