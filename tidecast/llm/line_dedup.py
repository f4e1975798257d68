"""Removing lines that many documents share, with an index that takes and gives back documents.

The index has two parts. Exact tables hold, for each long line, the documents that refer to it. In
front of them stand cuckoo filters, one for each shard of the line keys, with the lines that are
common at present: a small, deletable summary that screens keys before the exact tables are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.storage import stored
from tidecast.llm.vectors import BLANK_BYTES, mix

MIN_CHARS = 20
MIN_DOCS = 3
SHARD_KEYS = 500_000
SLOTS = 4

KEY = ["high", "low"]


class LineIndex(NamedTuple):
    """references: high, low, doc_id. filters: shard, filter (binary). shards: their number."""

    references: DataFrame
    filters: DataFrame
    shards: int


class CuckooFilter:
    """Approximate set of 64-bit keys with deletion: 16-bit marks in buckets of four, two buckets a key.

    Never misses a key it holds; takes about one other key in 4,000 for its own.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(2, int(np.ceil(np.log2(max(keys, 1) / (SLOTS * 0.6) + 1))))
        return cls(np.zeros((buckets, SLOTS), dtype=np.uint16))

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        made = cls.sized(len(keys))
        while not made.add(keys):
            made = cls(np.zeros((2 * len(made.table), SLOTS), dtype=np.uint16))
        return made

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        spread = mix(keys)
        marks = (spread >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = (spread & np.uint64(len(self.table) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(mark.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def has(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(keys)
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Add distinct keys; False if the table is too full, and then it must be built anew."""
        marks, at, _ = self._places(keys)
        for turn in range(500):
            if not len(marks):
                return True
            # One key a bucket and turn: the first of each bucket settles, the others wait.
            chosen, index = np.unique(at, return_index=True)
            waiting = np.ones(len(at), dtype=bool)
            waiting[index] = False
            free = self.table[chosen] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), turn % SLOTS)
            evicted = self.table[chosen, slot]
            self.table[chosen, slot] = marks[index]
            moved = evicted != 0
            marks = np.concatenate([marks[waiting], evicted[moved]])
            at = np.concatenate([at[waiting], self._other(chosen[moved], evicted[moved])])
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that were added before."""
        for mark, first, second in zip(*self._places(keys)):
            for bucket in (first, second):
                if len(held := np.flatnonzero(self.table[bucket] == mark)):
                    self.table[bucket, held[0]] = 0
                    break

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, dtype=np.uint16).reshape(-1, SLOTS).copy())


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> tuple[int, int] | None:
    """Two signed 64-bit halves of the line's hash, blanks at its ends and case of A-Z aside; None if short."""
    core = line.strip(BLANK_BYTES).lower()
    if len(core) < min_chars or (len(core) < 4 * min_chars and len(core.decode()) < min_chars):
        return None
    digest = xxhash.xxh3_128_digest(core)
    return int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:], "big", signed=True)


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            keys = {k for line in (text.as_py() or "").encode().split(b"\n") if (k := line_key(line))}
            rows += [(*k, doc_id) for k in keys]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [()] * 3],
                                         names=[*KEY, "doc_id"])


def line_references(docs: DataFrame) -> DataFrame:
    """One row for each document and distinct long line in it; documents without an id have none."""
    lines = docs.select("doc_id", "text").mapInArrow(_line_keys, "high long, low long, doc_id long")
    return lines.filter("doc_id is not null").distinct()


def _counts(references: DataFrame) -> DataFrame:
    return references.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))


def _shard(shards: int):
    return F.pmod(F.col("high"), F.lit(shards)).cast("int").alias("shard")


def _updated(shard: tuple, filters: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """The shard's filter after the changes; missing if it is too full to take them."""
    fresh = changes.loc[changes["common"], "low"].to_numpy().view(np.uint64)
    if len(filters):
        held = CuckooFilter.from_bytes(filters["filter"].iloc[0])
        held.remove(changes.loc[~changes["common"], "low"].to_numpy().view(np.uint64))
        if not held.add(fresh):
            return pd.DataFrame({"shard": [shard[0]], "filter": [None]})
    else:
        held = CuckooFilter.of(fresh)
    return pd.DataFrame({"shard": [shard[0]], "filter": [held.to_bytes()]})


def _with_changes(filters: DataFrame | None, changes: DataFrame, shards: int) -> DataFrame:
    spark = changes.sparkSession
    filters = filters if filters is not None else spark.createDataFrame([], "shard int, filter binary")
    return stored(filters.groupBy("shard").cogroup(changes.select(_shard(shards), "low", "common").groupBy("shard"))
                  .applyInPandas(_updated, "shard int, filter binary"))


def _common(references: DataFrame, min_docs: int) -> DataFrame:
    return _counts(references).filter(F.col("n_docs") >= min_docs).withColumn("common", F.lit(True))


def build_index(docs: DataFrame, min_docs: int = MIN_DOCS) -> LineIndex:
    """An index of all long lines of ``docs``. The number of shards follows the number of keys."""
    references = stored(line_references(docs))
    shards = -(-references.count() // SHARD_KEYS) or 1
    return LineIndex(references, _with_changes(None, _common(references, min_docs), shards), shards)


def _changed(index: LineIndex, references: DataFrame, touched: DataFrame, min_docs: int) -> LineIndex:
    """The index with new references; filters change only for ``touched`` keys that cross ``min_docs``."""
    references, touched = stored(references), touched.select(*KEY).distinct()
    before = _counts(index.references.join(touched, KEY, "left_semi")).select(*KEY, F.col("n_docs").alias("was"))
    after = _counts(references.join(touched, KEY, "left_semi")).select(*KEY, F.col("n_docs").alias("is"))
    was, now = F.coalesce("was", F.lit(0)) >= min_docs, F.coalesce("is", F.lit(0)) >= min_docs
    changes = before.join(after, KEY, "full").withColumn("common", now).filter(was != now)
    filters = _with_changes(index.filters, changes, index.shards)
    full = filters.filter("filter is null").select("shard")
    if not full.isEmpty():
        # Filters that ran full are built anew, as large as the exact counts ask for.
        lines = _common(references, min_docs).withColumn("shard", _shard(index.shards)).join(full, "shard", "left_semi")
        filters = stored(filters.filter("filter is not null").unionByName(_with_changes(None, lines, index.shards)))
    return LineIndex(references, filters, index.shards)


def add_documents(index: LineIndex, docs: DataFrame, min_docs: int = MIN_DOCS) -> LineIndex:
    """The index after ``docs``, whose ids must be new to it, are added."""
    added = stored(line_references(docs))
    return _changed(index, index.references.unionByName(added), added, min_docs)


def remove_documents(index: LineIndex, doc_ids: DataFrame, min_docs: int = MIN_DOCS) -> LineIndex:
    """The index as if the documents listed in ``doc_ids`` had never been added."""
    gone = doc_ids.select("doc_id")
    return _changed(index, index.references.join(gone, "doc_id", "left_anti"),
                    index.references.join(gone, "doc_id", "left_semi"), min_docs)


def _screened(_: tuple, filters: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
    if not len(filters):
        return keys.iloc[:0][["high", "low", "n_docs", "keeper"]]
    held = CuckooFilter.from_bytes(filters["filter"].iloc[0])
    return keys[held.has(keys["low"].to_numpy().view(np.uint64))][["high", "low", "n_docs", "keeper"]]


def common_lines(index: LineIndex, min_docs: int = MIN_DOCS) -> DataFrame:
    """Keys of the lines in at least ``min_docs`` documents, with the largest document id holding each.

    Distinct keys are screened by their shard's filter; only what passes is held to the exact counts.
    """
    keys = _counts(index.references).withColumn("shard", F.pmod(F.col("high"), F.lit(index.shards)).cast("int"))
    passed = (index.filters.groupBy("shard").cogroup(keys.groupBy("shard"))
              .applyInPandas(_screened, "high long, low long, n_docs long, keeper long"))
    return passed.filter(F.col("n_docs") >= min_docs)


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, dropped = [], [], []
        for text, highs, lows in zip(batch.column("_text"), batch.column("_high"), batch.column("_low")):
            lines = (text.as_py() or "").encode().split(b"\n")
            gone = set(zip(highs.as_py() or (), lows.as_py() or ()))
            stay = [line for line in lines if line_key(line) not in gone] if gone else lines
            texts.append(b"\n".join(stay).decode())
            totals.append(len(lines))
            dropped.append(len(lines) - len(stay))
        columns = [batch.column("_row"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()),
                   pa.array(dropped, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["_row", "clean_text", "n_lines", "n_dropped"])


def without_common_lines(docs: DataFrame, index: LineIndex | None = None, min_docs: int = MIN_DOCS) -> DataFrame:
    """Drop lines shared by ``min_docs`` documents, but for the copy in the largest document id.

    Returns ``row`` (the document's own columns as a struct), ``clean_text``, ``n_lines`` and
    ``n_dropped``. Short lines stay. A missing or empty text is one empty line. Documents without an
    id keep all lines and count for none; rows with the same id count as one document.
    """
    index = index or build_index(docs, min_docs)
    common = stored(common_lines(index, min_docs)).select(*KEY, "keeper")
    gone = (index.references.join(common, KEY).filter("doc_id <> keeper")
            .groupBy("doc_id").agg(F.collect_list(F.struct(*KEY)).alias("keys"))
            .select(F.col("doc_id").alias("_id"), F.col("keys.high").alias("_high"), F.col("keys.low").alias("_low")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_row"),
                       F.col("text").alias("_text"))
    joined = rows.join(gone, F.col("_row.doc_id") == gone["_id"], "left").select("_row", "_text", "_high", "_low")
    schema = f"_row {joined.schema['_row'].dataType.simpleString()}, clean_text string, n_lines long, n_dropped long"
    return joined.mapInArrow(_cleaned, schema).withColumnRenamed("_row", "row")
