"""Removing passages of many words that occur more than once anywhere in a corpus.

Every window of ``width`` words goes to the bucket of its minimiser, the smallest hash of four words in
it. Neighbouring windows mostly share it, so they travel as one packed string of word codes: about three
codes a word instead of ``width``. Equal windows have equal minimisers and meet in one bucket, where they
are sorted and counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.storage import stored
from tidecast.llm.vectors import hashed_words, mix, slices

WINDOW_WORDS = 35
MINIMISER_WORDS = 4
BUCKET_BYTES = 8_000_000
STRINGS = "bucket int, codes binary, lengths array<int>, copies array<int>, docs array<long>, starts array<int>"


def _flat(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start and length, end to end."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) - np.repeat(before - starts, lengths)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, from minima over doubling spans."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def _strings(codes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows and minimiser of each run of windows that share one."""
    if len(codes) < width:
        return (np.empty(0, dtype=np.int64),) * 2 + (np.empty(0, dtype=np.uint64),)
    grams = np.zeros(len(codes) - MINIMISER_WORDS + 1, dtype=np.uint64)
    for k in range(MINIMISER_WORDS):
        grams = mix(grams * np.uint64(5) + codes[k:len(grams) + k].astype(np.uint64))
    least = _sliding_min(grams, width - MINIMISER_WORDS + 1)
    ends = np.repeat(bounds[1:], np.diff(bounds))[:len(least)]
    valid = np.flatnonzero(np.arange(len(least)) + width <= ends)
    if not len(valid):
        return (np.empty(0, dtype=np.int64),) * 2 + (np.empty(0, dtype=np.uint64),)
    fresh = np.ones(len(valid), dtype=bool)
    fresh[1:] = (np.diff(valid) != 1) | (least[valid[1:]] != least[valid[:-1]])
    first = np.flatnonzero(fresh)
    return valid[first], np.diff(np.append(first, len(valid))), least[valid[first]]


def _lists(values: np.ndarray | pa.Array, lengths: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), pa.array(values, kind))


def _to_buckets(width: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text", 2 * BUCKET_BYTES // 4)):
            words = hashed_words(part.column("text"))
            codes = (words.hashes >> np.uint64(32)).astype(np.uint32)
            starts, counts, least = _strings(codes, words.bounds, width)
            if not len(starts):
                continue
            lengths = counts + width - 1
            flat = codes[_flat(starts, lengths)]
            # Copies of a string within this slice travel once, with all the places where they stand.
            place = (np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.uint64)
            digest = np.add.reduceat(mix(flat.astype(np.uint64) + (place << np.uint64(32))), np.cumsum(lengths) - lengths)
            bucket = (least % np.uint64(buckets)).astype(np.int32)
            order = np.lexsort((digest, bucket))
            changed = np.diff(digest[order]) != 0
            new_string = np.concatenate([[True], changed | (np.diff(bucket[order]) != 0)])
            heads = np.flatnonzero(new_string)
            copies = np.diff(np.append(heads, len(order)))
            chosen = order[heads]
            rows = np.flatnonzero(np.concatenate([[True], np.diff(bucket[chosen]) != 0]))
            per_row = np.diff(np.append(rows, len(chosen)))
            doc = np.searchsorted(words.bounds, starts, side="right") - 1
            ids = part.column("doc_id").take(pa.array(doc[order]))
            places = np.add.reduceat(copies, rows)
            sent = codes[_flat(starts[chosen], lengths[chosen])]
            sizes = np.add.reduceat(lengths[chosen], rows)
            offsets = np.concatenate([[0], np.cumsum(4 * sizes)]).astype(np.int32)
            packed = pa.BinaryArray.from_buffers(
                pa.binary(), len(rows), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(sent.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[chosen[rows]]), packed, _lists(lengths[chosen], per_row, pa.int32()),
                 _lists(copies, per_row, pa.int32()), _lists(ids, places, pa.int64()),
                 _lists((starts - words.bounds[doc])[order], places, pa.int32())],
                names=["bucket", "codes", "lengths", "copies", "docs", "starts"])
    return run


def _repeated(codes: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Which windows, given by their starts in ``codes``, have an equal among the others."""
    digest = np.zeros(len(at), dtype=np.uint64)
    for k in range(width):
        digest = digest * np.uint64(0xD1342543DE82EF95) + codes[at + k]
    order = np.argsort(mix(digest), kind="stable")
    close = np.flatnonzero(digest[order[1:]] == digest[order[:-1]])
    left, right = at[order[close]], at[order[close + 1]]
    equal = np.ones(len(close), dtype=bool)
    for k in range(width):
        equal &= codes[left + k] == codes[right + k]
    found = np.zeros(len(at), dtype=bool)
    found[order[close[equal]]] = True
    found[order[close[equal] + 1]] = True
    return found


def _counted(width: int):
    def run(table: pa.Table) -> pa.Table:
        """Word ranges (document, first word, length) of repeated windows in one bucket."""
        flat = {c: table[c].combine_chunks().flatten().to_numpy(zero_copy_only=False)
                for c in ("lengths", "copies", "starts")}
        docs = table["docs"].combine_chunks().flatten()
        codes = np.frombuffer(b"".join(table["codes"].to_pylist()), dtype=np.uint32)
        lengths, copies = flat["lengths"].astype(np.int64), flat["copies"].astype(np.int64)
        counts = lengths - width + 1
        at = _flat(np.cumsum(lengths) - lengths, counts)
        owner = np.repeat(np.arange(len(lengths)), counts)
        again = np.flatnonzero(_repeated(codes, at, width) | (copies[owner] > 1))
        if not len(again):
            return pa.table({c: pa.array([], k) for c, k in
                             (("doc_id", pa.int64()), ("first", pa.int32()), ("length", pa.int32()))})
        fresh = np.concatenate([[True], (np.diff(again) != 1) | (np.diff(owner[again]) != 0)])
        heads = np.flatnonzero(fresh)
        string = owner[again[heads]]
        shift = again[heads] - (np.cumsum(counts) - counts)[string]
        length = np.diff(np.append(heads, len(again))) + width - 1
        occurrences = copies[string]
        place = _flat((np.cumsum(copies) - copies)[string], occurrences)
        return pa.table({"doc_id": docs.take(pa.array(place)),
                         "first": pa.array(flat["starts"][place] + np.repeat(shift, occurrences), pa.int32()),
                         "length": pa.array(np.repeat(length, occurrences), pa.int32())})
    return run


def repeated_ranges(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Ranges of words (doc_id, first, length) covered by windows that occur again; they may overlap.

    The number of buckets follows the size of the texts. Documents without an id count but are not returned.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    strings = docs.select("doc_id", "text").mapInArrow(_to_buckets(width, -(-total // BUCKET_BYTES) or 1), STRINGS)
    ranges = strings.groupBy("bucket").applyInArrow(_counted(width), "doc_id long, first int, length int")
    return ranges.filter("doc_id is not null")


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        texts = [packer.compress((t.as_py() or "").encode()) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary())], names=["doc_id", "text"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpacker = zstandard.ZstdDecompressor()
    for batch in batches:
        totals, removed, texts = [], [], []
        for packed, ranges in zip(batch.column("text"), batch.column("ranges")):
            words = unpacker.decompress(packed.as_py()).split()
            stay = np.ones(len(words), dtype=bool)
            if ranges.is_valid and len(ranges.values):
                firsts, lengths = (ranges.values.field(k).to_numpy() for k in (0, 1))
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edges, firsts, 1)
                np.add.at(edges, firsts + lengths, -1)
                stay = np.cumsum(edges)[:-1] == 0
            totals.append(len(words))
            removed.append(len(words) - int(stay.sum()))
            texts.append(b" ".join([w for w, k in zip(words, stay.tolist()) if k]) if removed[-1] else b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
             pa.array([t.decode() for t in texts], pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])


def without_repeats(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Remove each word in a run of ``width`` words that also starts elsewhere, in any document.

    Returns doc_id, n_words, n_removed and kept_text: the other words, joined by one space. All
    occurrences go, the first too; texts with fewer words than ``width`` stay. Missing texts are empty.
    Rows with the same id should have the same text.
    """
    ranges = (stored(repeated_ranges(docs, width)).groupBy("doc_id")
              .agg(F.collect_list(F.struct("first", "length")).alias("ranges")))
    texts = docs.select("doc_id", "text").mapInArrow(_compressed, "doc_id long, text binary")
    return (texts.join(ranges, "doc_id", "left").select("doc_id", "text", "ranges")
            .mapInArrow(_kept, "doc_id long, n_words long, n_removed long, kept_text string"))
