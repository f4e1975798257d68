"""Whole Arrow batches of texts as NumPy arrays: slices, word hashes and word windows."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
BLANK_BYTES = b" \t\n\x0b\x0c\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(BLANK_BYTES)] = False
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = np.uint64(0xD1342543DE82EF95)


class Words(NamedTuple):
    """The words of a slice: their hashes, and where each text's words begin (one entry more than texts)."""

    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about ``limit`` bytes of text each; a longer text is a part of its own."""
    column = batch.column(text)
    if len(column) == 0:
        return
    lengths = np.asarray(pc.binary_length(column).fill_null(0), dtype=np.int64)
    part = np.cumsum(lengths) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(column)]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each begins; missing texts are empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return (np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], (offsets - offsets[0]).astype(np.int64))


def hashed_words(texts: pa.StringArray, fold_case: bool = False) -> Words:
    """Hash every word (run of bytes without blanks) of every text; ``fold_case`` lower-cases A-Z."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return Words(np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64))
    solid = _IS_WORD[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] = solid[inner]
    starts = np.flatnonzero(first)
    if not len(starts):
        return Words(np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64))
    place = np.arange(len(data), dtype=np.int64)
    place[starts[0]:] -= np.repeat(starts, np.diff(np.append(starts, len(data))))
    place[~solid] = 0
    powers = np.multiply.accumulate(np.full(int(place.max()) + 1, _BASE))
    values = (_FOLDED_CODES if fold_case else _BYTE_CODES)[data] * powers[place]
    values[~solid] = 0
    return Words(mix(np.add.reduceat(values, starts)), np.searchsorted(starts, offsets))


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and owner of each run of ``width`` words; a text with fewer words is one run."""
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    place = np.arange(len(words.hashes))
    begins = np.repeat(words.bounds[:-1], np.diff(words.bounds))
    kept = np.flatnonzero((place + width <= ends) | (place == begins))
    last = ends[kept] - 1
    total = np.zeros(len(kept), dtype=np.uint64)
    for k in range(width):
        at = kept + k
        inside = at <= last
        step = mix(total * np.uint64(3) + words.hashes[np.minimum(at, last)] + np.uint64(k + 1))
        total = np.where(inside, step, total)
    return total, words.owners()[kept]
