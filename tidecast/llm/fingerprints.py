"""Fingerprints of documents that can be compared however unequal the documents are.

A fingerprint keeps every shingle hash below a fixed share of all values, whatever the text's length: a hash kept
for a passage is then kept for every text that holds it, and the fingerprint of two texts together is the union of
theirs. Shingles of two widths give passages of a few words enough hashes. Only column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidecast.llm.text import bound, window_hashes, words

SHINGLE_WORDS = (3, 5)
HASH_BITS = 31
#: Hashes below this are kept: half of all.
LIMIT = 1 << 30


def fingerprint(text: Column, widths: tuple[int, ...] = SHINGLE_WORDS) -> Column:
    """Sorted 31-bit hashes of word shingles, those below ``LIMIT``; empty for a missing text or one without words.

    A text with fewer words than a width is one shingle, and its hash is always kept, so that short texts can be
    told apart. Equal texts have equal fingerprints.
    """
    def marks(tokens: Column, width: int) -> Column:
        hashes = F.transform(window_hashes(tokens, width), lambda h: F.shiftrightunsigned(h, 64 - HASH_BITS).cast("int"))
        return F.when(F.size(tokens) < width, F.transform(hashes, lambda h: h % LIMIT)).otherwise(
            F.filter(hashes, lambda h: h < LIMIT))
    return F.sort_array(F.array_distinct(bound(words(text), lambda tokens: F.concat(*[marks(tokens, w) for w in widths]))))


def merged(left: Column, right: Column) -> Column:
    """The fingerprint of two texts' shingles together."""
    return F.sort_array(F.array_union(left, right))


def containment(part: Column, whole: Column) -> Column:
    """Share of ``part``'s shingles that ``whole`` has too; 0 for an empty fingerprint."""
    return F.when(F.size(part) == 0, 0.0).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def likeness(left: Column, right: Column) -> Column:
    """The larger of both containments: 1 if one text holds the other, or if both are empty."""
    return F.when((F.size(left) == 0) & (F.size(right) == 0), 1.0).otherwise(
        F.greatest(containment(left, right), containment(right, left)))


def as_string(marks: Column) -> Column:
    """The fingerprint as text: eight hexadecimal digits a hash."""
    return F.array_join(F.transform(marks, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")
