"""Column expressions on text: words, white space and hashes of word windows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def whole(text: Column) -> Column:
    """The text, empty where it is missing."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(whole(text), F.lit(WORD)).cast("long")


def words(text: Column) -> Column:
    """The words between blanks, in order; none for an empty or missing text."""
    return F.regexp_extract_all(whole(text), F.lit(WORD), F.lit(0))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def window_hashes(tokens: Column, width: int) -> Column:
    """A 64-bit hash of each run of ``width`` words; one of the whole text if it has fewer."""
    def hashed(first: Column) -> Column:
        return F.xxhash64(*[F.get(tokens, first + k) for k in range(width)])
    starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - width, F.lit(0)))
    return F.when(F.size(tokens) == 0, F.array().cast("array<bigint>")).otherwise(F.transform(starts, hashed))
