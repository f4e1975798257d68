"""Phrases whose words stand together more often than chance explains.

Frequent phrases are found by proposing them from a sample of the documents. A full pass then counts every
word, every proposed phrase and its negative border: phrases whose two parts, without the last and without the
first word, are proposed though they are not. Where border phrases turn out to be frequent, longer ones may
have been missed, so an expansion pass counts everything that they make possible, up to the longest phrases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.storage import stored
from tidecast.llm.vectors import hashed_words, mix

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
#: Share of the documents that propose phrases, and by how much the count they need there is lowered.
SAMPLE_SHARE = 0.1
LOWERED = 0.5
NO_LANGUAGE = "und"

SEPARATORS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"

#: Known phrases are marked in a table of at most 2**26 bits, whatever their number. A phrase marked by accident
#: is counted without need, no more.
TABLE_BITS = 26
BITS_PER_PHRASE = 128
SEGMENT_BITS = 15  # one value of Spark's bitmap aggregates

CHUNK_BYTES = 8 * 1024 * 1024
STEP = np.uint64(0x9E3779B97F4A7C15)

_SEPARATES = np.isin(np.arange(256), list(SEPARATORS))
_SPLITS = _SEPARATES | np.isin(np.arange(256), list(BLANKS))

Table = Callable[[], np.ndarray]


class _Windows:
    """The phrases of one language in a run of texts, as hashes of each start and length."""

    def __init__(self, lang: str, texts: list[bytes]):
        self.lang = lang
        self.text = b"\n".join(texts)
        self.data = np.frombuffer(self.text, dtype=np.uint8)
        self.seed = mix(np.array([len(lang.encode()), *lang.encode()], dtype=np.uint64)).sum()
        ends = np.append(np.flatnonzero(_SEPARATES[self.data]), len(self.data))
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        plain = np.where(_SEPARATES[self.data], np.uint8(32), self.data)
        pieces = pa.StringArray.from_buffers(len(ends), pa.py_buffer(offsets), pa.py_buffer(plain))
        words = hashed_words(pieces, fold_case=True)
        self.codes = words.hashes
        self.room = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(len(words.hashes))

    def hashes(self) -> Iterator[tuple[int, np.ndarray]]:
        """Per length, the hash of the phrase that starts at each word, as if pieces had no end."""
        run = np.zeros(len(self.codes), dtype=np.uint64)
        for length in range(1, min(LONGEST, len(self.codes)) + 1):
            run = run[:len(self.codes) - length + 1] * STEP + self.codes[length - 1:]
            yield length, mix(run ^ self.seed)

    def phrases(self, starts: np.ndarray, length: int) -> list[str]:
        """The words from each of ``starts`` on."""
        solid = ~_SPLITS[self.data]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], solid, [False]]).view(np.int8)))
        first, last = edges[::2][starts], edges[1::2][starts + length - 1]
        return [b" ".join(self.text[a:b].split()).lower().decode() for a, b in zip(first.tolist(), last.tolist())]


def _marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(65 - (8 * len(table)).bit_length())
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Windows]:
    """Texts of one language together, a bounded number of bytes at a time; one text is never cut."""
    for batch in batches:
        waiting: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            raw = text.as_buffer().to_pybytes()
            waiting.setdefault(lang, []).append(raw)
            sizes[lang] = sizes.get(lang, 0) + len(raw)
            if sizes[lang] >= CHUNK_BYTES:
                yield _Windows(lang, waiting.pop(lang))
                del sizes[lang]
        for lang, texts in waiting.items():
            yield _Windows(lang, texts)


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64), pa.int64())


def _tally(chosen: list[np.ndarray]) -> pa.RecordBatch:
    values, times = np.unique(np.concatenate(chosen) if chosen else np.zeros(0, np.uint64), return_counts=True)
    return pa.RecordBatch.from_arrays([_signed(values), pa.array(times, pa.int64())], names=["phrase_hash", "n"])


def _of_length(length: int, shorter: Table | None) -> Callable:
    """Counts the phrases of one length whose two parts are marked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _chunks(batches):
            by_length = dict(texts.hashes())
            if length not in by_length:
                continue
            wanted = texts.room[:len(by_length[length])] >= length
            if shorter:
                parts = _marked(shorter(), by_length[length - 1])
                wanted &= parts[:-1] & parts[1:]
            yield _tally([by_length[length][wanted]])
    return run


def _border(proposed: Table) -> Callable:
    """Counts all words, and all phrases whose two parts are proposed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _chunks(batches):
            chosen, parts = [], None
            for length, hashes in texts.hashes():
                wanted = texts.room[:len(hashes)] >= length
                if parts is not None:
                    wanted &= parts[:-1] & parts[1:]
                chosen.append(hashes[wanted])
                parts = _marked(proposed(), hashes)
            yield _tally(chosen)
    return run


def _expansion(proposed: Table, found: Table) -> Callable:
    """Counts what the first pass left out although it may be frequent.

    A phrase may be if each of its parts was found to be or is itself counted only now. So whatever is frequent
    has been counted after this pass: its parts are frequent too, and were either found or are counted here.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _chunks(batches):
            chosen, before, possible = [], None, None
            for length, hashes in texts.hashes():
                wanted = np.zeros(len(hashes), dtype=bool)
                if length > 1:
                    wanted = possible[:-1] & possible[1:] & ~(before[:-1] & before[1:]) & (texts.room[:len(hashes)] >= length)
                chosen.append(hashes[wanted])
                before, possible = _marked(proposed(), hashes), _marked(found(), hashes) | wanted
            yield _tally(chosen)
    return run


def _namer(known: Table) -> Callable:
    """The words behind the marked hashes, each once a chunk, and the number of words of each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _chunks(batches):
            names, codes, sizes = [""], [np.zeros(1, np.uint64)], [0]
            for length, hashes in texts.hashes():
                starts = np.flatnonzero((texts.room[:len(hashes)] >= length) & _marked(known(), hashes))
                values, first = np.unique(hashes[starts], return_index=True)
                names += texts.phrases(starts[first], length)
                codes.append(values)
                sizes += [length] * len(values)
            words = [len(texts.codes)] + [0] * (len(names) - 1)
            lang = pa.array([texts.lang] * len(names), pa.string())
            yield pa.RecordBatch.from_arrays(
                [lang, pa.array(names, pa.string()), pa.array(sizes, pa.int32()), _signed(np.concatenate(codes)),
                 pa.array(words, pa.int64())], names=["lang", "phrase", "size", "phrase_hash", "n_words"])
    return run


def _marks(hashes: DataFrame) -> Table:
    """A bit table of ``hashes`` for every task, built in segments by the executors; its size is bounded."""
    bits = min(max((hashes.count() * BITS_PER_PHRASE).bit_length(), SEGMENT_BITS), TABLE_BITS)
    bit = F.shiftrightunsigned("phrase_hash", 64 - bits)
    rows = hashes.select(F.shiftright(bit, SEGMENT_BITS).alias("segment"), bit.bitwiseAND((1 << SEGMENT_BITS) - 1).alias("bit"))
    table = np.zeros((1 << (bits - SEGMENT_BITS), 1 << (SEGMENT_BITS - 3)), dtype=np.uint8)
    for row in rows.repartition("segment").groupBy("segment").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        table[row.segment] = np.frombuffer(row.bits, dtype=np.uint8)
    shared = hashes.sparkSession.sparkContext.broadcast(table.ravel())
    return lambda: shared.value


def _frequent(texts: DataFrame, least: float, counter: Callable) -> DataFrame:
    """``phrase_hash`` and ``n`` of what ``counter`` counts at least ``least`` times in all texts."""
    passed = texts.mapInArrow(counter, "phrase_hash long, n long")
    return stored(passed.groupBy("phrase_hash").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))


def _named(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """The phrases of ``counts`` that stand in ``texts``, and a row of size 0 for each language with its words."""
    named = texts.mapInArrow(_namer(_marks(counts)), "lang string, phrase string, size int, phrase_hash long, n_words long")
    wanted = named.groupBy("lang", "phrase", "size", "phrase_hash").agg(F.sum("n_words").alias("n_words"))
    return stored(wanted.join(counts.select("phrase_hash", F.lit(True).alias("_known")), "phrase_hash", "left")
                  .filter("_known or size = 0").drop("_known"))


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, key: str = "doc_id") -> DataFrame:
    """Per language, all phrases of 1 to ``LONGEST`` words that occur at least ``min_count`` times.

    Returns lang, phrase, size (in words), n (occurrences) and n_words (all words of the language). Letters A-Z
    are lower-cased; phrases do not cross punctuation or line ends. A missing text is empty, a missing language
    ``NO_LANGUAGE``; repeated rows count each time. Phrases are counted by 64-bit hashes of their words.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"),
                        F.col(key).alias("_key"))
    sample = texts.filter(F.pmod(F.xxhash64("_key"), F.lit(1000)) < int(1000 * SAMPLE_SHARE)).drop("_key")
    texts = texts.drop("_key")
    lowered = max(2.0, LOWERED * SAMPLE_SHARE * min_count)
    proposals = [_frequent(sample, lowered, _of_length(1, None))]
    for length in range(2, LONGEST + 1):
        proposals.append(_frequent(sample, lowered, _of_length(length, _marks(proposals[-1]))))
    proposed = _marks(reduce(DataFrame.unionByName, proposals))
    counts = _frequent(texts, min_count, _border(proposed))
    counts = counts.unionByName(_frequent(texts, min_count, _expansion(proposed, _marks(counts))))
    # Frequent phrases nearly all stand in the sample; the whole corpus is searched for the others only.
    common = _named(sample, counts).filter("size > 0")
    others = _named(texts, counts.join(common, "phrase_hash", "left_anti"))
    totals = others.filter("size = 0").select("lang", "n_words")
    return (common.unionByName(others.filter("size > 0")).drop("n_words").join(counts, "phrase_hash").join(totals, "lang")
            .select("lang", "phrase", "size", "n", "n_words"))


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, whole_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    A phrase of 2 words or more is scored at its weakest cut: floor(1000 * a * n / (l * r)), where a is its
    count, l and r those of the two sides and n the number of words of the language. Phrases that nearly
    always (``whole_percent``) stand inside the same longer one are left out. Columns: lang, rank, phrase, a, l, r, n,
    score. No documents, no rows.
    """
    phrases = stored(frequent_phrases(docs, min_count))
    known = phrases.select("lang", "phrase", F.col("n").alias("times"))
    longer = phrases.filter("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = (longer.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("lang", F.col("phrase").alias("whole"), F.col("n").alias("a"), "n_words", "k",
                    _part(F.lit(1), F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("size")).alias("right")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("times").alias(count)), ["lang", side])
    exact = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n_words as decimal(18, 0)))"
                   " div (cast(l as decimal(19, 0)) * cast(r as decimal(18, 0)))")
    scored = (cuts.groupBy("lang", "whole", "a", "n_words").agg(F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", F.col("whole").alias("phrase"), "a", "cut.l", "cut.r", F.col("n_words").alias("n"), "cut.score"))
    inner = (longer.filter("size > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
             .select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
             .groupBy("lang", _part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("_inside")))
    kept = scored.join(inner, ["lang", "phrase"], "left").filter(
        F.col("_inside").isNull() | (100 * F.col("_inside") < whole_percent * F.col("a")))
    # Spark keeps only the best rows of each task before it gathers a language.
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
