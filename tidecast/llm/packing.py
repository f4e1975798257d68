"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidecast.llm.storage import stored

SEQUENCE_TOKENS = 4096
END_ID = 1
GROUP_PIECES = 20_000
CACHED_WORDS = 1_000_000
WORD_BATCH = 5_000
END_MARKS = ".,;:!?*#$%&"
WORD_END = "</w>"

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds:
    """Token ids of single words, as little-endian bytes; frequent words are tokenised once.

    The vocabulary never joins words across blanks, ignores case, and splits a letter from a symbol after
    it, so a word's stem and the marks at its end are looked up apart.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    @staticmethod
    def _split(word: str) -> tuple[str, str]:
        stem = word.rstrip(END_MARKS)
        last = stem[-1:] if stem.isascii() else normalize("NFC", stem[-1:]).lower()
        if not last.isalpha():  # no letter, or one normalised to a letter and a mark, which joins what follows
            return word, ""
        return (stem.lower() if stem.isascii() else stem), word[len(stem):]

    def _encoded(self, parts: list[str]) -> list[bytes]:
        """The ids of each part. Runs of letters are encoded as one text and cut where a token ends a word.

        Every run of letters ends at least one word, so if the counts agree, each cut is a part's end. They
        differ where a letter is normalised to a letter and a mark; then each part is encoded by itself.
        """
        if all(map(str.isalpha, parts)):
            [code] = self.tokenizer.encode_batch_fast([" ".join(parts)], add_special_tokens=False)
            ids = np.array(code.ids, dtype="<u4")
            cuts = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            if len(cuts) == len(parts):
                raw = ids.tobytes()
                return [raw[start:end] for start, end in zip([0, *cuts], cuts)]
        return [pack(f"<{len(code)}I", *code.ids)
                for code in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def of(self, words: list[bytes]) -> bytes:
        """The ids of all ``words``, given in UTF-8. A full cache is emptied and filled with what comes next."""
        if len(self.words) > CACHED_WORDS:
            self.words, self.parts = {}, {"": b""}
        known, ids = self.words, self.parts
        new = [(w, *self._split(w.decode())) for w in set(words).difference(known)]
        missing = {part for _, *parts in new for part in parts if part not in ids}
        letters = list(filter(str.isalpha, missing))
        for group in (letters, list(missing.difference(letters))):
            for at in range(0, len(group), WORD_BATCH):
                batch = group[at:at + WORD_BATCH]
                ids.update(zip(batch, self._encoded(batch)))
        for word, stem, marks in new:
            known[word] = ids[stem] + ids[marks]
        return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def word_ids_of(definition: str) -> WordIds:
    """The word ids of a tokenizer, kept by a Python worker from one task to the next."""
    return WordIds(definition)


def _tokenised(definition: str, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = word_ids_of(definition)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = word_ids.of(text.as_buffer().to_pybytes().split() if text.is_valid else []) + end
                rows += [(doc_id, k, at // 4, len(cut := ids[at:at + 4 * size]) // 4, zlib.crc32(cut))
                         for k, at in enumerate(range(0, len(ids), 4 * size))]
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise each document, end it with id 1 and cut it into pieces of at most ``size`` tokens.

    Only documents longer than ``size`` are cut; a missing text is empty and gives the end id alone.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    return docs.select("doc_id", "text").mapInArrow(_tokenised(definition, size), PIECES)


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """A bin for each length, longest first, each into the fullest bin that still takes it."""
    bins = np.empty(len(lengths), dtype=np.int64)
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    open_rooms, count = 0, 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        fitting = open_rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                open_rooms &= ~(1 << room)
        else:
            room, chosen, count = size, count, count + 1
        bins[item] = chosen
        by_room[room - need].append(chosen)
        open_rooms |= 1 << (room - need)
    return bins


def _sums(lengths: np.ndarray) -> dict[int, tuple[int, ...]]:
    """Each total that none, one or two of ``lengths`` give, with the fewest that give it."""
    values, counts = np.unique(lengths, return_counts=True)
    left, right = np.triu_indices(len(values))
    usable = (left != right) | (counts[left] > 1)
    left, right = values[left[usable]], values[right[usable]]
    totals, first = np.unique(left + right, return_index=True)
    ways: dict[int, tuple[int, ...]] = dict(zip(totals.tolist(), zip(left[first].tolist(), right[first].tolist())))
    return ways | {length: (length,) for length in values.tolist()} | {0: ()}


class _Places:
    """Where documents could go in underfull bins, filed by the tokens that fit there.

    None, one or two documents can leave a bin to make a place, so the place that others fill best is looked up
    by their length instead of searched for.
    """

    def __init__(self, size: int):
        self.size = size
        self.by_space: list[list[tuple]] = [[] for _ in range(size + 1)]
        self.spaces = 0
        self.version: dict[int, int] = {}

    def withdraw(self, name: int) -> None:
        self.version[name] = self.version.get(name, 0) + 1

    def offer(self, name: int, lengths: np.ndarray) -> None:
        """File the places of bin ``name``, which holds ``lengths``, in place of its former ones."""
        self.withdraw(name)
        room = self.size - int(lengths.sum())
        for total, leaving in _sums(lengths).items() if room else ():
            if room + total <= self.size:
                self.by_space[room + total].append((name, self.version[name], total, leaving))
                self.spaces |= 1 << (room + total)

    def best(self, coming: dict[int, tuple[int, ...]], room: int) -> tuple[tuple[int, ...], int, tuple[int, ...]] | None:
        """(lengths that come, bin, lengths that leave) of the exchange that fills a bin best, up to less than ``room``."""
        totals = sum(1 << total for total in coming if total)
        for gap in range(room):
            fitting = (self.spaces >> gap) & totals
            while fitting:
                total = fitting.bit_length() - 1
                fitting ^= 1 << total
                places = self.by_space[total + gap] = [p for p in self.by_space[total + gap] if self.version[p[0]] == p[1]]
                if not places:
                    self.spaces &= ~(1 << (total + gap))
                for name, _, left, leaving in places:
                    if left < total and len(leaving) + len(coming[total]) < 4:
                        return coming[total], name, leaving
        return None


def local_search(lengths: np.ndarray, bins: np.ndarray, size: int) -> np.ndarray:
    """Empty bins by exchanges with other underfull ones, the emptiest first.

    One or two documents move to another bin, where none, one or two shorter ones (one at most for two) make
    place. Every exchange raises the sum of squared fills. Stops when no fewer bins could hold all documents, or
    when the emptiest bin has no exchange left.
    """
    fewest = max(-(-int(lengths.sum()) // size), int((2 * lengths > size).sum()))
    order = np.argsort(bins, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(bins[order])) + 1) if len(order) else []
    if len(groups) <= fewest:
        return bins
    bins, places = bins.copy(), _Places(size)
    held = {int(bins[group[0]]): group.tolist() for group in groups if lengths[group].sum() < size}
    for name, items in held.items():
        places.offer(name, lengths[items])

    def taken(name: int, wanted: tuple[int, ...]) -> list[int]:
        chosen = []
        for length in wanted:
            chosen.append(next(i for i in held[name] if lengths[i] == length))
            held[name].remove(chosen[-1])
        return chosen

    used, moving = len(groups), True
    while moving and used > fewest:
        moving = False
        for source in sorted(held, key=lambda name: lengths[held[name]].sum()):
            places.withdraw(source)
            while held[source]:
                own = lengths[held[source]]
                if not (found := places.best(_sums(own), size - int(own.sum()))):
                    break
                coming, target, leaving = found
                moved, back = taken(source, coming), taken(target, leaving)
                held[target] += moved
                held[source] += back
                bins[moved], bins[back] = target, source
                places.offer(target, lengths[held[target]])
                moving = True
            if held[source]:
                places.offer(source, lengths[held[source]])
            else:
                del held[source]
                used -= 1
                if used == fewest:
                    break
    return bins


def _packed(size: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        lengths = group["length"].to_numpy()
        bins = local_search(lengths, best_fit(lengths, size), size)
        group = group.assign(sequence_id=group["_group"] * 2**32 + bins)
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group.drop(columns="_group")
    return run


def packed(docs: DataFrame, tokenizer_path: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into as few sequences of at most ``size`` tokens as local search finds.

    Pieces are dealt at random to groups of about ``GROUP_PIECES``; each group is packed in one task,
    so at most one sequence a group is left half full. Repeated rows are packed as often as they
    occur, documents without an id too. An empty table gives no rows. ``tokenizer_path`` defaults to
    word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(token_pieces(docs, path, size))
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    # An explicit count: adaptive execution would merge these small groups, each of them much work, into few tasks.
    dealt = dealt.repartitionByRange(int(groups), "_group")
    return dealt.groupBy("_group").applyInPandas(_packed(size), PIECES + ", sequence_id long, offset long")
