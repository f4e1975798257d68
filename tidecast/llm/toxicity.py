"""Toxicity of texts: logistic regression over hashed word n-grams and skip-grams.

The model is fitted online with FTRL-proximal: every coordinate has its own learning rate, and an L1 penalty
keeps most weights at zero, so that what is left is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.storage import stored
from tidecast.llm.vectors import Words, hashed_words, mix, slices, text_bytes

FEATURE_BITS = 20
#: Most labelled documents that the model is fitted on, drawn by a hash of their ids, and how often each is shown.
TRAINING_DOCS = 10_000
PASSES = 4
THRESHOLD = 0.3
STEM_BYTES = 6

#: Letters, digits and all bytes beyond ASCII belong to words; other bytes separate them.
_LETTERS = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], dtype=np.uint8)


def _hashed(data: np.ndarray, offsets: np.ndarray) -> Words:
    return hashed_words(pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
                        .cast(pa.string()), fold_case=True)


def _stems(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The first ``STEM_BYTES`` bytes of each word, since many languages inflect and join words at their ends."""
    place = np.arange(len(data))
    before = np.where(data == 32, place, -1)
    starts = offsets[:-1][offsets[:-1] < len(data)]
    before[starts] = np.maximum(before[starts], starts - 1)
    kept = place - np.maximum.accumulate(before) <= STEM_BYTES
    return _hashed(data[kept], np.concatenate([[0], np.cumsum(kept)])[offsets])


def text_features(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """(owner, feature) of the distinct words, stems, word pairs and pairs around one word of each text, by owner."""
    data, offsets = text_bytes(texts)
    data = _LETTERS[data]
    words, stems = _hashed(data, offsets), _stems(data, offsets)
    owners = words.owners()
    found = [(owners, words.hashes), (stems.owners(), mix(stems.hashes))]
    for gap in (1, 2):
        first, second = words.hashes[:-gap], words.hashes[gap:]
        inside = owners[:-gap] == owners[gap:]
        found.append((owners[:-gap][inside], mix(first * np.uint64(2 * gap + 1) + second)[inside]))
    keys = [(who.astype(np.uint64) << np.uint64(FEATURE_BITS)) | (code >> np.uint64(64 - FEATURE_BITS)) for who, code in found]
    keys = np.unique(np.concatenate(keys))
    return (keys >> np.uint64(FEATURE_BITS)).astype(np.int64), (keys & np.uint64(2 ** FEATURE_BITS - 1)).astype(np.int64)


def _chance(total: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


class FollowTheLeader:
    """FTRL-proximal for one example at a time; the last coordinate is the intercept, which is not penalised."""

    def __init__(self, rate: float = 0.5, smoothing: float = 1.0, l1: float = 6.0, l2: float = 0.0):
        self.rate, self.smoothing, self.l1, self.l2 = rate, smoothing, l1, l2
        self.pull = np.zeros(2 ** FEATURE_BITS + 1)
        self.squares = np.zeros(2 ** FEATURE_BITS + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        pull = self.pull[at]
        l1 = np.where(at == 2 ** FEATURE_BITS, 0.0, self.l1)
        steep = (self.smoothing + np.sqrt(self.squares[at])) / self.rate + self.l2
        return np.where(np.abs(pull) <= l1, 0.0, (np.sign(pull) * l1 - pull) / steep)

    def learn(self, features: np.ndarray, label: float) -> None:
        at = np.append(features, 2 ** FEATURE_BITS)
        weights = self.weights(at)
        slope = _chance(weights.sum()) - label
        squares = self.squares[at]
        self.pull[at] += slope - (np.sqrt(squares + slope * slope) - np.sqrt(squares)) / self.rate * weights
        self.squares[at] = squares + slope * slope


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The non-zero weights after all rows, in the order in which they come."""
    model = FollowTheLeader()
    for part in (p for batch in batches for p in slices(batch, "text")):
        owners, features = text_features(part.column("text"))
        bounds = np.searchsorted(owners, np.arange(len(part) + 1))
        for label, start, end in zip(part.column("label").to_pylist(), bounds, bounds[1:]):
            model.learn(features[start:end], label)
    weights = model.weights(np.arange(2 ** FEATURE_BITS + 1))
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["feature", "weight"])


def _scorer(weights: Callable[[], np.ndarray]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = weights()
        for part in (p for batch in batches for p in slices(batch, "text")):
            owners, features = text_features(part.column("text"))
            totals = table[-1] + np.bincount(owners, weights=table[features], minlength=len(part))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(_chance(totals))], names=["key", "score"])
    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``score``, how likely it is toxic (0 to 1), and ``predicted``, 1 from ``THRESHOLD`` on.

    ``labels`` has ``key`` and a 0/1 column ``toxic``. The model sees the words of at most ``TRAINING_DOCS`` labelled
    documents and nothing else about them; all documents are scored on their whole texts. A missing text is empty and
    gets the score of a text without known words. Repeated rows are scored one by one; of several labels of one
    document the highest counts. Without any label every score is 0.5.
    """
    known = labels.filter(F.col(key).isNotNull() & F.col("toxic").isNotNull()).groupBy(key).agg(
        F.max("toxic").cast("double").alias("label"))
    drawn = known.join(docs.select(key).distinct(), key, "left_semi").orderBy(F.xxhash64(key), key).limit(TRAINING_DOCS)
    lessons = docs.select(key, F.col(text).alias("text")).join(F.broadcast(drawn), key).withColumn(
        "turn", F.explode(F.sequence(F.lit(1), F.lit(PASSES))))
    # One learner sees all lessons in turn, a slice at a time; their number is bounded.
    lessons = lessons.repartition(1).sortWithinPartitions("turn", F.xxhash64(key, "turn"), key).select("text", "label")
    weights = np.zeros(2 ** FEATURE_BITS + 1)
    for row in stored(lessons.mapInArrow(_fitted, "feature long, weight double")).collect():
        weights[row.feature] = row.weight
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    kind = docs.schema[key].dataType.simpleString()
    scored = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        _scorer(lambda: shared.value), f"key {kind}, score double")
    return scored.select(F.col("key").alias(key), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
