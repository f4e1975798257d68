"""Licences named in documents: notice phrases, and identifier tags with and / or / with expressions."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

# Phrases of the notices that are counted, and the licence each names.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further phrases that name a licence but are not counted.
MORE_NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "boost software license": "bsl",
    "eclipse public license": "epl",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "cc0": "cc0",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
TAGGED = re.compile(r"spdx-license-identifier\s*:?\s*([^\n]*)", re.IGNORECASE)
# How freely text under a licence may be reused, from 0 (not at all) to 1.
OPENNESS = {
    "cc0": 1.0, "mit": 1.0, "bsd": 1.0, "isc": 1.0, "apache": 1.0, "bsl": 1.0, "cc-by": 0.9,
    "mpl": 0.6, "epl": 0.6, "lgpl": 0.5, "gpl": 0.3, "agpl": 0.2, "all-rights-reserved": 0.0,
}
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# Bytes outside words become blanks, A-Z becomes a-z; digits and everything beyond ASCII stay.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
              for b in range(256))


def family(identifier: str) -> str:
    """The licence family of an identifier such as GPL-2.0-or-later; the identifier itself if unknown."""
    name = identifier.lower().rstrip("+")
    return next((f for f in sorted(OPENNESS, key=len, reverse=True) if name == f or name.startswith(f + "-")), name)


def evaluate(expression: str) -> tuple[set[str], float]:
    """Licences named in a licence expression, and how freely it allows reuse.

    ``or`` offers the freer side, ``and`` imposes the stricter one, ``with`` adds an exception to the
    licence before it. Reads up to the first word that cannot continue the expression. An unknown
    licence counts as 0.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append(left)
        else:
            values.append((left[0] | right[0], (max if operator == "or" else min)(left[1], right[1])))

    operand_next = True
    for token in re.findall(r"[()]|[A-Za-z0-9.+:-]+", expression):
        word = token.lower()
        if operand_next and token == "(":
            waiting.append(token)
        elif operand_next and word not in PRECEDENCE and token != ")":
            name = family(token.rstrip(".:"))
            values.append(({name}, OPENNESS.get(name, 0.0)))
            operand_next = False
        elif not operand_next and word in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[word]:
                apply()
            waiting.append(word)
            operand_next = True
        elif not operand_next and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    if operand_next and waiting and waiting[-1] in PRECEDENCE:
        waiting.pop()  # an operator without its right side
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return values[-1] if values else (set(), 0.0)


def _finder() -> ahocorasick.Automaton:
    finder = ahocorasick.Automaton()
    for phrase in (*NOTICES, *MORE_NOTICES, TAG):
        finder.add_word(f" {phrase} ", phrase)
    finder.make_automaton()
    return finder


def scan(text: str, finder: ahocorasick.Automaton) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    words = text.encode().translate(_FOLD).split()
    plain = f" {b' '.join(words).decode()} "
    places, base, labels, tagged = [], set(), set(), False
    for end, phrase in finder.iter(plain):
        if phrase in NOTICES:
            places.append(end - len(phrase) - 1)
            base.add(NOTICES[phrase])
        elif phrase == TAG:
            tagged = True
        else:
            labels.add(MORE_NOTICES[phrase])
    labels |= base
    scores = [OPENNESS[label] for label in labels]
    for match in TAGGED.finditer(text) if tagged else ():
        named, openness = evaluate(match[1])
        if named:
            labels |= named
            scores.append(openness)
    first, last = (plain.count(" ", 0, at) for at in (min(places), max(places))) if places else (None, None)
    return (len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)),
            min(scores, default=0.0))


COLUMNS = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
           "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    finder = _finder()
    for batch in batches:
        rows = [scan(text.as_py() or "", finder) for text in batch.column("text")]
        found = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * len(COLUMNS), COLUMNS.values())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], names=["doc_id", *COLUMNS])


def license_scan(docs: DataFrame) -> DataFrame:
    """Per document: the licence notices and tags in its whole text.

    n_words; n_base, first_word and last_word: number and smallest and largest starting word of the
    phrases in ``NOTICES``; base_labels: their licences; labels: with those of ``MORE_NOTICES`` and of
    tag expressions; score: how freely the strictest statement allows reuse, 0 without any. A missing
    text is empty. Repeated rows are scanned one by one; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scanned, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                  "base_labels string, labels string, score double")
