"""Licence notices in texts, found by a positional index of rare words.

A notice is known by phrases that it must hold: a short name, or the telling passages of
a whole notice.  The rarest words of each phrase (by document frequency over the whole
corpus) are indexed with their positions.  Where a text holds them all at the same
distances, the phrase may stand, and its other words are compared there.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from triplewise.llm.licence_notices import DENIALS, LINKS, NAMES, NOTICES
from triplewise.llm.text import per_text, plain_words
from triplewise.session import read_table

#: Phrases that count wherever their words stand consecutively.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

RESULT = (
    StructType().add("n_words", LongType()).add("n_base", LongType()).add("first_word", LongType())
    .add("last_word", LongType()).add("base_labels", StringType()).add("labels", StringType()).add("score", DoubleType())
)


Words = tuple[bytes, ...]


@dataclass(frozen=True)
class Notice:
    """``keys`` are the phrases that must stand in a text, in this order; ``words`` the whole wording."""

    label: str
    keys: tuple[Words, ...]
    words: Words
    first_key: int = 0
    is_name: bool = False


def _words(text: str) -> Words:
    return tuple(plain_words(text.encode()))


def notices() -> list[Notice]:
    """The short names, the SPDX tags and the whole notices."""
    found = []
    for label, identifier, names in NAMES:
        for name in map(_words, [*names, f"SPDX-License-Identifier: {identifier}"]):
            found.append(Notice(label, (name,), name, is_name=True))
    for label, wording in NOTICES:
        keys = tuple(map(_words, re.findall(r"\[(.*?)\]", wording, re.DOTALL)))
        found.append(Notice(label, keys, _words(wording), len(_words(wording[: wording.index("[")]))))
    return found


def _base_phrases() -> dict[Words, str]:
    return {_words(phrase): label for phrase, label in PHRASES.items()}


def word_document_counts(texts: DataFrame, text: str = "text") -> dict[bytes, int]:
    """In how many texts each word of the notices occurs, over all rows."""
    vocabulary = frozenset(w for words in [*(n.words for n in notices()), *_base_phrases()] for w in words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update(vocabulary.intersection(plain_words(value.as_py() or b"")))
        yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})

    counted = texts.select(F.col(text).cast("binary")).mapInArrow(count, "word binary, n long")
    return {bytes(r[0]): r[1] for r in counted.groupBy("word").agg(F.sum("n")).collect()}


def rare_word_index(counts: dict[bytes, int], rare_words: int = 3) -> dict[bytes, list[tuple[Words, list[int]]]]:
    """For each phrase the positions of its ``rare_words`` rarest words, filed under the very rarest."""
    postings: dict[bytes, list[tuple[Words, list[int]]]] = {}
    for phrase in dict.fromkeys([*_base_phrases(), *(key for n in notices() for key in n.keys)]):
        rarest = sorted(range(len(phrase)), key=lambda p: (counts.get(phrase[p], 0), p))[:rare_words]
        postings.setdefault(phrase[rarest[0]], []).append((phrase, rarest))
    return postings


def phrase_places(words: list[bytes], postings: dict[bytes, list[tuple[Words, list[int]]]], rare: frozenset[bytes]) -> dict[Words, list[int]]:
    """Where each indexed phrase starts in ``words``, in ascending order; ``rare`` are all words at indexed positions."""
    where: dict[bytes, list[int]] = {}
    for i, word in enumerate(words):
        if word in rare:
            where.setdefault(word, []).append(i)
    found = {}
    for word in where.keys() & postings.keys():
        for phrase, rarest in postings[word]:
            starts = {i - rarest[0] for i in where[word]}
            for p in rarest[1:]:
                starts = starts and starts.intersection(i - p for i in where.get(phrase[p], ()))
            if places := sorted(at for at in starts if at >= 0 and tuple(words[at : at + len(phrase)]) == phrase):
                found[phrase] = places
    return found


def denied(words: list[bytes], at: int) -> bool:
    """Whether the name at ``at`` follows a denial, as in "not under the MIT License"."""
    while at and words[at - 1] in _LINKS:
        at -= 1
    return at > 0 and words[at - 1] in _DENIALS


_LINKS, _DENIALS = frozenset(w.encode() for w in LINKS), frozenset(w.encode() for w in DENIALS)


def notice_places(notice: Notice, words: list[bytes], places: dict[Words, list[int]]) -> Iterator[int]:
    """Where the first key phrase of ``notice`` stands with the others behind it, within twice the length of the notice."""
    if any(key not in places for key in notice.keys):
        return
    for at in places[notice.keys[0]]:
        reach = at
        for key in notice.keys[1:]:
            later = bisect_right(places[key], reach)
            reach = places[key][later] if later < len(places[key]) else len(words) + 2 * len(notice.words)
        if reach - at <= 2 * len(notice.words) and not (notice.is_name and denied(words, at)):
            yield at


def share_in_place(notice: Notice, words: list[bytes], at: int, weights: dict[bytes, float]) -> float:
    """Share of the notice's neighbouring words that are neighbours around ``at`` too, weighted by rarity."""
    start, size = at - notice.first_key, len(notice.words)
    near = words[max(0, start - size // 2) : start + size + size // 2 + 1]
    there = set(pairwise(near))
    pairs = [(weights[a] + weights[b], (a, b) in there) for a, b in pairwise(notice.words)]
    return min(1.0, sum(w for w, ok in pairs if ok) / sum(w for w, _ in pairs)) if pairs else 1.0


def scan(texts: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct column ``licence`` to ``texts``.

    ``n_base``, ``first_word`` and ``last_word`` tell of the places of the fixed phrases.
    ``labels`` also has the licences that are named and not denied, and those of notices whose
    key phrases all stand in the text; they do not depend on the other texts.  ``score`` is the
    largest share of a found notice that stands there, 1 for a phrase or name and 0 without any.
    A null text is an empty one; all rows stay.
    """
    counts = word_document_counts(texts, text)
    postings, known, base = rare_word_index(counts), notices(), _base_phrases()
    most = max(counts.values(), default=0) + 1
    weights = {w: math.log(1 + most / (1 + counts.get(w, 0))) for n in known for w in n.words}

    def start():
        rarest = frozenset(postings)
        rare = frozenset(phrase[p] for found in postings.values() for phrase, at in found for p in at)

        def one(value: bytes | None) -> tuple:
            words = plain_words(value or b"")
            places = {} if rarest.isdisjoint(words) else phrase_places(words, postings, rare)
            if not places:
                return len(words), 0, None, None, "", "", 0.0
            at_base = [at for phrase in base for at in places.get(phrase, ())]
            base_labels = {label for phrase, label in base.items() if phrase in places}
            labels, score = set(base_labels), float(bool(base_labels))
            for notice in known:
                for at in notice_places(notice, words, places):
                    labels.add(notice.label)
                    if score == 1:
                        break
                    score = max(score, 1.0 if notice.is_name else share_in_place(notice, words, at, weights))
            return (len(words), len(at_base), min(at_base, default=None), max(at_base, default=None),
                    ",".join(sorted(base_labels)), ",".join(sorted(labels)), score)

        return one

    return texts.withColumn("licence", per_text(F.col(text).cast("binary"), RESULT, start))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return scan(documents).select("doc_id", "licence.*")
