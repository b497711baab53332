"""Helpers that the text operators share: word splitting on UTF-8 bytes and batched column functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, pairwise, repeat
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_LETTERS_AND_DIGITS = b"0123456789abcdefghijklmnopqrstuvwxyz"
#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a blank.
PLAIN = bytes(
    c if c >= 0x80 or bytes([c]) in _LETTERS_AND_DIGITS else c + 32 if 65 <= c <= 90 else 32 for c in range(256)
)


#: Turns all ASCII white space into blanks and leaves the rest.
BLANKS = bytes(32 if 9 <= c <= 13 else c for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case words of ASCII letters, digits and all characters beyond ASCII."""
    return text.translate(PLAIN).split()


def word_runs(text: bytes, most: int = 1 << 22, table: bytes = PLAIN) -> Iterator[list[bytes]]:
    """``plain_words`` of a text of any length, in lists from about ``most`` bytes of it at a time.

    Another ``table`` of bytes may say what is lower-cased or parts words.
    """
    plain, at = text.translate(table), 0
    while at < len(plain):
        end = plain.find(b" ", at + most)
        end = len(plain) if end < 0 else end
        yield plain[at:end].split()
        at = end


def in_runs(values: Iterator, most: int = 1 << 20) -> Iterator[list]:
    """Split a stream of texts into lists of about ``most`` bytes or characters; a longer text stands alone."""
    run, total = [], 0
    for value in values:
        if run and total + len(value or "") > most:
            yield run
            run, total = [], 0
        run.append(value)
        total += len(value or "") + 64
    if run:
        yield run


def per_run(column: Column, returns: DataType, start: Callable[[], Callable[[list], list]]) -> Column:
    """A column computed in Python for short runs of values at a time.

    ``start`` runs once in each task and returns the function of a list of values, so
    models and caches are set up once.
    """
    arrow_type = to_arrow_type(returns)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = start()
        for batch in batches:
            yield pa.array([r for values in in_runs(v.as_py() for v in batch) for r in work(values)], type=arrow_type)

    return F.arrow_udf(run, returns)(column)


def per_text(column: Column, returns: DataType, start: Callable[[], Callable[[Any], Any]]) -> Column:
    """As ``per_run``, with a function of one value."""

    def start_run():
        work = start()
        return lambda values: [work(v) for v in values]

    return per_run(column, returns, start_run)


class PieceCache:
    """Token ids of text pieces met before; new ones are encoded together.

    Starts afresh once it holds more than ``limit`` pieces or ``most_bytes`` of them, which
    costs time but changes no result.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], limit: int = 1_000_000, most_bytes: float = float("inf")):
        """``encode`` gives all ids of a list of pieces in a row, and how many belong to each piece."""
        self.encode, self.limit, self.most_bytes = encode, limit, most_bytes
        self.clear()

    def clear(self) -> None:
        self.codes: dict = {}
        self.held = 0
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def __call__(self, documents: list[list]) -> list[np.ndarray]:
        """The ids of each document, given as its pieces in order."""
        if len(self.codes) > self.limit or self.held > self.most_bytes:
            self.clear()
        codes, pieces = self.codes, list(chain.from_iterable(documents))
        found = np.fromiter(map(codes.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(found < 0)
        if len(missing):
            unknown = [pieces[i] for i in missing.tolist()]
            new = list(dict.fromkeys(unknown))
            ids, sizes = self.encode(new)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32, copy=False)])
            self.held += sum(map(len, new))
            codes.update(zip(new, range(len(codes), len(codes) + len(new))))
            found[missing] = np.fromiter(map(codes.__getitem__, unknown), np.int64, len(unknown))
        sizes = self.sizes[found]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(self.starts[found] - ends + sizes, sizes) + np.arange(total)]
        bounds = np.r_[0, ends][np.cumsum([0, *map(len, documents)])]
        return [ids[a:b] for a, b in pairwise(bounds)]
