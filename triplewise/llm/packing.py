"""Packing token sequences by reciprocal length classes.

A piece of length up to ``capacity / j`` (and over ``capacity / (j + 1)``) is of class j,
and every sequence of that class takes exactly j pieces.  Documents may be cut, so each
gives pieces of exactly ``capacity / j`` tokens until a short rest is left.  Workers fill
their sequences alone, without a shuffle; what their open sequences hold at the end is
put together first-fit.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplewise.llm.text import PieceCache, in_runs
from triplewise.session import read_table

END_OF_TEXT = 2
#: Words that the tokenizer's normalizer and splitter leave alone but for the mark at their end,
#: so its model can encode them at once; it shows the bytes 0x80 to 0xA0 and 0xAD as characters from U+0122 on.
PLAIN_WORD = re.compile("([a-zß-öø-ÿ]+)([.,]?)")
BYTE_LETTERS = {b: 0x122 + k for k, b in enumerate([*range(0x7F, 0xA1), 0xAD], -1)}


def cut(tokens: int, capacity: int, shortest: int = 256) -> list[int]:
    """Lengths of the pieces of a document: each fills a j-th of a sequence, the last takes a rest of up to ``shortest``."""
    pieces = []
    while tokens > shortest:
        piece = capacity // -(-capacity // tokens) if tokens < capacity else capacity
        pieces.append(piece)
        tokens -= piece
    return pieces + [tokens] * (tokens > 0)


class Packer:
    """Deals pieces into sequences; ``add`` and ``close`` give finished sequences as lists of pieces (length first)."""

    def __init__(self, capacity: int):
        self.capacity, self.open = capacity, {}

    def add(self, piece: tuple) -> list[tuple] | None:
        count = self.capacity // piece[0]
        held = self.open.setdefault(count, [])
        held.append(piece)
        return self.open.pop(count) if len(held) == count else None

    def close(self) -> list[list[tuple]]:
        """Pack what open sequences hold, longest pieces first, each into the first sequence with room."""
        sequences: list[list[tuple]] = []
        room: list[int] = []
        for piece in sorted((p for held in self.open.values() for p in held), key=lambda p: p[0], reverse=True):
            at = next((k for k, r in enumerate(room) if r >= piece[0]), len(room))
            if at == len(room):
                room.append(self.capacity)
                sequences.append([])
            sequences[at].append(piece)
            room[at] -= piece[0]
        self.open = {}
        return sequences


@lru_cache(2)
def word_ids(tokenizer_json: bytes) -> PieceCache:
    """Ids of blank-separated lower-case words under a tokenizer that drops white space; kept for the life of the worker."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(tokenizer_json)

    model = tokenizer.model
    ids_of = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    marks = {"": [], ".": ids_of("."), ",": ids_of(",")}

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [], []
        for word in words:
            text = word.decode("utf-8")
            if plain := PLAIN_WORD.fullmatch(text):
                found = [t.id for t in model.tokenize(plain[1].encode("utf-8").decode("latin-1").translate(BYTE_LETTERS))] + marks[plain[2]]
            else:
                found = ids_of(text)
            ids += found
            sizes.append(len(found))
        return np.array(ids, np.uint32), np.array(sizes, np.int64)

    # Texts without blanks are single words of any length, so the bytes kept are bounded as well.
    return PieceCache(encode, most_bytes=1 << 24)


def pack(documents: DataFrame, tokenizer_json: bytes, capacity: int = 4096, end: int = END_OF_TEXT) -> DataFrame:
    """Pack all texts of ``documents`` (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    Each text is followed by the id ``end``; a null text is an empty one.  One row per piece: where
    it lies in its document (``start``, ``length``) and in its sequence (``offset``), with a checksum of its ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, packer = word_ids(tokenizer_json), Packer(capacity)
        sequence = TaskContext.get().partitionId() << 32

        def rows(sequences: list[list[tuple]]) -> list[tuple]:
            nonlocal sequence
            found = []
            for pieces in sequences:
                offset = 0
                for length, doc_id, start, checksum, total in pieces:
                    found.append((doc_id, start, length, checksum, total, sequence, offset))
                    offset += length
                sequence += 1
            return found

        def table(found: list[tuple]) -> pa.RecordBatch:
            names = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] if found else [pa.array([], pa.int64())] * 7, names)

        for batch in batches:
            keys = iter(batch.column(0).to_pylist())
            for texts in in_runs(v.as_py() for v in batch.column(1)):
                full = []
                for ids in ids_of([(t or b"").lower().split() for t in texts]):
                    doc_id, start = next(keys), 0
                    ids = np.append(ids, np.uint32(end)).astype("<u4")
                    for length in cut(len(ids), capacity):
                        piece = (length, doc_id, start, zlib.crc32(ids[start : start + length].tobytes()), len(ids))
                        if done := packer.add(piece):
                            full.append(done)
                        start += length
                yield table(rows(full))
        yield table(rows(packer.close()))

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_rows(read_table(spark, tables_dir, "documents"), tokenizer_dir)


def pack_rows(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``pack`` with the lower-case word vocabulary of a tokenizer folder (by default TOKENIZER_DIR)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        return pack(documents, f.read())
