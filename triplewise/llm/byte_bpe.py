"""Byte-level BPE in numpy: many pieces of text are merged side by side.

Pieces of similar length stand as rows of one padded matrix.  In each round every row
merges its leftmost pair of lowest rank, found through a hash table of token pairs,
and the matrix closes up; rows without a pair left are done.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from triplewise.llm.text import PieceCache, per_run
from triplewise.session import read_table

#: How the vocabulary parts a text before merging.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
NO_RANK = np.int64(1 << 40)
PAD = -1
RESULT = StructType().add("n_tokens", LongType()).add("ids_sha256", StringType()).add("decoded_sha256", StringType())


class PairRanks:
    """Open-addressing hash table from a pair of token ids to the rank of their concatenation."""

    BITS, STEP = 21, np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.full(1 << self.BITS, -1, np.int64)
        self.ranks = np.full(1 << self.BITS, NO_RANK, np.int64)
        keys, values = np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int64, len(pairs))
        slots, self.probes = self._slot(keys), 0
        while len(keys):
            free = np.flatnonzero(self.keys[slots] == -1)
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]], self.ranks[slots[placed]] = keys[placed], values[placed]
            left = np.setdiff1d(np.arange(len(keys)), placed)
            keys, values, slots = keys[left], values[left], (slots[left] + 1) & ((1 << self.BITS) - 1)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * self.STEP >> np.uint64(64 - self.BITS)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = np.where((left < 0) | (right < 0), -2, left << 32 | right).ravel()
        slots = self._slot(keys)
        found = np.where(self.keys[slots] == keys, self.ranks[slots], NO_RANK)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1) & (keys >= 0))
        for step in range(1, self.probes):
            if not len(open_):
                break
            at = (slots[open_] + step) & ((1 << self.BITS) - 1)
            hit = self.keys[at] == keys[open_]
            found[open_[hit]] = self.ranks[at[hit]]
            open_ = open_[~hit & (self.keys[at] != -1)]
        return found.reshape(left.shape)


class BytePairEncoder:
    """Encodes byte strings by ``ranks`` and decodes ids; pieces over ``widest`` bytes are merged one at a time."""

    def __init__(self, ranks: dict[bytes, int], widest: int = 256):
        self.ranks, self.widest, self.pair_ranks = ranks, widest, PairRanks(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def encode(self, pieces: list[bytes]) -> list[np.ndarray]:
        done: list[np.ndarray] = [np.zeros(0, np.int64)] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if len(piece) > self.widest:
                done[i] = self._merge_long(piece)
            elif piece:
                buckets.setdefault(-(-len(piece) // 4) * 4, []).append(i)
        for width, rows in buckets.items():
            for k in range(0, len(rows), 8192):
                self._merge_rows([pieces[i] for i in rows[k : k + 8192]], width, np.array(rows[k : k + 8192]), done)
        return done

    def _merge_rows(self, pieces: list[bytes], width: int, out: np.ndarray, done: list[np.ndarray]) -> None:
        padded = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = np.where(np.arange(width) < sizes[:, None], self.of_byte[padded], PAD)
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(ids):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(ids), np.int64)
            best = ranks[np.arange(len(ids)), at] if ranks.shape[1] else np.full(len(ids), NO_RANK)
            for i in np.flatnonzero(best == NO_RANK):
                done[out[i]] = ids[i, : sizes[i]].copy()
            live = best < NO_RANK
            ids, ranks, out, sizes, at, best = ids[live], ranks[live], out[live], sizes[live] - 1, at[live], best[live]
            if not len(ids):
                return
            row, columns = np.arange(len(ids)), ids.shape[1]
            ids[row, at] = best
            ids = ids[np.arange(columns) != at[:, None] + 1].reshape(len(ids), columns - 1)
            ranks = ranks[np.arange(columns - 1) != at[:, None]].reshape(len(ids), columns - 2)
            for side in (at - 1, at):  # the pairs that the new token belongs to
                there = np.flatnonzero((side >= 0) & (side < columns - 2))
                ranks[there, side[there]] = self.pair_ranks(ids[there, side[there]], ids[there, side[there] + 1])

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, by a heap of pairs over a linked list."""
        n, rank_of = len(piece), self.ranks.get
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))  # by start of a part; 0 once merged away
        token = lambda start, end: rank_of(piece[start:end])
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := token(i, i + 2)) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = ends[i]
            if not middle or middle >= n or ends[middle] != end:
                continue
            ends[i], ends[middle] = end, 0
            if end < n:
                before[end] = i
                if (rank := token(i, ends[end])) is not None:
                    heapq.heappush(heap, (rank, i, ends[end]))
            if i and (rank := token(before[i], end)) is not None:
                heapq.heappush(heap, (rank, before[i], end))
        found, i = [], 0
        while i < n:
            found.append(token(i, ends[i]))
            i = ends[i]
        return np.array(found, np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(2)
def encoder(rank_file: bytes) -> BytePairEncoder:
    """The encoder of a rank file's content, built once in each worker."""
    return BytePairEncoder({base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines()) if a})


def token_digests(text: Column, rank_file: bytes) -> Column:
    """Encode and decode each text; struct of the token count and the SHA-256 of ids and decoded bytes.

    Ids count as little-endian unsigned 32-bit integers.  A null text is an empty one.
    """

    def start():
        bpe = encoder(rank_file)

        def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
            found = bpe.encode([p.encode("utf-8") for p in pieces])
            return np.concatenate(found), np.fromiter(map(len, found), np.int64, len(found))

        cache = PieceCache(encode)

        def digests(ids: np.ndarray) -> tuple:
            return len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()

        return lambda texts: [digests(ids) for ids in cache([PIECES.findall(t or "") for t in texts])]

    return per_run(text, RESULT, start)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document under the 50k byte vocabulary."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        rank_file = f.read()
    documents = read_table(spark, tables_dir, "documents")
    return documents.select("doc_id", token_digests(F.col("text"), rank_file).alias("t")).select("doc_id", "t.*")
