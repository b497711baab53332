"""The best documents for each query, by an index that is built once and searched in parts.

Every task turns its documents into small indexes of their own.  A term's postings are cut
into blocks, each with the highest frequency and the shortest document in it, which bound
what any document of the block can score.  A query reads its terms from the most to the
least telling.  Once the terms left could not lift a new document among the best, they only
add to documents found already, and blocks whose bound rejects all of these are not decoded.
The best of all parts are then ranked together.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplewise.llm.text import word_runs
from triplewise.session import kept_table, read_table, scratch_path

#: Postings in a block, and documents and words in one part of the index at most (a longer document is alone).
BLOCK = 128
MOST_DOCUMENTS, MOST_WORDS = 1 << 16, 1 << 22
#: Queries are sent to the index in runs of about so many distinct terms.
MOST_TERMS = 200_000

#: One row per part and term; the row without a term has the part's documents and their sizes in words.
INDEX = ("part long, term binary, n long, last binary, most binary, least binary, documents binary, times binary, "
         "ids array<long>, sizes array<long>")
_TYPES = pa.schema([("part", pa.int64()), ("term", pa.binary()), ("n", pa.int64()),
                    *((c, pa.binary()) for c in ("last", "most", "least", "documents", "times")),
                    ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))])


def _cells(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """``values`` cut at ``bounds`` into cells of bytes."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


class PartBuilder:
    """Collects the words of some documents and gives them as rows of the index."""

    def __init__(self, most_documents: int):
        self.most_documents = most_documents
        self.codes: dict[bytes, int] = defaultdict(count().__next__)
        self.ids: list[int | None] = []
        self.sizes: list[int] = []
        self.found: list[np.ndarray] = []
        self.words = 0

    def add(self, doc_id: int | None, text: bytes) -> None:
        size, at = 0, len(self.ids)
        for words in word_runs(text):
            codes = np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words))
            self.found.append(codes << 16 | at)
            size += len(words)
        if size:  # a document without terms is in no list and counts nowhere
            self.ids.append(doc_id)
            self.sizes.append(size)
            self.words += size

    def full(self) -> bool:
        return len(self.ids) == self.most_documents or self.words >= MOST_WORDS

    def rows(self, part: int) -> pa.Table:
        pairs, times = np.unique(np.concatenate(self.found), return_counts=True)
        codes, documents, sizes = pairs >> 16, (pairs & 0xFFFF).astype("<u2"), np.array(self.sizes, np.int64)
        starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
        ends = np.r_[starts[1:], len(codes)]
        blocks = np.flatnonzero((np.arange(len(codes)) - np.repeat(starts, ends - starts)) % BLOCK == 0)
        of_term = np.r_[np.searchsorted(blocks, starts), len(blocks)]
        last = documents[np.r_[blocks[1:], len(codes)] - 1]
        most = np.maximum.reduceat(times, blocks).astype("<u4")
        least = np.minimum.reduceat(sizes[documents], blocks).astype("<u4")
        times = times.astype("<u1" if times.max() < 256 else "<u4")
        bounds, n = np.r_[starts, len(codes)], len(starts)
        lists = pa.table([
            pa.array(np.full(n, part)), pa.array(list(self.codes), pa.binary()), pa.array(ends - starts), _cells(last, of_term),
            _cells(most, of_term), _cells(least, of_term), _cells(documents, bounds), _cells(times, bounds),
            pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.list_(pa.int64())),
        ], schema=_TYPES)
        head = {c: None for c in _TYPES.names} | {"part": part, "n": len(self.ids), "ids": self.ids, "sizes": self.sizes}
        return pa.concat_tables([lists, pa.Table.from_pylist([head], _TYPES)])


def build_index(documents: DataFrame, most_documents: int = MOST_DOCUMENTS) -> DataFrame:
    """Index of all texts of ``documents`` (``doc_id``, ``text``); a null text has no terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder, parts = PartBuilder(most_documents), count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                builder.add(doc_id.as_py(), text.as_py() or b"")
                if builder.full():
                    yield from builder.rows(next(parts)).to_batches(1 << 13)
                    builder = PartBuilder(most_documents)
        if builder.ids:
            yield from builder.rows(next(parts)).to_batches(1 << 13)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, INDEX)


class TermList:
    """A term's postings in one part; blocks are decoded when they are asked for."""

    def __init__(self, row: dict, weight: int, lengths: np.ndarray, length_of):
        self.weight, self.lengths = weight, lengths
        self.n = row["n"]
        self._documents = np.frombuffer(row["documents"], "<u2")
        self._times = np.frombuffer(row["times"], f"<u{len(row['times']) // self.n}")
        self.last = np.frombuffer(row["last"], "<u2")
        shortest = length_of(np.frombuffer(row["least"], "<u4").astype(np.int64))
        self.bounds = self._score(np.frombuffer(row["most"], "<u4").astype(np.int64), shortest)
        self.bound = int(self.bounds.max())

    def _score(self, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self.weight * (1_000_000_000 * times // (1000 * times + 8 * lengths))

    def decode(self, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of some blocks, or of all."""
        at = slice(None)
        if blocks is not None:
            at = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            at = at[at < self.n]
        documents = self._documents[at].astype(np.int64)
        return documents, self._score(self._times[at].astype(np.int64), self.lengths[documents])


def search_part(lists: list[TermList], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) of a part, all that may be among the ``k`` best; ties with the last are kept."""
    lists = sorted(lists, key=lambda t: t.bound, reverse=True)
    rest = np.r_[np.cumsum([t.bound for t in lists][::-1])[::-1], 0]
    scores, floor, essential = np.zeros(size, np.int64), 1, 0

    def kth(values: np.ndarray) -> int:
        return max(floor, int(np.partition(values, -k)[-k])) if len(values) >= k else floor

    while essential < len(lists) and rest[essential] >= floor:
        documents, gained = lists[essential].decode()
        scores[documents] += gained
        floor = kth(scores[documents])
        essential += 1
    found = np.flatnonzero(scores)
    for i in range(essential, len(lists)):
        postings = lists[i]
        block = np.searchsorted(postings.last, found)
        bounds = np.r_[postings.bounds, 0][block]
        keep = scores[found] + bounds + rest[i + 1] >= floor
        found, block = found[keep], block[keep]
        documents, gained = postings.decode(np.unique(block[block < len(postings.last)]))
        scores[documents] += gained
        floor = kth(scores[found])
    found = found[scores[found] >= floor]
    return found, scores[found]


def _part_search(queries: dict[int, Counter], weights: dict[bytes, int], n: int, words: int, k: int) -> Callable[[pa.Table], pa.Table]:
    """Function of the rows of one part that gives its ``k`` best documents for each query."""
    length_of = lambda sizes: 25 + 75 * sizes * n // words

    def best(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        head = next(r for r in rows if r["term"] is None)
        postings = {r["term"]: r for r in rows if r["term"] is not None}
        ids, lengths = pa.array(head["ids"], pa.int64()), length_of(np.array(head["sizes"], np.int64))
        order, found = ids.fill_null(-(1 << 63)).to_numpy(), []
        for query, counts in queries.items():
            own = [TermList(postings[t], times * weights[t], lengths, length_of) for t, times in counts.items() if t in postings]
            documents, scores = search_part(own, len(lengths), k)
            top = np.lexsort((order[documents], -scores))[:k]
            found.append(pa.table([pa.array(np.full(len(top), query)), ids.take(pa.array(documents[top])), pa.array(scores[top])],
                                  ["query", "doc_id", "score"]))
        return pa.concat_tables(found)

    return best


def _query_runs(queries: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """(number, text) of the queries, in runs of a bounded size."""
    size = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    runs = 1 + size // (6 * MOST_TERMS)
    for run in range(runs):
        yield [tuple(r) for r in queries.where(F.pmod(F.xxhash64("query"), F.lit(runs)) == run).select("query", "text").collect()]


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each row of ``queries`` (``query`` long, ``text`` binary): query, rank, doc_id, score.

    A term weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))``; in a document it counts more the more often it
    stands there and the shorter the document is.  Equal scores are ranked by ``doc_id``, null first.
    Only documents that score above 0 are given.
    """
    spark = index.sparkSession
    heads = index.where(F.col("term").isNull())
    n, words = heads.select(F.sum("n"), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    n, words = n or 0, words or 1
    results = []
    for run in _query_runs(queries):
        terms = {query: Counter(w for part in word_runs(text or b"") for w in part) for query, text in run}
        wanted = spark.createDataFrame([(bytearray(t),) for t in set().union(*terms.values())], "term binary")
        lists = index.where(F.col("term").isNotNull()).join(wanted, "term", "left_semi").select(*index.columns)
        held = {bytes(r.term): r.df for r in lists.groupBy("term").agg(F.sum("n").alias("df")).collect()}
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t, df in held.items()}

        results.append(lists.unionByName(heads).groupBy("part").applyInArrow(_part_search(terms, weights, n, words, k), "query long, doc_id long, score long"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best of all ``documents`` for each ``benchmark`` item.

    Benchmark rows alike in id and text are one item.  An item without terms, or null, finds nothing.
    """
    index = kept_table(build_index(read_table(spark, tables_dir, "documents")), scratch_path(spark, "search-index"))
    items = read_table(spark, tables_dir, "benchmark").select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    items = kept_table(items.withColumn("query", F.monotonically_increasing_id()), scratch_path(spark, "queries"))
    found = search(index, items, k).join(items.select("query", "item_id"), "query")
    return found.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
