"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Search follows the generalised pigeonhole principle.  The 64 bits are grouped into
parts, bits that tend to agree together in one part, and each part gets its own
threshold.  Two fingerprints within the allowed distance must agree up to the
threshold in at least one part, so only those are compared.  Dynamic programming
picks the thresholds with the fewest expected comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from triplewise.llm.components import connected_components
from triplewise.llm.text import per_text
from triplewise.session import kept_table, read_table, scratch_path

BITS = 64
SHINGLE_WORDS, MOST_BITS = 3, 3
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint as a signed 64-bit number; 0 for a text without words.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles, repeats included.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if len(words) >= shingle_words else iter([b" ".join(words)])
    ones, total = np.zeros(BITS, np.int64), 0
    while hashes := [xxhash.xxh64_intdigest(s, 42) for s in islice(shingles, 100_000)]:
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    return per_text(text.cast("binary"), LongType(), lambda: lambda value: simhash(value, shingle_words))


@dataclass(frozen=True)
class Part:
    """Bit positions compared together, and how many of them may differ; below 0 the part is not searched."""

    bits: tuple[int, ...]
    threshold: int

    def masks(self) -> list[int]:
        """The bits that must agree, one mask for each choice of bits that may differ."""
        if self.threshold < 0:
            return []
        whole = sum(1 << b for b in self.bits)
        return [whole - sum(1 << b for b in free) for free in combinations(self.bits, min(self.threshold, len(self.bits)))]


def bit_agreement(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how often each two bits are set together, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            for k in range(0, len(values), 65536):
                bits = np.unpackbits(values[k : k + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
                total += bits.T @ bits
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"i": i, "j": j, "n": total[i, j].astype(np.int64)})

    both = np.zeros((BITS, BITS))
    for i, j, n in fingerprints.select("fp").mapInArrow(count, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n")).collect():
        both[i, j] = n
    return fingerprints.count(), both


def group_bits(n: int, both: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Equal parts of bits, each grown from a free bit by the most correlated ones.

    Correlated bits say the same twice; kept in one part they do not weaken the others.
    """
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for k in range(parts):
        group = [free.pop(0)]
        while len(group) < BITS * (k + 1) // parts - BITS * k // parts:
            group.append(free.pop(int(np.argmax(related[np.ix_(group, free)].sum(axis=0)))))
        groups.append(tuple(sorted(group)))
    return groups


def plan_search(n: int, both: np.ndarray, most_bits: int, row_cost: float = 300.0) -> list[Part]:
    """Parts and thresholds with the least expected work for ``n`` fingerprints.

    Thresholds of m parts add up to ``most_bits - m + 1``; -1 leaves a part out.  A part's work is
    the rows it sends (``row_cost`` comparisons each) and the pairs expected to share a key, from
    how often each bit agrees.
    """
    share = np.diag(both) / max(n, 1)
    agree = share**2 + (1 - share) ** 2
    plans = []
    for parts in range(1, most_bits + 2):
        groups = group_bits(n, both, parts)

        def work(bits: tuple[int, ...], threshold: int) -> float:
            chance = 0.0 if threshold < 0 else sum(np.prod(agree[[b for b in bits if b not in free]]) for free in combinations(bits, threshold))
            rows = len(Part(bits, threshold).masks())
            return row_cost * n * rows + chance * n * n / 2

        best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for bits in groups:
            step: dict[int, tuple[float, list[int]]] = {}
            costs = {t: work(bits, t) for t in range(-1, min(3, most_bits + 1))}
            for used, (cost, chosen) in best.items():
                for t, extra in costs.items():
                    if used + t not in step or cost + extra < step[used + t][0]:
                        step[used + t] = (cost + extra, [*chosen, t])
            best = step
        if most_bits - parts + 1 in best:
            cost, chosen = best[most_bits - parts + 1]
            plans.append((cost, [Part(bits, t) for bits, t in zip(groups, chosen)]))
    return min(plans, key=lambda p: p[0])[1]


def local_roots(values: np.ndarray, most_bits: int, block: int = 1 << 20) -> np.ndarray:
    """For each of some distinct fingerprints, the index of one that stands for all it reaches among them."""
    root = np.arange(len(values))
    near = lambda a, b: np.bitwise_count(a[:, None] ^ b[None, :]) <= most_bits
    rows = max(1, block // len(values))
    others = np.concatenate([near(values[k : k + rows], values).sum(axis=1) for k in range(0, len(values), rows)])
    left = np.flatnonzero(others > 1)
    while len(left):
        seed, left = left[0], left[1:]
        reached = np.array([seed])
        while len(reached) and len(left):
            rows = max(1, block // len(left))
            hit = np.zeros(len(left), bool)
            for k in range(0, len(reached), rows):
                hit |= near(values[reached[k : k + rows]], values[left]).any(axis=0)
            reached, left = left[hit], left[~hit]
            root[reached] = seed
    return root


def near_links(fingerprints: DataFrame, most_bits: int = MOST_BITS, group_size: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints ``fp`` within ``most_bits`` of each other.

    Not every close pair is given, but enough links to connect each with all it can reach.
    Groups that share a key are compared as a whole; those over ``group_size`` are dealt into
    blocks, and each pair of blocks is compared by its own task.
    """
    parts = plan_search(*bit_agreement(fingerprints), most_bits)
    masks = [m for part in parts for m in part.masks()]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.explode(F.array(*(F.struct(F.lit(k).alias("probe"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for k, m in enumerate(signed))))
    probes = fingerprints.select("fp", keys.alias("k")).select("fp", "k.*")
    large = probes.groupBy("probe", "key").count().where(F.col("count") > group_size)
    blocks = F.coalesce(F.ceil(F.col("count") / (group_size // 2)), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    dealt = (
        probes.join(large, ["probe", "key"], "left").withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("probe", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fp")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            columns = [table.column(c).to_numpy() for c in range(5)]
            starts = np.flatnonzero(np.r_[len(table) > 0, np.any([c[1:] != c[:-1] for c in columns[:4]], axis=0)])
            if len(starts):  # the last group may go on in the next batch
                yield from linked(columns[4][: starts[-1]], starts[:-1])
                held = table.slice(starts[-1])
        if held is not None:
            yield from linked(held.column(4).to_numpy(), np.array([0]))

    def linked(values: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        values = values.view(np.uint64)
        sizes = np.diff(np.r_[starts, len(values)])
        a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        pairs = starts[sizes == 2]
        near = np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= most_bits
        a.append(values[pairs][near]), b.append(values[pairs + 1][near])
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            group = values[start : start + size]
            root = local_roots(group, most_bits)
            moved = root != np.arange(size)
            a.append(group[moved]), b.append(group[root[moved]])
        yield pa.RecordBatch.from_pydict({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})

    group = ["probe", "key", "i", "j"]
    return dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(link, "a long, b long")


def group_fingerprints(marked: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``fp`` and ``root`` for each distinct fingerprint that has another within reach and is not the root itself."""
    distinct = kept_table(marked.select("fp").distinct(), scratch_path(marked.sparkSession, "fingerprints"))
    found = connected_components(near_links(distinct, most_bits))
    return found.withColumnsRenamed({"node": "fp"})


def with_root(marked: DataFrame, groups: DataFrame) -> DataFrame:
    return marked.join(groups, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicates(spark: SparkSession, documents: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the smallest ``doc_id`` a document reaches over close fingerprints.

    A null text counts as one without words.  Null ids take part in linking but name no component
    unless they are alone; all rows are returned.
    """
    marked = kept_table(documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), scratch_path(spark, "simhash"))
    smallest = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    members = kept_table(with_root(smallest, group_fingerprints(marked, most_bits)), scratch_path(spark, "members"))
    named = members.groupBy("root").agg(F.min("first").alias("component_id"))
    of_fingerprint = members.select("fp", "root").join(named, "root").select("fp", "component_id")
    return marked.join(of_fingerprint, "fp").select("doc_id", "fp", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark, read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents, all columns, without near duplicates: of each group the row with the smallest ``doc_id`` stays.

    Rows without id stay only if their group has none with one; of rows alike in id, the one
    whose text has the smallest hash stays.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row")
    marked = documents.select(row, fingerprint(F.col("text")).alias("fp"), F.monotonically_increasing_id().alias("place"))
    marked = kept_table(marked, scratch_path(spark, "simhash"))
    rank = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("text"), "place")
    first = marked.groupBy("fp").agg(F.min(rank).alias("first"))
    kept = with_root(first, group_fingerprints(marked)).groupBy("root").agg(F.min("first").alias("first")).select("first.place")
    return marked.join(kept, "place", "left_semi").select("row.*")
