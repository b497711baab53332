"""Order MinHash fingerprints, whose likeness follows edit distance.

Every k-mer of a text is numbered among its equals, and the numbered k-mers are hashed
and dealt into buckets.  Each bucket keeps its few smallest, puts them back into text
order and hashes that tuple.  Two texts agree in a bucket only if they share those
k-mers in the same order, so moved passages count against them, which a set of k-mers
would not notice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from triplewise.session import read_table

K, BUCKETS, TUPLE = 8, 64, 2
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _B
    x = (x ^ (x >> np.uint64(29))) * _A
    return x ^ (x >> np.uint64(32))


def fingerprint(text: bytes) -> np.ndarray:
    """One 16-bit value for each bucket, 0 where a short text leaves it empty."""
    marks = np.zeros(BUCKETS, np.uint16)
    if not text:
        return marks
    data = text.ljust(K, b"\0")
    n = len(data) - K + 1
    kmers = _mix(np.ndarray((n,), "<u8", data, 0, (1,)).astype(np.uint64))
    # A stable sort leaves equal k-mers in text order.
    places = np.argsort(kmers, kind="stable")
    groups = kmers[places]
    index = np.arange(n)
    first = np.r_[True, groups[1:] != groups[:-1]]
    number = index - np.maximum.accumulate(np.where(first, index, 0))
    hashes = _mix(groups + number.astype(np.uint64) * _A)
    order = np.argsort(hashes)
    ranked = hashes[order]
    starts = np.searchsorted(ranked, np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - BUCKETS.bit_length() + 1))
    ends = np.r_[starts[1:], n]
    chosen = starts[:, None] + np.arange(TUPLE)
    there = chosen < ends[:, None]
    at = order[np.minimum(chosen, n - 1)]
    in_text = np.argsort(np.where(there, places[at], n + np.arange(TUPLE)), axis=1)
    values = np.take_along_axis(np.where(there, hashes[at], 0), in_text, axis=1).astype(np.uint64)
    total = np.zeros(BUCKETS, np.uint64)
    for k in range(TUPLE):
        total = _mix(total + values[:, k] + np.uint64(k + 1))
    return np.where(there[:, 0], total % np.uint64(65535) + np.uint64(1), 0).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal values among the buckets that either text fills; two empty texts are alike."""
    filled = (a != 0) | (b != 0)
    return float((a == b)[filled].mean()) if filled.any() else 1.0


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the first as many characters of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def with_next(documents: DataFrame, least_rows: int = 200) -> tuple[DataFrame, DataFrame]:
    """Rows dealt into ranges of ``doc_id``, four for each shuffle partition, and the row that follows each range in descending order.

    The ranges end at ids of the table, so the first row of a range is known and is sent to the
    range above it as well; the first row of all follows the last.  Rows without id come after all others.
    """
    size = documents.agg(F.count("*").alias("n"), F.max("doc_id").alias("last")).first()
    parts = max(1, min(4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), size.n // least_rows))
    shares = [k / parts for k in range(1, parts)]
    cuts = documents.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, shares)), 10 * parts + 1000)).first()[0] if shares else []
    ends = np.array(sorted({c for c in [*(cuts or []), size.last] if c is not None}), np.int64)

    @F.arrow_udf(IntegerType())
    def range_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(ends, ids.fill_null(ends[0] if len(ends) else 0).to_numpy(zero_copy_only=False)), pa.int32())

    dealt = documents.withColumn("part", range_of("doc_id"))
    heads = dealt.where(F.col("doc_id").isin(ends.tolist())).withColumn("part", F.pmod(F.col("part") + 1, F.lit(max(1, len(ends)))))
    return dealt, heads


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited copy that ends in a part of the next document, and compare.

    The next document is that of the next lower ``doc_id``; after the last comes the first.  The
    texts are shuffled once, by ranges of ids, and then streamed in order.  Rows that share an id, or
    have none, follow in the order of their texts.  A null text is an empty one.
    """
    dealt, heads = with_next(documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")))
    rows = dealt.withColumn("tail", F.lit(0)).union(heads.withColumn("tail", F.lit(1)))
    return (
        rows.repartition("part").sortWithinPartitions("part", "tail", F.desc_nulls_last("doc_id"), "text")
        .select("part", "tail", "doc_id", "text").mapInArrow(_compare_in_order, _SCHEMA)
    )


_SCHEMA = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row is finished when the next one of its range is seen; a range ends with its following document."""
    before = None
    names = [f.split()[0] for f in _SCHEMA.split(", ")]
    hexed = lambda marks: marks.astype(">u2").tobytes().hex()
    for batch in batches:
        found: list[tuple] = []
        for part, tail, doc_id, text in zip(*batch.columns):
            text = text.as_py()
            row = (part.as_py(), tail.as_py(), doc_id.as_py(), text, fingerprint(text.encode("utf-8")))
            if before and not before[1]:
                _, _, earlier, old, marks = before
                new = edited(old, text).encode("utf-8")
                new_marks = fingerprint(new)
                found.append((earlier, len(old), hashlib.sha256(new).hexdigest(), hexed(marks), hexed(new_marks),
                              likeness(marks, new_marks), likeness(marks, row[4])))
            before = row
        columns = list(zip(*found)) or [()] * len(names)
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited text, with their likeness."""
    return compare_with_edits(read_table(spark, tables_dir, "documents"))
