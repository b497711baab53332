"""A Bloom filter of string keys: built by Spark, asked by Python code inside tasks.

It never misses a key that it was built from, and lets few others pass, so it can drop most
unwanted rows long before an exact join.  Its size is bounded whatever the number of keys;
beyond about 16 million keys it lets more and more others pass, which costs time only.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most 64-bit words of a filter: 32 MB.
MOST_WORDS = 1 << 22
#: A key sets one bit of its word for each of these places of its hash.
_SHIFTS = (40, 46, 52, 58)


def build_key_filter(keys: DataFrame) -> Broadcast[np.ndarray]:
    """The filter of all values of the only column of ``keys``, sent once to each executor."""
    spark = keys.sparkSession
    size = min(MOST_WORDS, 1 << max(4, (keys.count() // 4).bit_length()))
    hashed = keys.select(F.xxhash64(keys.columns[0]).alias("h"))
    bits = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned(h, {s}) & 63L as int))" for s in _SHIFTS)
    found = hashed.groupBy(F.expr(f"h & {size - 1}L").alias("word")).agg(F.bit_or(F.expr(bits)).alias("bits")).toArrow()
    words = np.zeros(size, np.uint64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return spark.sparkContext.broadcast(words)


def may_hold(words: np.ndarray, keys: Sequence[str]) -> np.ndarray:
    """For each key, False if the filter was surely not built from it."""
    hashes = np.fromiter((xxhash.xxh64_intdigest(k, 42) for k in keys), np.uint64, len(keys))
    bits = np.zeros(len(keys), np.uint64)
    for shift in _SHIFTS:
        bits |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return words[hashes & np.uint64(len(words) - 1)] & bits == bits
