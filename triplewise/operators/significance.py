"""How unlikely a common count is by chance, and the correction for testing many of them."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from triplewise.session import kept_table, scratch_path

_SMALL = 16
#: What Stirling's formula lacks of ln n!, for n below 16.
_LACK = np.array([0.0] + [math.lgamma(n + 1) - (n + 0.5) * math.log(n) + n - 0.5 * math.log(2 * math.pi) for n in range(1, _SMALL)])


def _lack(n: np.ndarray) -> np.ndarray:
    m = np.maximum(n, _SMALL)
    series = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / m**2) / m**2) / m**2) / m
    return np.where(n < _SMALL, _LACK[np.minimum(n, _SMALL - 1).astype(np.int64)], series)


def _deviance(x: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """x ln(x / mean) + mean - x, exact also where both are large and close."""
    off = (mean - x) / x
    return x * (off - np.log1p(off))


def _log_binomial(x: np.ndarray, n: np.ndarray, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """ln of the chance of x hits among n at rate p = 1 - q, by saddle-point expansion."""
    inner = (x > 0) & (x < n)
    hit, miss = np.where(inner, x, 1), np.where(inner, n - x, 1)
    every = hit + miss
    middle = (_lack(every) - _lack(hit) - _lack(miss) - _deviance(hit, every * p) - _deviance(miss, every * q)
              + 0.5 * np.log(every / (2 * math.pi * hit * miss)))
    none = n * np.where(p < 0.5, np.log1p(-np.minimum(p, 0.5)), np.log(q))
    full = n * np.where(q < 0.5, np.log1p(-np.minimum(q, 0.5)), np.log(p))
    return np.where(inner, middle, np.where(x == 0, none, full))


def chance_of_overlap(common: np.ndarray, marked: np.ndarray, drawn: np.ndarray, total: int) -> np.ndarray:
    """Chance that ``drawn`` of ``total`` things, taken without replacement, hold at least ``common`` of the ``marked`` ones.

    The terms of the shorter tail are added from the given count outwards, so small chances keep their digits.
    """
    k, m, d = (np.asarray(a, np.float64) for a in (common, marked, drawn))
    result = np.ones(len(k))
    open_ = np.flatnonzero(k > np.maximum(0, m + d - total))  # fewer are impossible, so the chance is 1
    k, m, d = k[open_], m[open_], d[open_]
    upper = k > m * d / total
    at = np.where(upper, k, k - 1)
    p, q = d / total, (total - d) / total
    first = np.exp(_log_binomial(at, m, p, q) + _log_binomial(d - at, total - m, p, q) - _log_binomial(d, np.full(len(d), float(total)), p, q))
    sums, term, left = np.ones(len(k)), np.ones(len(k)), np.arange(len(k))
    while len(left):
        a, b, c, up = at[left], m[left], d[left], upper[left]
        rest = total - b - c
        more = (b - a) * (c - a) / ((a + 1) * (rest + a + 1))
        less = a * (rest + a) / ((b - a + 1) * (c - a + 1))
        term[left] *= np.where(up, more, less)
        sums[left] += term[left]
        at[left] += np.where(up, 1, -1)
        left = left[term[left] > 1e-17 * sums[left]]
    tail = np.minimum(first * sums, 1)
    result[open_] = np.where(upper, tail, 1 - tail)
    return result


def with_false_discovery_rate(tests: DataFrame, p_value: str = "p_value", times: str = "times") -> DataFrame:
    """Add ``q_value``, the Benjamini-Hochberg adjustment, to tests that each stand for ``times`` equal ones.

    The tests are dealt into ranges of their chances, so that ranks and minima are taken
    within each range and completed by one row for each range.
    """
    spark = tests.sparkSession
    dealt = tests.repartitionByRange(p_value).withColumn("range", F.spark_partition_id())
    dealt = kept_table(dealt, scratch_path(spark, "tests"))
    every, earlier = Window.partitionBy(F.lit(0)), Window.partitionBy(F.lit(0)).orderBy("range")
    sizes = dealt.groupBy("range").agg(F.sum(times).alias("size")).select(
        "range", F.sum("size").over(every).alias("all"), (F.sum("size").over(earlier) - F.col("size")).alias("before"))
    rank = F.col("before") + F.sum(times).over(Window.partitionBy("range").orderBy(p_value))
    scaled = dealt.join(F.broadcast(sizes), "range").withColumn("scaled", F.col(p_value) * F.col("all") / rank)
    later = Window.partitionBy(F.lit(0)).orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    lowest = scaled.groupBy("range").agg(F.min("scaled").alias("lowest")).select("range", F.min("lowest").over(later).alias("beyond"))
    within = F.min("scaled").over(Window.partitionBy("range").orderBy(F.desc(p_value)))
    return scaled.join(F.broadcast(lowest), "range").select(
        *tests.columns, F.least(within, "beyond", F.lit(1.0)).alias("q_value"))


def overlap_significance(pairs: DataFrame, total: int, common: str, marked: str, drawn: str) -> DataFrame:
    """Add ``p_value`` and ``q_value`` to pairs of sets, given the sizes of both and of what they share among ``total``.

    Pairs with equal sizes have equal chances, which are computed once.
    """

    @F.arrow_udf(DoubleType())
    def chance(k: pa.Array, m: pa.Array, d: pa.Array) -> pa.Array:
        return pa.array(chance_of_overlap(k.to_numpy(), m.to_numpy(), d.to_numpy(), total))

    sizes = [common, marked, drawn]
    tests = pairs.groupBy(*sizes).agg(F.count(F.lit(1)).alias("times")).withColumn("p_value", chance(*sizes))
    return pairs.join(with_false_discovery_rate(tests).drop("times"), sizes)
