"""Quality filter whose cutoffs keep false rejections below a stated risk.

Every text gets a few signals of poor quality.  The labelled good texts of each class
of text length are halved.  On one half the strictest cutoffs are picked that together
reject few of them.  On the other half the signals are added one by one, and each joint
verdict must be proven: the exact binomial probability of so few rejections, if the true
rate were the tolerated one, must stay below the error level divided by the number of
classes.  The first verdict without proof ends the row, so all that is chosen holds together.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from triplewise.llm.text import BLANKS, per_text, word_runs
from triplewise.session import kept_table, read_table, scratch_path

SYMBOLS = b"#*$%&|<>"
#: Shares between 0 and 1, higher for worse texts.
SIGNALS = ("symbol_share", "capital_share", "dup_line_share", "repeat_share", "bare_word_share", "long_word_share")
#: Texts are judged against others of their length in words.
LENGTH_CLASSES = (0, 200, 800)
#: Cutoffs that may be chosen, strictest first.
CUTOFFS = (0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6)

RESULT = StructType()
for _name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"):
    RESULT = RESULT.add(_name, LongType())
for _name in SIGNALS:
    RESULT = RESULT.add(_name, DoubleType())


def words_in_repeats(numbers: np.ndarray) -> int:
    """How many words, given as a number for each distinct one, lie in three-word windows found twice or more."""
    n = len(numbers)
    if n < 4:
        return 0
    pairs = np.unique(numbers[:-1] * n + numbers[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * n + numbers[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[k : n - 2 + k] |= again
    return int(covered.sum())


def measure(value: bytes | None) -> tuple:
    """Counts and signals of one text; words are parted by ASCII white space.  A null text has no words.

    Of a long text only its distinct words and one number for each word are held.
    """
    text = value or b""
    joined = text.translate(None, b" \t\n\v\f\r")
    symbols = len(joined) - len(joined.translate(None, SYMBOLS))
    if not joined:
        return (0, 0, 0, 0, 0, *[0.0] * len(SIGNALS))
    chars = len(joined) if joined.isascii() else len(joined.decode("utf-8", "replace"))
    capitals = len(joined) - len(joined.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    lines = [line for line in text.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    n = bare = long_words = 0
    first_place: dict[bytes, int] = {}
    numbers = []
    for words in word_runs(text, table=BLANKS):
        numbers.append(np.fromiter(map(first_place.setdefault, words, range(n, n + len(words))), np.int64, len(words)))
        n += len(words)
        bare += sum(not w.strip(SYMBOLS + b"-=_~^/\\.,") for w in words)
        long_words += sum(len(w) > 60 for w in words)
    repeats = words_in_repeats(np.concatenate(numbers))
    return (n, chars, symbols, dup_lines, repeats, min(1.0, symbols / n), capitals / len(joined),
            dup_lines / len(lines), repeats / n, bare / n, long_words / n)


def signals(text: Column) -> Column:
    """Struct of the counts and signals of a text."""
    return per_text(text.cast("binary"), RESULT, lambda: measure)


def length_class(n_words: Column) -> Column:
    return sum((F.when(n_words >= least, 1).otherwise(0) for least in LENGTH_CLASSES[1:]), F.lit(0))


def chance_of_at_most(k: int, n: int, rate: float) -> float:
    """Exact binomial probability of at most ``k`` events in ``n`` trials."""
    log_choose = lambda i: math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
    return min(1.0, math.fsum(math.exp(log_choose(i) + i * math.log(rate) + (n - i) * math.log1p(-rate)) for i in range(k + 1)))


def choose_cutoffs(measured: DataFrame, labels: DataFrame, tolerated: float = 0.01, error: float = 0.05) -> dict[tuple[int, str], float]:
    """Cutoffs for each length class and signal that together reject less than ``tolerated`` of the class's good texts.

    ``measured`` has ``doc_id``, ``n_words`` and the signals; ``labels`` has ``doc_id`` and ``quality``,
    1 for good texts.  A signal has no cutoff where the labelled texts prove none.
    """
    good = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    # How many of the cutoffs reject the text.
    steps = [sum((F.when(F.col(s) > c, 1).otherwise(0) for c in CUTOFFS), F.lit(0)).alias(s) for s in SIGNALS]
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half")
    judged = measured.where("doc_id is not null").select("doc_id", half, length_class(F.col("n_words")).alias("length"), *steps).join(good, "doc_id")
    counts = judged.groupBy("length", "half", *SIGNALS).count().collect()
    chosen: dict[tuple[int, str], float] = {}
    for length in {r.length for r in counts}:
        picking, proving = ([r for r in counts if (r.length, r.half) == (length, h)] for h in (0, 1))
        rejected = lambda rows, picked: sum(r["count"] for r in rows if any(r[s] > k for s, k in picked.items()))
        size = lambda rows: sum(r["count"] for r in rows)
        picked: dict[str, int] = {}
        for signal in SIGNALS:
            for step in range(len(CUTOFFS)):
                if rejected(picking, {**picked, signal: step}) <= tolerated / 2 * size(picking):
                    picked[signal] = step
                    break
        proven: dict[str, int] = {}
        for signal in sorted(picked, key=lambda s: rejected(picking, {s: picked[s]})):
            proven[signal] = picked[signal]
            n, k = size(proving), rejected(proving, proven)
            if k > tolerated * n or chance_of_at_most(k, n, tolerated) > error / len(LENGTH_CLASSES):
                break
            chosen[length, signal] = CUTOFFS[picked[signal]]
    return chosen


def verdict(measured: Column, cutoffs: dict[tuple[int, str], float]) -> Column:
    """Whether a text passes, from its struct of signals: none is beyond its cutoff."""
    beyond = [(length_class(measured["n_words"]) == k) & (measured[s] > c) for (k, s), c in sorted(cutoffs.items())]
    return ~reduce(or_, beyond, F.lit(False))


def too_poor(measured: Column) -> Column:
    """Texts of under 50 words, or with more than half of their words in repeated three-word windows."""
    return (measured["n_words"] < 50) | (100 * measured["n_repeat_words"] > 50 * measured["n_words"])


def judge(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the struct ``measured``, ``base_failed`` and ``kept`` for every row; the texts are read once."""
    rows = kept_table(documents.select("doc_id", signals(F.col("text")).alias("measured")), scratch_path(spark, "quality"))
    cutoffs = choose_cutoffs(rows.select("doc_id", "measured.*"), labels)
    return rows.withColumn("base_failed", too_poor(F.col("measured"))).withColumn("kept", ~F.col("base_failed") & verdict(F.col("measured"), cutoffs))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = judge(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", *(f"measured.{c}" for c in RESULT.names[:5]), "base_failed", "kept", *(f"measured.{c}" for c in SIGNALS))


def keep_good(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents, all columns, that pass the filter.  Null and empty texts are too short and go.

    The texts are read twice, for the cutoffs and for the verdict, which costs less than moving them.
    """
    measured = documents.select("doc_id", signals(F.col("text")).alias("m")).select("doc_id", "m.*")
    cutoffs = choose_cutoffs(measured, read_table(spark, tables_dir, "labels"))
    found = signals(F.col("text"))
    return documents.where(~too_poor(found) & verdict(found, cutoffs))
