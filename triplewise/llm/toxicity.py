"""Toxicity scores by a factorization machine over hashed terms.

Beside a weight for each term, every term has a short vector; the product of two
terms' vectors says how much the pair adds.  So a mild word beside the mention of a
group can score high although neither does alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from triplewise.llm.text import per_text, plain_words
from triplewise.session import kept_table, read_table, scratch_path

TERM_BITS = 22
STEM_BYTES = (4, 5, 6, 7)


@dataclass(frozen=True)
class FactorizationMachine:
    """``terms`` are the sorted hashes of the terms in use; ``weights`` and ``vectors`` belong to them."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, hashes: np.ndarray) -> float:
        """Probability for a text with these distinct term hashes."""
        at = np.searchsorted(self.terms, hashes)
        at = at[at < len(self.terms)] if len(self.terms) else at[:0]
        at = np.unique(at[np.isin(self.terms[at], hashes)])
        v = self.vectors[at]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum() + pairs, -30, 30))))


def term_hashes(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of the text's words, which are even, and of their beginnings, which are odd.

    Inflected and compound forms share their beginnings.
    """
    words = set(plain_words(text or b""))
    stems = {w[:k] for k in STEM_BYTES for w in words if len(w) > k}
    hashes = np.fromiter(map(zlib.crc32, chain(words, stems)), np.int64, len(words) + len(stems))
    hashes = hashes << 1 & (1 << TERM_BITS) - 1
    hashes[len(words) :] |= 1
    return np.unique(hashes)


def informative_terms(n: np.ndarray, k: np.ndarray, total: int, toxic: int, evidence: float) -> np.ndarray:
    """Which terms, held by ``n`` texts of which ``k`` are toxic, have another share of toxic texts than the rest (likelihood ratio)."""

    def likelihood(k, n):
        p = np.clip(k / np.maximum(n, 1), 1e-12, 1 - 1e-12)
        return k * np.log(p) + (n - k) * np.log(1 - p)

    return 2 * (likelihood(k, n) + likelihood(toxic - k, total - n) - likelihood(toxic, total)) >= evidence


@dataclass(frozen=True)
class Columns:
    """Which of some texts hold which words, by word: those of word i are ``texts[starts[i] : starts[i + 1]]``."""

    texts: np.ndarray
    starts: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, rows: list[np.ndarray], words: np.ndarray) -> Columns:
        word = np.searchsorted(words, np.concatenate([np.zeros(0, np.int32), *rows]))
        text = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r) for r in rows])
        return cls(text[np.argsort(word, kind="stable")], np.searchsorted(np.sort(word), np.arange(len(words) + 1)), len(rows))

    def table(self, first: int, last: int) -> np.ndarray:
        """1 where a text (row) holds a word from ``first`` to before ``last`` (column)."""
        held = np.zeros((self.n_texts, last - first), np.float32)
        sizes = np.diff(self.starts[first : last + 1])
        held[self.texts[self.starts[first] : self.starts[last]], np.repeat(np.arange(last - first), sizes)] = 1
        return held


def telling_pairs(toxic: Columns, other: Columns, first: int, last: int, least: int, evidence: float, width: int = 2048) -> np.ndarray:
    """Words of pairs that tell toxic texts together, beyond what either word tells (likelihood ratio).

    One word of a pair is from ``first`` to before ``last``, the other is any from ``first`` on.
    """
    share, size = toxic.n_texts / other.n_texts, len(toxic.starts) - 1
    single = [np.diff(c.starts).astype(float) for c in (toxic, other)]
    part = lambda k, n: k * np.log(np.maximum(k, 1e-9) / np.maximum(n, 1e-9))
    spread = lambda k, m: part(k, k + m) + part(m, k + m)
    own, found = [c.table(first, last).T for c in (toxic, other)], []
    for at in range(first, size, width):
        k, m = (held @ c.table(at, min(at + width, size)) for held, c in zip(own, (toxic, other)))
        # A quick test leaves few pairs for the exact one.
        i, j = np.nonzero((k >= least) & (k > share * m) & ((k - share * m) ** 2 >= evidence / 4 * (k + share * m)))
        k, m = k[i, j].astype(float), m[i, j].astype(float)
        i, j = i + first, j + at
        ratio = [2 * (spread(k, m) + spread(single[0][t] - k, single[1][t] - m) - spread(single[0][t], single[1][t])) for t in (i, j)]
        more = [k * (single[1][t] - m) > m * (single[0][t] - k) for t in (i, j)]
        passed = (np.minimum(*ratio) >= evidence) & more[0] & more[1]
        found += [i[passed], j[passed]]
    return np.unique(np.concatenate(found))


def words_of_telling_pairs(marked: DataFrame, words: np.ndarray, least: int, evidence: float = 45.0, most_rows: int = 2500,
                           width: int = 256) -> np.ndarray:
    """Those of ``words`` that form telling pairs; each task compares ``width`` words with all others.

    Up to ``most_rows`` toxic and as many other texts are compared.  With so many pairs the ratio must be
    higher than for single terms; a pair in fewer than ``least`` toxic texts cannot reach it.
    """
    spark = marked.sparkSession
    drawn = []
    for kind in (1, 0):
        some = marked.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
        drawn.append(with_terms_of(some, words).select("terms").toArrow()["terms"])
    if not len(words) or min(map(len, drawn)) == 0:
        return words[:0]
    toxic, other = (Columns.of([t.values.to_numpy() for t in d], words) for d in drawn)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in batch.column(0).to_pylist():
                found = telling_pairs(toxic, other, first, min(first + width, len(words)), least, evidence)
                yield pa.RecordBatch.from_pydict({"at": found.astype(np.int64)})

    tasks = -(-len(words) // width)
    found = spark.range(0, len(words), width, tasks).mapInArrow(search, "at long").distinct().toArrow()["at"].to_numpy()
    return words[np.sort(found)]


def fit(rows: list[np.ndarray], toxic: np.ndarray, terms: np.ndarray, factors: int = 8, rounds: int = 300, rate: float = 0.05,
        decay: float = 1e-3) -> FactorizationMachine:
    """Fit by full-batch Adam on the logistic loss, with weight decay; ``rows`` hold only ``terms``, which are sorted."""
    prior = (toxic.sum() + 0.5) / (len(toxic) + 1)
    rng = np.random.default_rng(0)
    theta = [np.array([np.log(prior / (1 - prior))]), np.zeros(len(terms)), rng.normal(0, 0.05, (len(terms), factors))]
    at = np.searchsorted(terms, np.concatenate([np.zeros(0, np.int64), *rows]))
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    sums = lambda values, where, size: np.stack([np.bincount(where, weights=c, minlength=size) for c in values.T], axis=1)
    first, second = [np.zeros_like(t) for t in theta], [np.zeros_like(t) for t in theta]
    for step in range(1, rounds + 1 if len(terms) else 0):
        bias, w, v = theta
        own = v[at]
        total = sums(own, row, len(rows))
        pairs = 0.5 * ((total**2).sum(axis=1) - np.bincount(row, weights=(own**2).sum(axis=1), minlength=len(rows)))
        z = bias[0] + np.bincount(row, weights=w[at], minlength=len(rows)) + pairs
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic) / len(rows)
        slopes = [
            np.array([error.sum()]),
            np.bincount(at, weights=error[row], minlength=len(terms)) + decay * w / len(terms),
            sums(error[row, None] * (total[row] - own), at, len(terms)) + decay * v / len(terms),
        ]
        for t, slope, m, s in zip(theta, slopes, first, second):
            m += 0.1 * (slope - m)
            s += 0.001 * (slope**2 - s)
            t -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(float(theta[0][0]), terms, theta[1], theta[2])


def with_terms_of(marked: DataFrame, terms: np.ndarray) -> DataFrame:
    """``marked`` with only those of each row's terms that are among the sorted ``terms``."""

    def keep() -> Callable[[list | None], np.ndarray]:
        return lambda row: np.intersect1d(np.array(row, np.int32), terms, assume_unique=True)

    return marked.withColumn("terms", per_text(F.col("terms"), ArrayType(IntegerType()), keep))


def train(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000, least_rows: int = 5, evidence: float = 20.0,
          least_pairs: int = 10) -> FactorizationMachine:
    """Fit on labelled documents, at most about ``most_rows``, chosen by a hash of ``doc_id``.

    Rows of ``labels`` without id or label are left out; of repeated labels the higher one counts.  Terms are
    counted where the rows are; only those that tell toxic texts, alone or in pairs, are fitted.
    """
    spark = documents.sparkSession
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, most_rows / max(1, known.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000
    hashes = per_text(F.col("text").cast("binary"), ArrayType(IntegerType()), lambda: term_hashes)
    marked = documents.select("doc_id", "text").where(chosen).select("doc_id", hashes.alias("terms")).join(known.where(chosen), "doc_id")
    marked = kept_table(marked, scratch_path(spark, "labelled-terms"))
    total, toxic = marked.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counts = marked.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("k"))
    counts = counts.where(F.col("n") >= least_rows).toArrow().sort_by("term")
    term, n, k = (counts[c].to_numpy() for c in ("term", "n", "k"))
    alone = term[informative_terms(n.astype(float), k.astype(float), total, toxic, evidence)]
    terms = np.union1d(alone, words_of_telling_pairs(marked, term[(k >= least_pairs) & (term % 2 == 0)], least_pairs))
    rows = with_terms_of(marked, terms).toArrow().sort_by("doc_id")
    return fit([r.values.to_numpy() for r in rows["terms"]], rows["toxic"].to_numpy().astype(float), terms)


def toxicity(text: Column, model: FactorizationMachine) -> Column:
    """Probability that a text is toxic; a null or empty text gets the score of one without known terms."""
    return per_text(text.cast("binary"), DoubleType(), lambda: lambda value: model.score(term_hashes(value)))


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(documents.where(~held_out), read_table(spark, tables_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= threshold, 1).otherwise(0))
