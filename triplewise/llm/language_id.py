"""Language identification by error-correcting output codes.

Each language has a codeword.  One binary classifier over byte n-grams predicts each
bit, and the language whose codeword costs the least, with each bit's loss weighted
by how reliable its classifier is, is chosen.  Texts whose two best languages are
too close are flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from triplewise.llm.text import per_text
from triplewise.session import read_table

GRAM_BITS = 15
LETTER = regex.compile(r"\p{L}")
#: Everything in ASCII that is no letter counts as one kind of gap.
LETTERS_ONLY = bytes(c if c >= 0x80 or chr(c).isalpha() else 32 for c in range(256))
UNDETERMINED = "und"
RESULT = StructType().add("language", StringType()).add("score", DoubleType()).add("ambiguous", BooleanType())


@dataclass(frozen=True)
class LanguageModel:
    """``codes``: +1 or -1 by language and bit; ``weights``: by n-gram and bit; ``trust``: by bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def codewords(languages: int, bits: int = 63) -> np.ndarray:
    """Every way to split the languages in two if that takes at most ``bits`` bits, else ``bits`` balanced random splits."""
    if languages <= 1:
        return np.ones((languages, 1))
    if 2 ** (languages - 1) - 1 <= bits:
        splits = np.arange(1, 2 ** (languages - 1))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    ranks = np.random.default_rng(0).random((languages, bits)).argsort(axis=0)
    return np.where(ranks < languages // 2, 1.0, -1.0)


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed byte bigram and trigram occurs in the lower-cased text."""
    data = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY).split()) + b" "
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    pairs = b[:-1] << 8 | b[1:]
    grams = np.concatenate([pairs, pairs[:-1] << 8 | b[2:] | 1 << 24])
    return np.bincount(grams * np.uint32(2654435761) >> np.uint32(32 - GRAM_BITS), minlength=1 << GRAM_BITS)


def train(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", most_rows: int = 20_000) -> LanguageModel:
    """Fit the bit classifiers on labelled rows.

    At most about ``most_rows`` rows are used, chosen by a hash of ``key``; rows
    without text or label are left out.  Each language counts alike, however many rows it has.
    """
    usable = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    share = min(1.0, most_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(*(c for c in batch.columns)):
                counts = gram_counts(value.as_py())
                found[name.as_py()] = found.get(name.as_py(), 0) + counts
        for name, counts in found.items():
            grams = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"language": pa.array([name] * len(grams), pa.string()), "gram": grams, "n": counts[grams]})

    summed = (
        chosen.select(F.col(language), F.col(text)).mapInArrow(count, "language string, gram long, n long")
        .groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    names = np.array(summed["language"].to_pylist(), object)
    languages = sorted(set(names))
    counts = np.zeros((len(languages), 1 << GRAM_BITS))
    counts[[languages.index(name) for name in names], summed["gram"].to_numpy()] = summed["n"].to_numpy()
    codes = codewords(len(languages))
    smoothed = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    side = lambda s: np.stack([smoothed[codes[:, b] == s].mean(axis=0) if (codes[:, b] == s).any() else np.full(1 << GRAM_BITS, 2.0**-GRAM_BITS) for b in range(codes.shape[1])], axis=1)
    weights = np.log(side(1.0) / side(-1.0)) if languages else np.zeros((1 << GRAM_BITS, 1))
    # A bit is trusted by the smallest margin with which it gets a language of the training rows right.
    trust = np.maximum((codes * (smoothed @ weights)).min(axis=0), 1e-3) if languages else np.ones(1)
    return LanguageModel(languages, codes, weights.astype(np.float32), trust / trust.sum())


def identify(text: Column, model: LanguageModel, ambiguity: float = 0.02) -> Column:
    """Struct of ``language``, ``score`` (probability of that language) and ``ambiguous``.

    The language is ``und`` with score 0 if the text is null or has no letter, or if no language was learned.
    ``ambiguous`` is true if the two best languages differ by less than ``ambiguity`` in probability.
    """

    def start():
        def one(value: str | None) -> tuple:
            if not value or not model.languages or not LETTER.search(value):
                return UNDETERMINED, 0.0, False
            counts = gram_counts(value)
            grams = np.flatnonzero(counts)
            seen = counts[grams]
            margins = seen @ model.weights[grams] / np.sqrt(seen.sum())
            loss = np.logaddexp(0, -model.codes * margins) @ model.trust * len(model.trust)
            chances = np.exp(loss.min() - loss)
            order = np.argsort(loss, kind="stable")
            chances /= chances.sum()
            second = chances[order[1]] if len(order) > 1 else 0.0
            return model.languages[order[0]], float(chances[order[0]]), bool(chances[order[0]] - second < ambiguity)

        return one

    return per_text(text, RESULT, start)


def held_out() -> Column:
    """A fifth of the documents, never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = train(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"), identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.ambiguous")


def keep_identified(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents, all columns, whose language could be told and is not ambiguous.

    Null texts and those without letters have no language, so they go.
    """
    model = train(documents.where(~held_out()))
    found = identify(F.col("text"), model)
    return documents.where((found["language"] != UNDETERMINED) & ~found["ambiguous"])
