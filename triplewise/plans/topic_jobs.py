"""What the literature says about the chemical classes it discusses."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from triplewise.operators.significance import overlap_significance
from triplewise.plans import pipeline as P
from triplewise.plans.jobs import article_classes
from triplewise.session import kept_table, scratch_path

TITLE = "http://purl.org/dc/terms/title"


@F.arrow_udf(StringType())
def _composed(words: pa.Array) -> pa.Array:
    return pa.array([unicodedata.normalize("NFC", w) for w in words.to_pylist()], pa.string())


def title_words(title: Column) -> Column:
    """The runs of letters, marks and numbers of any script, in lower case."""
    return F.transform(F.regexp_extract_all(title, F.lit(r"([\p{L}\p{M}\p{N}]+)")), F.lower)


def topics(memberships: DataFrame, titles: DataFrame) -> DataFrame:
    """Words over-represented in the titles of each class, from (article, class_iri) and (article, title).

    Only articles with both a class and a title count.  Rare and insignificant pairs are rows too,
    so that the correction for many tests covers all that were made.
    """
    spark = memberships.sparkSession
    titles = kept_table(titles.join(memberships.select("article").distinct(), "article", "left_semi"), scratch_path(spark, "titles"))
    titled = memberships.select("article", "class_iri").distinct().join(titles.select("article").distinct(), "article", "left_semi")
    classes = kept_table(titled, scratch_path(spark, "titled"))
    words = titles.select("article", F.explode(title_words(F.col("title"))).alias("word")).distinct()
    words = kept_table(words.select("article", _composed("word").alias("word")).distinct(), scratch_path(spark, "words"))
    counted = F.count(F.lit(1))
    common = words.join(classes, "article").groupBy("class_iri", "word").agg(counted.alias("articles"))
    pairs = (
        common.join(classes.groupBy("class_iri").agg(counted.alias("class_articles")), "class_iri")
        .join(words.groupBy("word").agg(counted.alias("word_articles")), "word")
    )
    pairs = kept_table(pairs, scratch_path(spark, "topics"))
    total = classes.select("article").distinct().count()
    return overlap_significance(pairs, total, "articles", "class_articles", "word_articles").select(
        "class_iri", "word", "articles", "class_articles", "word_articles", "p_value", "q_value")


def class_topics(spark: SparkSession, tables_dir: str, release: str = "2025-05") -> DataFrame:
    """Title words that articles about each chemical class use more often than chance."""
    t = P.Tables(spark, tables_dir)
    triples = P.keep_links(t, release)
    titles = triples.where((F.col("p") == TITLE) & (F.col("o_kind") == "literal")).select(F.col("s").alias("article"), F.col("o").alias("title"))
    return topics(article_classes(spark, tables_dir, release, t), titles)
