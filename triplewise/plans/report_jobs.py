"""Reports on a release and on what the literature discusses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplewise import vocab
from triplewise.functions.json_fields import json_class_id
from triplewise.functions.terms import class_id_to_iri
from triplewise.operators import graph as G
from triplewise.operators import structures as S
from triplewise.operators.classify import key_classes
from triplewise.operators.lookup import lookup_entities
from triplewise.plans import pipeline as P
from triplewise.session import kept_table, scratch_path

PUBLICATION_YEAR = vocab.FABIO_NS + "hasPublicationYear"
#: A year of XSD 1.1, with its time zone if any.
_YEAR = r"\A(-?(?:[1-9][0-9]{3,}|0[0-9]{3}))(?:Z|[+-](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00))?\z"


def _discussed(triples: DataFrame) -> DataFrame:
    """Distinct (article, cid_iri) of the links."""
    return triples.where(F.col("p") == vocab.CITO_DISCUSSES).select(F.col("s").alias("article"), F.col("o").alias("cid_iri")).distinct()


def _keys_and_outcomes(t: P.Tables, release: str, key_release: str) -> tuple[DataFrame, DataFrame]:
    """Distinct (cid_iri, inchikey) of the discussed compounds, and how the lookup of each key ended."""
    pairs = P.pairs_of_interest(t, release, key_release).select("cid_iri", "inchikey").distinct()
    pairs = kept_table(pairs, scratch_path(t.spark, "pairs"))
    return pairs, lookup_entities(pairs.select("inchikey").distinct(), P.lookup_service(t))


def same_structure_groups(spark: SparkSession, tables_dir: str, release: str | None = None) -> DataFrame:
    """Compounds grouped by the keys they share, directly or over others, so that each structure counts once."""
    t = P.Tables(spark, tables_dir)
    pairs = P.shard_pairs(t, P.key_release(t, release)).select("cid", "inchikey")
    return S.same_structure_groups(G.strip_pair_namespaces(pairs).select("cid", "inchikey").distinct())


def release_coverage(spark: SparkSession, tables_dir: str, release: str | None = None, key_release: str | None = None) -> DataFrame:
    """For each discussed compound its articles and keys, and whether it is classified or where it was lost."""
    t = P.Tables(spark, tables_dir)
    release, key_release = P.links_release(t, release), P.key_release(t, key_release)
    articles = _discussed(P.link_triples(t, release)).groupBy(F.col("cid_iri").alias("cid")).agg(F.count(F.lit(1)).alias("articles"))
    pairs, outcomes = _keys_and_outcomes(t, release, key_release)
    outcomes = kept_table(outcomes, scratch_path(spark, "outcomes"))
    has_class = F.col("direct_parent").isNotNull() | F.coalesce(F.size("alternative_parents") > 0, F.lit(False))
    classes = key_classes(outcomes).select("inchikey", has_class.alias("has_class"))
    steps = {"classified": F.col("has_class"), "no_class": F.col("status") == "ok", "failed": F.col("status") == "failed"}
    reached = F.lit("not_found")
    for outcome, test in reversed(steps.items()):
        reached = F.when(F.bool_or(F.coalesce(test, F.lit(False))), outcome).otherwise(reached)
    rated = pairs.join(outcomes.select("inchikey", "status"), "inchikey").join(classes, "inchikey", "left")
    rated = rated.groupBy(F.col("cid_iri").alias("cid")).agg(F.count(F.lit(1)).alias("keys"), reached.alias("outcome"))
    return articles.join(rated, "cid", "left").select(
        "cid", "articles", F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"), F.coalesce("outcome", F.lit("no_key")).alias("outcome"))


def superclass_trends(spark: SparkSession, tables_dir: str, release: str = "2025-05", key_release: str = "2025-06") -> DataFrame:
    """Articles of each year that discuss compounds of each superclass, and their share of the year's articles.

    Each article's superclasses are found once, so a compound that many discuss is not counted again for each year.
    """
    t = P.Tables(spark, tables_dir)
    triples = P.link_triples(t, release)
    links = kept_table(_discussed(triples), scratch_path(spark, "discussed"))
    stated = triples.where((F.col("p") == PUBLICATION_YEAR) & (F.col("o_datatype") == vocab.XSD_NS + "gYear"))
    year = F.nullif(F.regexp_extract("o", _YEAR, 1), F.lit("")).try_cast("bigint")
    years = stated.select(F.col("s").alias("article"), year.alias("year")).where(F.col("year").isNotNull()).distinct()
    years = kept_table(years.join(links.select("article").distinct(), "article", "left_semi"), scratch_path(spark, "years"))
    pairs, outcomes = _keys_and_outcomes(t, release, key_release)
    superclass = class_id_to_iri(json_class_id(F.col("body"), "superclass"))
    classes = outcomes.where(F.col("status") == "ok").select("inchikey", superclass.alias("superclass_iri")).where("superclass_iri is not null")
    of_compound = pairs.join(classes, "inchikey").select("cid_iri", "superclass_iri").distinct()
    of_article = links.join(of_compound, "cid_iri").select("article", "superclass_iri").distinct()
    counts = of_article.join(years, "article").groupBy("superclass_iri", "year").agg(F.count(F.lit(1)).alias("articles"))
    totals = years.groupBy("year").agg(F.count(F.lit(1)).alias("year_articles"))
    return counts.join(totals, "year").select("superclass_iri", "year", "articles", "year_articles",
                                              (F.col("articles") / F.col("year_articles")).alias("share"))
