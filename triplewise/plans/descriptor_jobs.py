"""Jobs over the nested descriptor files of compounds, and over the classes discussed together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplewise import vocab
from triplewise.functions.terms import strip_namespace
from triplewise.plans.jobs import article_classes
from triplewise.session import kept_table, read_table, scratch_path
from triplewise.sources.turtle import scan_turtle

HAS_ATTRIBUTE = vocab.SIO_NS + "SIO_000008"
HAS_VALUE = vocab.SIO_NS + "SIO_000300"


def descriptor_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The descriptor files as triples; their nested nodes get labels distinct across files."""
    return scan_turtle(read_table(spark, tables_dir, "descriptor_lines"))


def descriptor_values(triples: DataFrame) -> DataFrame:
    """Distinct (cid, kind, value, datatype) of the nodes that describe a compound and hold a literal value."""
    p, is_iri = F.col("p"), F.col("o_kind") == "iri"
    stated = triples.where((p == HAS_ATTRIBUTE) & (F.col("o_kind") != "literal") & ~F.col("s").startswith("_:"))
    inverse = triples.where((p == vocab.SIO_IS_ATTRIBUTE_OF) & is_iri)
    about = stated.select(F.col("o").alias("node"), F.col("s").alias("compound")).unionByName(
        inverse.select(F.col("s").alias("node"), F.col("o").alias("compound"))
    ).distinct()
    values = triples.where((p == HAS_VALUE) & (F.col("o_kind") == "literal")).select(
        F.col("s").alias("node"), F.col("o").alias("value"), F.col("o_datatype").alias("datatype")
    ).distinct()
    kinds = triples.where((p == vocab.RDF_TYPE) & is_iri).select(F.col("s").alias("node"), F.col("o").alias("kind")).distinct()
    return about.join(values, "node").join(kinds, "node", "left").select(
        strip_namespace(F.col("compound"), vocab.COMPOUND_NS).alias("cid"), "kind", "value", "datatype"
    ).distinct()


def compound_descriptor_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each compound's measured values, flattened from the nested descriptor files."""
    return descriptor_values(descriptor_triples(spark, tables_dir))


def cooccurrence(memberships: DataFrame) -> DataFrame:
    """Pairs of classes that articles have together, from (article, class_iri), with their lift over chance.

    Articles with the same set of classes are counted first, so pairs are made once per distinct set.
    A set is no larger than the ontology.
    """
    spark = memberships.sparkSession
    per_article = memberships.groupBy("article").agg(F.sort_array(F.collect_set("class_iri")).alias("classes"))
    sets = kept_table(per_article.groupBy("classes").agg(F.count(F.lit(1)).alias("n")), scratch_path(spark, "class-sets"))
    total = sets.agg(F.sum("n").alias("total"))
    single = sets.select(F.explode("classes").alias("class"), "n").groupBy("class").agg(F.sum("n").alias("articles"))
    first = sets.select(F.posexplode("classes").alias("at", "class_a"), "classes", "n")
    later = F.slice("classes", F.col("at") + 2, F.size("classes"))
    pairs = first.select("class_a", F.explode(later).alias("class_b"), "n").groupBy("class_a", "class_b").agg(
        F.sum("n").alias("articles")
    )
    a = single.select(F.col("class").alias("class_a"), F.col("articles").alias("articles_a"))
    b = single.select(F.col("class").alias("class_b"), F.col("articles").alias("articles_b"))
    lift = F.col("articles") * F.col("total").cast("double") / (F.col("articles_a") * F.col("articles_b"))
    joined = pairs.join(a, "class_a").join(b, "class_b").join(F.broadcast(total))
    return joined.select("class_a", "class_b", "articles", "articles_a", "articles_b", lift.alias("lift"))


def class_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which chemical classes the literature discusses together, and how much more often than chance."""
    return cooccurrence(article_classes(spark, tables_dir))
