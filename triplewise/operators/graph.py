"""Graph operators over the triple table: projections, filters, semi-joins, sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplewise import vocab
from triplewise.functions.terms import class_id_to_iri, mint_compound_iri, strip_namespace

PAIR_SCHEMA = T.StructType([T.StructField("cid", T.StringType()), T.StructField("inchikey", T.StringType())])


def project_objects(links: DataFrame) -> DataFrame:
    """The object of every link triple, whatever its predicate, as a candidate compound."""
    return links.select("line_id", F.col("o").alias("cid"))


def distinct_objects(links: DataFrame) -> DataFrame:
    """The set of compounds of interest (partial aggregation before the shuffle)."""
    return links.select(F.col("o").alias("cid")).distinct()


def distinct_rows(rows: DataFrame, shares: int | None = None) -> DataFrame:
    """The distinct rows of a table that repeats few of them.

    Rows are dealt out before they are compared, so a task that reads a large part of the table never
    holds all of it in memory.  Spark may join shares that are small when compressed, unless their number is given.
    """
    return rows.repartition(*([shares] if shares else []), *rows.columns).distinct()


def filter_predicate(triples: DataFrame, predicates: Sequence[str] = vocab.DEFAULT_PAIR_PREDICATES) -> DataFrame:
    """Triples whose predicate is one of ``predicates`` (exact comparison)."""
    return triples.where(F.col("p").isin(list(predicates)))


def project_pairs(key_triples: DataFrame) -> DataFrame:
    """Invert key-to-compound edges into (cid, inchikey) full-IRI pairs."""
    return key_triples.select(F.col("o").alias("cid"), F.col("s").alias("inchikey"))


def semi_join_interest(pairs: DataFrame, interest: DataFrame) -> DataFrame:
    """Pairs whose cid some article discusses; the interest side only filters.

    A left-semi join: a pair appears as often as in its input however many
    articles discuss the compound.  The interest side is distinct already, and
    Spark broadcasts it only when its measured size allows.
    """
    return pairs.join(interest.select("cid"), "cid", "left_semi")


def strip_pair_namespaces(pairs: DataFrame, compound_ns: str = vocab.COMPOUND_NS,
                          inchikey_ns: str = vocab.INCHIKEY_NS) -> DataFrame:
    """Delete the compound and key namespaces from pair IRIs, keeping the 'CID' letters."""
    return pairs.select(
        F.col("cid").alias("cid_iri"),
        F.col("inchikey").alias("inchikey_iri"),
        strip_namespace(F.col("cid"), compound_ns).alias("cid"),
        strip_namespace(F.col("inchikey"), inchikey_ns).alias("inchikey"),
    )


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct (cid, inchikey): two compounds sharing a key both stay."""
    return pairs.select("cid", "inchikey").distinct()


def union_shards(spark: SparkSession, parts: Sequence[DataFrame], schema: T.StructType = PAIR_SCHEMA) -> DataFrame:
    """Bag union of per-shard results; no part gives an empty table of ``schema``."""
    out = spark.createDataFrame([], schema)
    for part in parts:
        out = out.unionByName(part)
    return out


def type_triples(edges: DataFrame, cid_col: str = "cid", class_col: str = "class_id") -> DataFrame:
    """One ``compound rdf:type class`` triple per (cid, class id) edge, repeats kept."""
    return edges.select(
        mint_compound_iri(F.col(cid_col)).alias("s"),
        F.lit(vocab.RDF_TYPE).alias("p"),
        class_id_to_iri(F.col(class_col)).alias("o"),
    )


def explode_type_triples(lists: DataFrame, cid_col: str = "cid", list_col: str = "class_ids") -> DataFrame:
    """One rdf:type triple per list element; an empty list gives none, repeats stay."""
    edges = lists.select(F.col(cid_col).alias("cid"), F.explode(F.col(list_col)).alias("class_id"))
    return type_triples(edges)
