"""Compound records that stand for one chemical structure, as they share keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplewise.session import kept_table, scratch_path


def group_by_shared_keys(pairs: DataFrame) -> DataFrame:
    """``cid`` and ``structure``, the smallest cid that it is connected with over shared keys, for all (cid, inchikey) pairs.

    In every pass each compound points to the smallest one beside it, pointers are followed one step, and
    compounds become what they point to.  A key's compounds fall together in one pass and a chain shrinks
    by half.  Keys with a single compound left are settled.  No key's compounds are ever collected.
    """
    spark = pairs.sparkSession
    pairs = kept_table(pairs.select("cid", "inchikey").distinct(), scratch_path(spark, "pairs"))
    structures = pairs.select("cid", F.col("cid").alias("structure")).distinct()
    while True:
        smallest = pairs.groupBy("inchikey").agg(F.min("cid").alias("low"), F.max("cid").alias("high")).where("low < high")
        shared = kept_table(pairs.join(smallest.drop("high"), "inchikey"), scratch_path(spark, "shared"))
        if shared.isEmpty():
            return structures
        nearest = shared.groupBy("cid").agg(F.min("low").alias("near"))
        ahead = nearest.select(F.col("cid").alias("near"), F.col("near").alias("far"))
        merged = kept_table(nearest.join(ahead, "near").select("cid", "far"), scratch_path(spark, "merged"))
        pairs = kept_table(shared.join(merged, "cid").select(F.col("far").alias("cid"), "inchikey").distinct(), scratch_path(spark, "pairs"))
        follow = structures.join(merged.withColumnRenamed("cid", "structure"), "structure", "left")
        structures = kept_table(follow.select("cid", F.coalesce("far", "structure").alias("structure")), scratch_path(spark, "structures"))


def same_structure_groups(pairs: DataFrame) -> DataFrame:
    """Each compound with its structure, and how many compounds and keys that has: (cid, structure, compounds, keys)."""
    structures = group_by_shared_keys(pairs)
    sizes = pairs.join(structures, "cid").groupBy("structure").agg(
        F.count_distinct("cid").alias("compounds"), F.count_distinct("inchikey").alias("keys"))
    return structures.join(sizes, "structure").select("cid", "structure", "compounds", "keys")
