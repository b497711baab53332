"""Compound classification from lookup outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplewise.functions.json_fields import json_alternative_parents, json_direct_parent


def key_classes(outcomes: DataFrame) -> DataFrame:
    """Classes of each key whose lookup succeeded, parsed once per key.

    Columns: inchikey, direct_parent, alternative_parents (each NULL independently).
    """
    ok = outcomes.where(F.col("status") == "ok")
    return ok.select(
        "inchikey",
        json_direct_parent(F.col("body")).alias("direct_parent"),
        json_alternative_parents(F.col("body")).alias("alternative_parents"),
    )


def classify_pairs(pairs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per distinct (cid, inchikey) whose key lookup succeeded.

    Compounds sharing a key get the same classification; a pair with both
    fields NULL is still a row.  The per-key side has one row per key, so the
    join is many-to-one; AQE splits a key that holds many compounds.
    """
    distinct = pairs.select("cid", "inchikey").distinct()
    return distinct.join(key_classes(outcomes), "inchikey", "inner").select(
        "cid", "inchikey", "direct_parent", "alternative_parents"
    )


def lookup_rejects(pairs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Distinct pairs whose key ended 'not_found' or 'failed', with status and attempts."""
    failed = outcomes.where(F.col("status") != "ok").select("inchikey", "status", "attempts")
    return pairs.select("cid", "inchikey").distinct().join(failed, "inchikey", "inner").select(
        "cid", "inchikey", "status", "attempts"
    )


def split_direct(classified: DataFrame) -> DataFrame:
    """(cid, class_id) edges of the classifications that have a direct class."""
    return classified.where(F.col("direct_parent").isNotNull()).select(
        "cid", F.col("direct_parent").alias("class_id")
    )


def split_alternatives(classified: DataFrame) -> DataFrame:
    """(cid, inchikey, class_ids) of the classifications with an alternative list, [] kept."""
    return classified.where(F.col("alternative_parents").isNotNull()).select(
        "cid", "inchikey", F.col("alternative_parents").alias("class_ids")
    )
