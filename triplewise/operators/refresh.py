"""Lookups that reuse answers kept by earlier builds, and the change between two releases of a graph."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplewise.operators.lookup import RetryPolicy, lookup_entities
from triplewise.session import kept_table, scratch_path


def latest_kept(kept: DataFrame) -> DataFrame:
    """The newest kept answer of each key (ties: largest answer_id); dealt out by key before they are sorted."""
    rank = F.struct("answered_at", "answer_id")
    newest = kept.repartition("inchikey").groupBy("inchikey").agg(F.max(F.struct(rank.alias("rank"), "status", "attempts", "body")).alias("a"))
    return newest.select("inchikey", "a.status", "a.attempts", "a.body", F.col("a.rank.answered_at").alias("answered_at"))


def refresh_lookups(keys: DataFrame, kept: DataFrame, service, now: dt.datetime, greatest_age: dt.timedelta,
                    policy: RetryPolicy = RetryPolicy(), keep_at: str | None = None) -> DataFrame:
    """One outcome per distinct key: (inchikey, source, status, attempts, body).

    An answer kept at most ``greatest_age`` before ``now`` is reused, whatever its status
    (source 'kept').  Only other keys are requested: 'stale' if an older answer was kept, else
    'new'; their new outcome counts even if it is worse.  It is written to ``keep_at`` with the
    time ``now``, for the next build.
    """
    spark = keys.sparkSession
    known = keys.select("inchikey").distinct().join(latest_kept(kept), "inchikey", "left")
    fresh = F.coalesce(F.col("answered_at") >= F.lit(now - greatest_age), F.lit(False))
    known = kept_table(known.withColumn("fresh", fresh), scratch_path(spark, "known-answers"))
    due = known.where(~F.col("fresh"))
    answered = lookup_entities(due.select("inchikey"), service, policy).withColumn("answered_at", F.lit(now))
    answered = kept_table(answered, keep_at or scratch_path(spark, "new-answers"))
    source = F.when(F.col("answered_at").isNull(), "new").otherwise("stale")
    requested = answered.drop("answered_at").join(due.select("inchikey", source.alias("source")), "inchikey")
    columns = ["inchikey", "source", "status", "attempts", "body"]
    return known.where("fresh").withColumn("source", F.lit("kept")).select(columns).unionByName(requested.select(columns))


def graph_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of only one of two (graph, s, p, o) tables, each once, with change 'add' or 'remove'."""
    columns = ["graph", "s", "p", "o"]
    both = old.select(*columns, F.lit(1).alias("of")).unionByName(new.select(*columns, F.lit(2).alias("of")))
    found = both.groupBy(columns).agg(F.bit_or("of").alias("of")).where(F.col("of") != 3)
    return found.select(*columns, F.when(F.col("of") == 2, "add").otherwise("remove").alias("change"))
