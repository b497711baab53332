"""Jobs of an incremental rebuild: refreshed lookups and the patch between two releases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplewise import vocab
from triplewise.functions.json_fields import with_json_validity
from triplewise.operators import classify as C
from triplewise.operators import graph as G
from triplewise.operators.refresh import graph_changes, latest_kept, refresh_lookups
from triplewise.plans import pipeline as P
from triplewise.plans.jobs import KEYS, LINKS, OLD_LINKS
from triplewise.session import kept_table, read_table, scratch_path
from triplewise.sinks.writers import write_ntriples

NOW = dt.datetime(2025, 6, 13, tzinfo=dt.timezone.utc)
GREATEST_AGE = dt.timedelta(days=180)


def _distinct_pairs(t: P.Tables, release: str, key_release: str) -> DataFrame:
    return kept_table(G.distinct_pairs(P.extract_pairs(t, release, key_release)), scratch_path(t.spark, "pairs"))


def stale_lookup_refresh(spark: SparkSession, tables_dir: str, now: dt.datetime = NOW,
                         greatest_age: dt.timedelta = GREATEST_AGE, keep_at: str | None = None) -> DataFrame:
    """Outcome of each key of interest, requesting only those whose kept answer is missing or too old."""
    t = P.Tables(spark, tables_dir)
    kept = read_table(spark, tables_dir, "kept_answers")
    return refresh_lookups(_distinct_pairs(t, LINKS, KEYS), kept, P.lookup_service(t), now, greatest_age, keep_at=keep_at)


def _graphs(pairs: DataFrame, outcomes: DataFrame) -> DataFrame:
    readable = with_json_validity(outcomes.where(F.col("status") == "ok").select("inchikey", "status", "body"))
    return P.class_graphs(C.classify_pairs(pairs, readable.where("valid")))


def release_patch(spark: SparkSession, tables_dir: str, root: str | None = None, old: str = OLD_LINKS, new: str = LINKS,
                  key_release: str = KEYS, now: dt.datetime = NOW, greatest_age: dt.timedelta = GREATEST_AGE) -> DataFrame:
    """Publish ``new`` from kept and refreshed answers; returns the triples that a store of ``old`` must add and remove.

    Below ``root``: each new graph, ``<graph>.add`` and ``<graph>.remove`` as N-Triples, and the new
    lookup outcomes under ``_answers``.
    """
    t = P.Tables(spark, tables_dir)
    folder = P.release_dir(root or scratch_path(spark, "rdf"), new)
    kept = read_table(spark, tables_dir, "kept_answers")
    pairs = _distinct_pairs(t, new, key_release)
    answers = refresh_lookups(pairs, kept, P.lookup_service(t), now, greatest_age, keep_at=f"{folder}/_answers")
    graphs = kept_table(_graphs(pairs, answers), scratch_path(spark, "new-graphs"))
    before = _graphs(_distinct_pairs(t, old, key_release), latest_kept(kept))
    patch = kept_table(graph_changes(before, graphs), scratch_path(spark, "patch"))
    for graph in (vocab.DIRECT_GRAPH, vocab.ALTERNATIVE_GRAPH):
        write_ntriples(graphs.where(F.col("graph") == graph), f"{folder}/{graph}.ttl")
        for change in ("add", "remove"):
            changed = patch.where((F.col("graph") == graph) & (F.col("change") == change))
            write_ntriples(changed, f"{folder}/{graph}.{change}.nt")
    return patch
