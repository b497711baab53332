"""Structured Streaming versions of the pair extraction and the classification.

Link lines arrive as files of the line table.  Each micro-batch is parsed,
joined with the static key pairs of the listed shards, and new pairs are
emitted once (deduplication state in the checkpoint).  The classifying stream
looks up only keys never settled before, keeps every outcome in a table, and
appends the new triples to both graphs.  Batch outputs are written under their
batch id, so a replayed batch after a restart replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplewise import vocab
from triplewise.operators import classify as C
from triplewise.operators import graph as G
from triplewise.operators.lookup import RetryPolicy, lookup_entities
from triplewise.plans.pipeline import class_graphs
from triplewise.session import kept_table
from triplewise.sinks.writers import write_ntriples
from triplewise.sources.lines import LINE_SCHEMA
from triplewise.sources.ntriples import scan_ntriples
from triplewise.streaming.settled import SettledKeys


def link_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of line-table rows from Parquet files arriving at ``path``: a folder, a file or a pattern of either."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def new_pairs(link_lines: DataFrame, key_pairs: DataFrame, release: str) -> DataFrame:
    """Streaming (cid, inchikey) pairs of interest, each emitted once.

    ``key_pairs`` is the static (cid_iri, inchikey_iri) table of the listed
    shards; the stream supplies the interest objects of ``release``.
    """
    prefix = f"{vocab.LINKS_DATASET}/{release}/"
    triples = scan_ntriples(link_lines.where(F.col("file_path").startswith(prefix)))
    objects = triples.select(F.col("o").alias("cid")).dropDuplicates(["cid"])
    joined = objects.join(key_pairs.select("cid", "inchikey"), "cid", "inner")
    stripped = G.strip_pair_namespaces(joined).select("cid", "inchikey")
    return stripped.dropDuplicates(["cid", "inchikey"])


def run_pair_stream(pairs: DataFrame, sink: str, checkpoint: str) -> None:
    """Drain the pair stream into a Parquet sink (exactly-once file sink)."""
    q = (
        pairs.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def run_classify_stream(pairs: DataFrame, service, state_dir: str, checkpoint: str,
                        policy: RetryPolicy = RetryPolicy()) -> None:
    """Classify each micro-batch of new pairs, looking up each key once across batches.

    ``state_dir`` keeps ``outcomes`` (see ``SettledKeys``), ``classified/batch=<id>`` and
    the two graphs, each written under the batch id.
    """
    spark = pairs.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = kept_table(batch.select("cid", "inchikey"), f"{state_dir}/pairs/batch={batch_id}")
        keys = batch.select("inchikey").distinct()
        settled = SettledKeys(spark, f"{state_dir}/outcomes", batch_id)
        known = settled.of(keys)
        todo = keys if known is None else keys.join(known.select("inchikey"), "inchikey", "left_anti")
        outcomes = settled.add(lookup_entities(todo, service, policy))
        if known is not None:
            outcomes = outcomes.unionByName(known)
        classified = C.classify_pairs(batch, outcomes)
        classified.write.mode("overwrite").parquet(f"{state_dir}/classified/batch={batch_id}")
        graphs = class_graphs(spark.read.parquet(f"{state_dir}/classified/batch={batch_id}"))
        for name in (vocab.DIRECT_GRAPH, vocab.ALTERNATIVE_GRAPH):
            write_ntriples(graphs.where(F.col("graph") == name), f"{state_dir}/graphs/{name}.ttl/batch={batch_id}")

    q = (
        pairs.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def classified_so_far(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/classified").select(
        "cid", "inchikey", "direct_parent", "alternative_parents"
    )
