"""The enrichment pipeline: links and key shards to published class graphs.

``extract_pairs`` → distinct keys → lookups (kept durably, once per key) →
``classify_pairs`` → direct and alternative class graphs → N-Triples files, a
rejects table and a provenance record.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplewise import vocab
from triplewise.functions.key_filter import build_key_filter
from triplewise.operators import classify as C
from triplewise.operators import graph as G
from triplewise.operators.lookup import RecordedService, RetryPolicy, lookup_entities
from triplewise.session import add_version, complete_batches, current_version, kept_table, publish_folder, read_table, scratch_path
from triplewise.sinks.writers import write_ntriples
from triplewise.sources.catalog import MissingReleaseError, resolve_release
from triplewise.sources.lines import files_lines, release_lines
from triplewise.sources.manifest import EmptyShardListError, manifest_key_shards, scan_manifest
from triplewise.sources.ntriples import quarantine_lines, scan_ntriples
from triplewise.sources.turtle import scan_turtle

log = logging.getLogger(__name__)

GRAPH_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("graph", "s", "p", "o")]
)


class Tables:
    """The raw inputs of the job, read lazily from one folder of Parquet tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir
        self.memo: dict = {}

    def remember(self, key, compute):
        """Driver-side results that are small by construction (release names, shard lists)."""
        if key not in self.memo:
            self.memo[key] = compute()
        return self.memo[key]

    def __getattr__(self, name: str) -> DataFrame:
        if name in {
            "link_lines", "key_shard_lines", "reference_type_lines", "manifest_lines",
            "release_files", "lookup_responses",
        }:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)


def links_release(t: Tables, release: str | None = None) -> str:
    return t.remember(("links", release), lambda: resolve_release(t.release_files, vocab.LINKS_DATASET, release))


def key_release(t: Tables, release: str | None = None) -> str:
    return t.remember(("keys", release), lambda: resolve_release(t.release_files, vocab.VOID_DATASET, release))


def link_triples(t: Tables, release: str | None) -> DataFrame:
    """Statements of the links release (all releases when None), or those that ``keep_links`` has kept."""
    kept = t.memo.get(("kept links", release))
    return scan_ntriples(release_lines(t.link_lines, vocab.LINKS_DATASET, release)) if kept is None else kept


def keep_links(t: Tables, release: str | None) -> DataFrame:
    """Read the statements of a links release once, for a job that asks for them several times: (s, p, o, o_kind)."""
    return t.remember(("kept links", release), lambda: kept_table(
        link_triples(t, release).select("s", "p", "o", "o_kind"), scratch_path(t.spark, "links")))


def link_rejects(t: Tables, release: str | None) -> DataFrame:
    return quarantine_lines(release_lines(t.link_lines, vocab.LINKS_DATASET, release))


def key_shard_paths(t: Tables, pv: str) -> DataFrame:
    return manifest_key_shards(scan_manifest(t.manifest_lines, pv), pv)


def listed_shards(t: Tables, pv: str) -> list[str]:
    """Shard paths the manifest lists; bounded by the manifest, so collected."""
    paths = t.remember(("shards", pv), lambda: sorted({r["path"] for r in key_shard_paths(t, pv).collect()}))
    if not paths:
        raise EmptyShardListError(f"the manifest of key release {pv} lists no key shard")
    return paths


def absent_shards(t: Tables, paths: Sequence[str]) -> DataFrame:
    """Listed shard paths that have no lines."""
    spark = t.spark
    listed = spark.createDataFrame([(p,) for p in paths], "path string")
    present = files_lines(t.key_shard_lines, paths).select(F.col("file_path").alias("path")).distinct()
    return listed.join(present, "path", "left_anti")


def scan_shards(t: Tables, pv: str, predicates: Sequence[str] | None = None, objects=None) -> DataFrame:
    """Turtle triples of exactly the shard files the manifest of ``pv`` lists.

    Listed shards without any line contribute nothing and are logged.  ``predicates`` and
    ``objects`` drop other triples while reading, as in ``scan_turtle``.
    """
    paths = listed_shards(t, pv)
    absent = t.remember(("absent", pv), lambda: sorted(r["path"] for r in absent_shards(t, paths).collect()))
    if absent:
        log.warning("listed key shards not found: %s", ", ".join(absent))
    return scan_turtle(files_lines(t.key_shard_lines, paths), predicates=predicates, objects=objects)


def shard_pairs(t: Tables, pv: str, predicates: Sequence[str] = vocab.DEFAULT_PAIR_PREDICATES, objects=None) -> DataFrame:
    """(file_path, cid, inchikey) full-IRI pairs of the listed shards."""
    triples = G.filter_predicate(scan_shards(t, pv, predicates, objects), predicates)
    return triples.select("file_path", F.col("o").alias("cid"), F.col("s").alias("inchikey"))


def pairs_of_interest(t: Tables, release: str, pv: str,
                      predicates: Sequence[str] = vocab.DEFAULT_PAIR_PREDICATES) -> DataFrame:
    """The pair of every key triple whose compound an article of ``release`` discusses.

    Columns: cid and inchikey without their namespaces, cid_iri and inchikey_iri with them.

    One scan of all listed shards and one semi-join, however many shards.  The scan already
    drops most triples that the join would, so few others are written or shuffled.
    Not deduplicated.
    """
    interest = kept_table(G.distinct_objects(link_triples(t, release)), scratch_path(t.spark, "interest"))
    pairs = shard_pairs(t, pv, predicates, build_key_filter(interest)).select("cid", "inchikey")
    return G.strip_pair_namespaces(G.semi_join_interest(pairs, interest))


def extract_pairs(t: Tables, release: str, pv: str,
                  predicates: Sequence[str] = vocab.DEFAULT_PAIR_PREDICATES) -> DataFrame:
    """(cid, inchikey) of ``pairs_of_interest``."""
    return pairs_of_interest(t, release, pv, predicates).select("cid", "inchikey")


def lookup_service(t: Tables) -> RecordedService:
    return RecordedService(t.lookup_responses)


def release_dir(root: str, release: str, database: str = "ClassyFire") -> str:
    return f"{root.rstrip('/')}/forum/DiseaseChem/{database}/{release}"


def runs_dir(root: str, release: str, database: str = "ClassyFire") -> str:
    """Where the builds of a release keep their answers and intermediate tables."""
    return f"{root.rstrip('/')}/_runs/{database}/{release}"


def kept_lookups(spark: SparkSession, keys: DataFrame, service, policy: RetryPolicy, state_dir: str) -> DataFrame:
    """Outcomes of ``keys``, reusing outcomes kept by earlier attempts under ``state_dir``.

    Only keys not settled before are looked up; their outcomes are written as a
    new batch directory.  A batch without its success marker (a stopped
    write) is ignored, so a restart at any point gives the same result.
    """
    keys = keys.select("inchikey").distinct()
    done = complete_batches(spark, state_dir)
    if done:
        settled = spark.read.parquet(*done)
        todo = keys.join(settled.select("inchikey"), "inchikey", "left_anti")
    else:
        todo = keys
    batch = f"{state_dir.rstrip('/')}/batch-{uuid.uuid4().hex[:12]}"
    lookup_entities(todo, service, policy, f"{state_dir.rstrip('/')}-rounds").write.mode("overwrite").parquet(batch)
    return spark.read.parquet(*(done + [batch])).join(keys, "inchikey", "left_semi")


@dataclass
class ReleaseBuild:
    """What a build produced: its releases and the kept tables behind the graphs."""

    release: str
    key_release: str
    pairs: DataFrame
    outcomes: DataFrame
    classified: DataFrame
    graphs: DataFrame
    started_at: dt.datetime
    output_dir: str


def class_graphs(classified: DataFrame) -> DataFrame:
    """Union of the direct and alternative class graphs: (graph, s, p, o), bag semantics."""
    direct = G.type_triples(C.split_direct(classified)).select(F.lit(vocab.DIRECT_GRAPH).alias("graph"), "s", "p", "o")
    alt = G.explode_type_triples(C.split_alternatives(classified)).select(
        F.lit(vocab.ALTERNATIVE_GRAPH).alias("graph"), "s", "p", "o"
    )
    return direct.unionByName(alt)


def classify_release(t: Tables, release: str, pv: str, service=None, policy: RetryPolicy = RetryPolicy(),
                     state_dir: str | None = None,
                     predicates: Sequence[str] = vocab.DEFAULT_PAIR_PREDICATES):
    """(pairs, outcomes, classified) for a release, each key looked up once."""
    service = service or lookup_service(t)
    pairs = extract_pairs(t, release, pv, predicates)
    distinct = kept_table(G.distinct_pairs(pairs), scratch_path(t.spark, "pairs"))
    if state_dir is None:
        outcomes = lookup_entities(distinct.select("inchikey").distinct(), service, policy)
    else:
        outcomes = kept_lookups(t.spark, distinct.select("inchikey"), service, policy, state_dir)
    return distinct, outcomes, C.classify_pairs(distinct, outcomes)


def graph_counts(graphs: DataFrame) -> DataFrame:
    """Triples, distinct subjects and distinct classes per output graph (both graphs present)."""
    names = graphs.sparkSession.createDataFrame(
        [(vocab.DIRECT_GRAPH,), (vocab.ALTERNATIVE_GRAPH,)], "graph string"
    )
    agg = graphs.groupBy("graph").agg(
        F.count(F.lit(1)).alias("triples"), F.count_distinct("s").alias("subjects"),
        F.count_distinct("o").alias("classes"),
    )
    out = names.join(agg, "graph", "left")
    return out.select(
        "graph", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("triples", "subjects", "classes")]
    )


def provenance_rows(graphs: DataFrame, release: str, pv: str, started_at: dt.datetime) -> DataFrame:
    """Run metadata with triple and subject counts of each graph."""
    counts = graph_counts(graphs)
    if started_at.tzinfo is None:
        started_at = started_at.replace(tzinfo=dt.timezone.utc)
    return counts.select(
        "graph",
        F.lit(release).alias("release"),
        F.lit(pv).alias("key_release"),
        F.lit(started_at).cast("timestamp").alias("started_at"),
        "triples",
        "subjects",
    )


_PROV = "http://www.w3.org/ns/prov#"


def provenance_triples(prov: DataFrame, job: str, out_dir: str) -> DataFrame:
    """The provenance record as triples, in PROV-O and VoID terms."""
    run = F.lit(f"urn:triplewise:{job}:run")
    graph_iri = F.concat(F.lit(f"file://{out_dir}/"), F.col("graph"), F.lit(".ttl"))
    xsd = vocab.XSD_NS
    rows = [
        (graph_iri, F.lit(vocab.RDF_TYPE), F.lit(vocab.VOID_NS + "Dataset"), "iri", None),
        (graph_iri, F.lit(vocab.VOID_NS + "triples"), F.col("triples").cast("string"), "literal", xsd + "integer"),
        (graph_iri, F.lit(vocab.VOID_NS + "distinctSubjects"), F.col("subjects").cast("string"), "literal", xsd + "integer"),
        (graph_iri, F.lit(_PROV + "wasGeneratedBy"), run, "iri", None),
        (run, F.lit(vocab.RDF_TYPE), F.lit(_PROV + "Activity"), "iri", None),
        (run, F.lit(_PROV + "startedAtTime"), F.date_format(F.to_utc_timestamp("started_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"), "literal", xsd + "dateTime"),
        (run, F.lit(_PROV + "used"), F.concat(F.lit(f"file://{vocab.LINKS_DATASET}/"), F.col("release")), "iri", None),
        (run, F.lit(_PROV + "used"), F.concat(F.lit(f"file://{vocab.VOID_DATASET}/"), F.col("key_release")), "iri", None),
    ]
    parts = [
        prov.select(s.alias("s"), p.alias("p"), o.alias("o"), F.lit(k).alias("o_kind"),
                    F.lit(d).cast("string").alias("o_datatype"), F.lit(None).cast("string").alias("o_lang"))
        for s, p, o, k, d in rows
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def build_release(t: Tables, root: str, release: str | None = None, pv: str | None = None,
                  service=None, policy: RetryPolicy = RetryPolicy(),
                  started_at: dt.datetime | None = None, job: str = vocab.JOB_NAME,
                  database: str = "ClassyFire", run_id: str | None = None,
                  predicates: Sequence[str] = vocab.DEFAULT_PAIR_PREDICATES) -> ReleaseBuild:
    """The whole job: classify every compound discussed in ``release`` and publish its graphs.

    Resolves the links and key releases separately (a named one wins, none is
    an error), fails before writing anything if the manifest lists no key
    shard, looks each distinct key up once and keeps the outcomes under the
    run's state folder (``run_id`` resumes an earlier, stopped run), then
    publishes ``direct_parent.ttl`` and ``alternative_parents.ttl`` as N-Triples,
    the rejects beside them and a provenance record under ``root/prov``.  The release
    folder is swapped in whole, so a reader never sees an old graph beside a new one;
    ``current_graphs`` also works in the moment between the two moves.
    """
    spark = t.spark
    started_at = started_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    release = links_release(t, release)
    pv = key_release(t, pv)
    listed_shards(t, pv)
    out_dir = release_dir(root, release, database)
    run_id = run_id or uuid.uuid4().hex[:12]
    runs = runs_dir(root, release, database)
    state = f"{runs}/{run_id}"
    attempt = uuid.uuid4().hex[:12]
    kept_pairs = f"{state}/attempt-{attempt}/pairs"
    G.distinct_pairs(extract_pairs(t, release, pv, predicates)).write.mode("overwrite").parquet(kept_pairs)
    pairs = spark.read.parquet(kept_pairs)
    outcomes = kept_lookups(spark, pairs.select("inchikey"), service or lookup_service(t), policy, f"{state}/lookups")
    classified = C.classify_pairs(pairs, outcomes)
    kept_classified = f"{state}/attempt-{attempt}/classified"
    classified.write.mode("overwrite").parquet(kept_classified)
    classified = spark.read.parquet(kept_classified)
    graphs = class_graphs(classified)
    direct = graphs.where(F.col("graph") == vocab.DIRECT_GRAPH)
    alt = graphs.where(F.col("graph") == vocab.ALTERNATIVE_GRAPH)
    staged = f"{state}/attempt-{attempt}/release"
    write_ntriples(direct, f"{staged}/{vocab.DIRECT_GRAPH}.ttl")
    write_ntriples(alt, f"{staged}/{vocab.ALTERNATIVE_GRAPH}.ttl")
    C.lookup_rejects(pairs, outcomes).write.parquet(f"{staged}/_rejects")
    link_rejects(t, release).write.parquet(f"{staged}/_quarantine")
    publish_folder(spark, staged, out_dir, f"{state}/attempt-{attempt}/replaced")
    add_version(spark, f"{runs}/_published", f"{run_id}.{attempt}")
    prov = provenance_rows(graphs, release, pv, started_at)
    write_ntriples(provenance_triples(prov, job, out_dir).coalesce(1), f"{root.rstrip('/')}/prov/{job}-{release}.ttl")
    return ReleaseBuild(release, pv, pairs, outcomes, classified, graphs, started_at, out_dir)


def current_graphs(spark: SparkSession, root: str, release: str, database: str = "ClassyFire") -> DataFrame:
    """(graph, s, p, o) of the build of ``release`` that was published last.

    Read from the tables which that build kept and no other changes, so the result is always one
    whole release, also while another build is being published.
    """
    runs = runs_dir(root, release, database)
    version = current_version(spark, f"{runs}/_published")
    if version is None:
        raise MissingReleaseError(f"no build of {release} was published below {root}")
    run_id, _, attempt = version.rpartition(".")
    return class_graphs(spark.read.parquet(f"{runs}/{run_id}/attempt-{attempt}/classified"))


def read_graph_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published graphs read back from their N-Triples files: (graph, s, p, o)."""
    from triplewise.sources.lines import read_text_lines

    parts = []
    for name in (vocab.DIRECT_GRAPH, vocab.ALTERNATIVE_GRAPH):
        path = os.path.join(out_dir, f"{name}.ttl")
        lines = read_text_lines(spark, path)
        parts.append(scan_ntriples(lines).select(F.lit(name).alias("graph"), "s", "p", "o"))
    return parts[0].unionByName(parts[1])
