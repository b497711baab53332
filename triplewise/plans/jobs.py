"""Runnable jobs: each takes a SparkSession and the folder of input tables.

Every job reads the raw tables (line tables of the dumps, the file listing and
the recorded service exchanges) and returns a DataFrame; jobs that publish
files write them under the session's checkpoint folder unless given a target.
Defaults are the releases of the current dumps: links ``2025-05``, keys
``2025-06``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplewise import vocab
from triplewise.functions.json_fields import json_alternative_parents, json_direct_parent, with_json_validity
from triplewise.functions.terms import class_id_to_iri, mint_compound_iri, render_nt, strip_namespace, subject_kind
from triplewise.operators import classify as C
from triplewise.operators import graph as G
from triplewise.operators import lookup as L
from triplewise.operators.patterns import Pattern, is_variable, match_patterns
from triplewise.plans import pipeline as P
from triplewise.session import checkpoint_root, kept_table, scratch_path
from triplewise.sinks import writers as W
from triplewise.sources import catalog as K
from triplewise.sources import manifest as M
from triplewise.sources import ntriples as N
from triplewise.sources import turtle as TT
from triplewise.sources.lines import files_lines, read_text_lines, release_lines

LINKS = "2025-05"
OLD_LINKS = "2024-11"
KEYS = "2025-06"
FIXED_START = dt.datetime(2025, 7, 1, 0, 0, 0)
# Graph rows that one task compares at a time, in about 250 MB.
COMPARED_ROWS = 500_000


def _t(spark: SparkSession, tables_dir: str) -> P.Tables:
    return P.Tables(spark, tables_dir)


# --- release catalog -------------------------------------------------------

def release_catalog(spark, tables_dir, datasets: Sequence[str] = vocab.DEFAULT_DATASETS) -> DataFrame:
    """Data-file count, bytes and newest modification time of each dataset release."""
    return K.release_catalog(_t(spark, tables_dir).release_files, datasets)


def latest_release(spark, tables_dir, datasets: Sequence[str] = vocab.DEFAULT_DATASETS, explicit=None) -> DataFrame:
    """Each dataset's newest release by data-file time; an explicit release wins."""
    return K.latest_release(_t(spark, tables_dir).release_files, datasets, explicit)


def list_release_files(spark, tables_dir, dataset: str = vocab.INCHIKEY_DATASET, release: str = KEYS,
                       pattern: str = r".*/pc_inchikey2compound_[0-9]+\.ttl") -> DataFrame:
    """Direct children of a release directory whose whole path matches ``pattern``."""
    return K.list_release_files(_t(spark, tables_dir).release_files, dataset, release, pattern)


# --- manifest --------------------------------------------------------------

def scan_manifest(spark, tables_dir, release: str | None = None) -> DataFrame:
    """The VoID manifest of a key release (default: the newest) as a triple table."""
    t = _t(spark, tables_dir)
    return M.scan_manifest(t.manifest_lines, P.key_release(t, release))


def match_pattern(spark, tables_dir, subject: str = vocab.MANIFEST_INCHIKEY,
                  predicate: str = vocab.VOID_DATA_DUMP, release: str = KEYS) -> DataFrame:
    """Objects bound by ``<subject> <predicate> ?o`` over the manifest."""
    t = _t(spark, tables_dir)
    return M.match_pattern(M.scan_manifest(t.manifest_lines, release), subject, predicate)


def manifest_key_shards(spark, tables_dir, release: str = KEYS) -> DataFrame:
    """(url, path) of the key-to-compound shards a manifest lists."""
    return P.key_shard_paths(_t(spark, tables_dir), release)


def manifest_reference_shards(spark, tables_dir, release: str = KEYS) -> DataFrame:
    """(url, path) of the article-type shards a manifest lists."""
    t = _t(spark, tables_dir)
    return M.manifest_reference_shards(M.scan_manifest(t.manifest_lines, release), release)


def check_manifest_shards(spark, tables_dir, release: str = KEYS) -> DataFrame:
    """Listed key shards against shard files on disk: ok, missing or unlisted."""
    t = _t(spark, tables_dir)
    return M.check_manifest_shards(P.key_shard_paths(t, release), t.release_files, release)


def dump_url_to_path(spark, tables_dir, release: str = KEYS) -> DataFrame:
    """Local file name of each dump URL of a manifest."""
    t = _t(spark, tables_dir)
    return M.dump_urls(M.scan_manifest(t.manifest_lines, release))


def expand_curie(spark, tables_dir) -> DataFrame:
    """Prefixed names used in the manifests, expanded with the manifest prefix table."""
    return M.expand_manifest_curies(_t(spark, tables_dir).manifest_lines)


# --- N-Triples links -------------------------------------------------------

def scan_ntriples(spark, tables_dir, release: str | None = None) -> DataFrame:
    """Statements of the link part files (all releases unless one is given)."""
    return P.link_triples(_t(spark, tables_dir), release)


def quarantine_link_lines(spark, tables_dir, release: str | None = None, target: str | None = None) -> DataFrame:
    """Link lines that are neither statements, blank nor comments, kept as Parquet at ``target``."""
    return kept_table(P.link_rejects(_t(spark, tables_dir), release), target or scratch_path(spark, "quarantine"))


def render_terms(spark, tables_dir) -> DataFrame:
    """Each term of each link statement, bare and in N-Triples form."""
    triples = P.link_triples(_t(spark, tables_dir), None)
    terms = {
        "s": (F.col("s"), subject_kind(F.col("s")), None, None),
        "p": (F.col("p"), F.lit("iri"), None, None),
        "o": (F.col("o"), F.col("o_kind"), F.col("o_datatype"), F.col("o_lang")),
    }
    rendered = [F.struct(F.lit(position).alias("position"), term[0].alias("bare"), render_nt(*term).alias("nt"))
                for position, term in terms.items()]
    return triples.select("line_id", F.inline(F.array(*rendered)))


def project_objects(spark, tables_dir, release: str = LINKS) -> DataFrame:
    """The object of every link triple of a release, as a candidate compound."""
    return G.project_objects(P.link_triples(_t(spark, tables_dir), release))


def distinct_objects(spark, tables_dir, release: str = LINKS) -> DataFrame:
    """The set of compounds of interest of a links release."""
    return G.distinct_objects(P.link_triples(_t(spark, tables_dir), release))


def approx_distinct_compounds(spark, tables_dir) -> DataFrame:
    """Estimated distinct objects and exact triple count per links release (HyperLogLog++, 1% rsd)."""
    triples = P.link_triples(_t(spark, tables_dir), None)
    rel = F.substring_index(F.substring_index(F.col("file_path"), vocab.LINKS_DATASET + "/", -1), "/", 1)
    return triples.groupBy(rel.alias("release")).agg(
        F.approx_count_distinct("o", 0.01).cast("bigint").alias("compounds"),
        F.count(F.lit(1)).cast("bigint").alias("triples"),
    )


def new_compounds_since_release(spark, tables_dir, new: str = LINKS, old: str = OLD_LINKS) -> DataFrame:
    """Objects of the new links release that the old one never mentions, with their article counts."""
    t = _t(spark, tables_dir)
    known = G.distinct_objects(P.link_triples(t, old))
    return _article_counts(P.link_triples(t, new)).join(known, "cid", "left_anti")


def _article_counts(triples: DataFrame) -> DataFrame:
    """Distinct (article, compound) first, so a hot compound is pre-aggregated before the count."""
    return triples.select("s", "o").distinct().groupBy(F.col("o").alias("cid")).agg(
        F.count(F.lit(1)).cast("bigint").alias("articles")
    )


def top_discussed_compounds(spark, tables_dir, release: str = LINKS, k: int = 20) -> DataFrame:
    """The ``k`` compounds discussed by the most articles (ties by cid), ranked."""
    triples = P.link_triples(_t(spark, tables_dir), release).where(F.col("p") == vocab.CITO_DISCUSSES)
    counts = _article_counts(triples)
    top = counts.orderBy(F.col("articles").desc(), F.col("cid").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("articles").desc(), F.col("cid").asc()))
    return top.select(rank.cast("int").alias("rank"), "cid", "articles")


def article_types(spark, tables_dir, release: str = KEYS) -> DataFrame:
    """(pmid, type) from the article-type shards the manifest lists."""
    t = _t(spark, tables_dir)
    paths = [r["path"] for r in M.manifest_reference_shards(M.scan_manifest(t.manifest_lines, release), release).collect()]
    triples = TT.scan_turtle(files_lines(t.reference_type_lines, paths)).where(F.col("p") == vocab.RDF_TYPE)
    return triples.select(
        strip_namespace(F.col("s"), vocab.REFERENCE_NS).alias("pmid"),
        strip_namespace(F.col("o"), vocab.FABIO_NS).alias("type"),
    ).distinct()


def compounds_by_article_type(spark, tables_dir, release: str = LINKS, key_release: str = KEYS) -> DataFrame:
    """Distinct articles and compounds per publication type of the discussing article."""
    t = _t(spark, tables_dir)
    links = G.distinct_rows(P.link_triples(t, release).where(F.col("p") == vocab.CITO_DISCUSSES).select(
        strip_namespace(F.col("s"), vocab.REFERENCE_NS).alias("pmid"), "o"
    ))
    types = article_types(spark, tables_dir, key_release)
    joined = links.join(types, "pmid", "inner")
    counted = joined.groupBy("type").agg(
        F.count_distinct("pmid").cast("bigint").alias("articles"),
        F.count_distinct("o").cast("bigint").alias("compounds"),
    )
    return types.select("type").distinct().join(counted, "type", "left").select(
        "type", F.coalesce("articles", F.lit(0)).alias("articles"), F.coalesce("compounds", F.lit(0)).alias("compounds")
    )


# --- Turtle shards ---------------------------------------------------------

def turtle_lines(spark, tables_dir) -> DataFrame:
    """All Turtle line tables together: key shards, article-type shards and manifests."""
    t = _t(spark, tables_dir)
    return t.key_shard_lines.unionByName(t.reference_type_lines).unionByName(t.manifest_lines)


def file_prefixes(spark, tables_dir) -> DataFrame:
    """Prefix declarations of every Turtle file."""
    return TT.file_prefixes(turtle_lines(spark, tables_dir))


def scan_turtle(spark, tables_dir) -> DataFrame:
    """All Turtle files (key shards, article types, manifests) read as triples."""
    return TT.scan_turtle(turtle_lines(spark, tables_dir))


def quarantine_turtle_files(spark, tables_dir) -> DataFrame:
    """Turtle files that are not valid Turtle, with the first offending line."""
    return TT.quarantine_turtle_files(turtle_lines(spark, tables_dir))


def scan_regular_dump(spark, tables_dir) -> DataFrame:
    """Fast read of the article-type dumps (regular IRI-only Turtle)."""
    return TT.scan_regular_dump(_t(spark, tables_dir).reference_type_lines)


def scan_shards(spark, tables_dir, release: str | None = None) -> DataFrame:
    """Turtle triples of exactly the key shards the manifest of a release lists."""
    t = _t(spark, tables_dir)
    return P.scan_shards(t, P.key_release(t, release))


def shard_statistics(spark, tables_dir, release: str = KEYS,
                     predicates: Sequence[str] = vocab.DEFAULT_PAIR_PREDICATES) -> DataFrame:
    """Per listed shard: triples, key-to-compound triples, distinct keys and compounds."""
    triples = P.scan_shards(_t(spark, tables_dir), release)
    pair = F.col("p").isin(list(predicates))
    return triples.groupBy("file_path").agg(
        F.count(F.lit(1)).cast("bigint").alias("triples"),
        F.count(F.when(pair, F.lit(1))).cast("bigint").alias("pair_triples"),
        F.count_distinct(F.when(pair, F.col("s"))).cast("bigint").alias("keys"),
        F.count_distinct(F.when(pair, F.col("o"))).cast("bigint").alias("compounds"),
    )


def approx_distinct_keys_per_shard(spark, tables_dir) -> DataFrame:
    """Estimated distinct keys and compounds per key shard file (HyperLogLog++, 1% rsd)."""
    triples = TT.scan_turtle(_t(spark, tables_dir).key_shard_lines).where(
        F.col("p").isin(vocab.SIO_IS_ATTRIBUTE_OF, vocab.SIO_IS_ATTRIBUTE_OF_OLD)
    )
    return triples.groupBy("file_path").agg(
        F.approx_count_distinct("s", 0.01).cast("bigint").alias("keys"),
        F.approx_count_distinct("o", 0.01).cast("bigint").alias("compounds"),
        F.count(F.lit(1)).cast("bigint").alias("pair_triples"),
    )


def filter_predicate(spark, tables_dir, release: str = KEYS,
                     predicates: Sequence[str] = vocab.DEFAULT_PAIR_PREDICATES) -> DataFrame:
    """Listed shard triples whose predicate is one of ``predicates``."""
    triples = P.scan_shards(_t(spark, tables_dir), release)
    return G.filter_predicate(triples, predicates).select("file_path", "s", "p", "o")


def project_pairs(spark, tables_dir, release: str = KEYS) -> DataFrame:
    """(cid, inchikey) full-IRI pairs of the listed shards."""
    return P.shard_pairs(_t(spark, tables_dir), release).select("cid", "inchikey")


def union_shards(spark, tables_dir, release: str = KEYS) -> DataFrame:
    """Bag union of each listed shard's pairs, tagged with the shard path."""
    t = _t(spark, tables_dir)
    paths = [r["path"] for r in P.key_shard_paths(t, release).collect()]
    triples = G.filter_predicate(TT.scan_turtle(files_lines(t.key_shard_lines, paths)))
    parts = [triples.select(F.col("file_path").alias("shard"), F.col("o").alias("cid"), F.col("s").alias("inchikey"))] if paths else []
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("shard", "cid", "inchikey")])
    return G.union_shards(spark, parts, schema)


def duplicate_pairs_across_shards(spark, tables_dir, release: str = KEYS) -> DataFrame:
    """Key/compound pairs stated in two or more listed shards."""
    pairs = P.shard_pairs(_t(spark, tables_dir), release).select(
        "file_path",
        strip_namespace(F.col("cid"), vocab.COMPOUND_NS).alias("cid"),
        strip_namespace(F.col("inchikey"), vocab.INCHIKEY_NS).alias("inchikey"),
    )
    per_file = pairs.groupBy("cid", "inchikey", "file_path").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("cid", "inchikey")
        .agg(F.count(F.lit(1)).cast("bigint").alias("shards"), F.sum("n").cast("bigint").alias("occurrences"))
        .where(F.col("shards") >= 2)
    )


#: Articles with their types, the compounds they discuss and these compounds' keys.
DISCUSSED_WITH_KEY_AND_TYPE = (
    ("?article", vocab.CITO_DISCUSSES, "?compound"),
    ("?key", vocab.SIO_IS_ATTRIBUTE_OF, "?compound"),
    ("?article", vocab.RDF_TYPE, "?type"),
)


def query_triple_patterns(spark, tables_dir, patterns: Sequence[Pattern] = DISCUSSED_WITH_KEY_AND_TYPE,
                          returned: Sequence[str] = ("?article", "?compound", "?key", "?type"),
                          release: str = LINKS, key_release: str = KEYS) -> DataFrame:
    """Answers of a graph query over links, listed key shards and article types together."""
    t = _t(spark, tables_dir)
    constant = all(not is_variable(p) for _, p, _ in patterns)
    predicates = sorted({p for _, p, _ in patterns}) if constant else None
    types = [r["path"] for r in M.manifest_reference_shards(M.scan_manifest(t.manifest_lines, key_release), key_release).collect()]
    shards = P.scan_shards(t, key_release, predicates)
    graph = shards.unionByName(TT.scan_turtle(files_lines(t.reference_type_lines, types), predicates=predicates))
    return match_patterns(graph.unionByName(P.link_triples(t, release).drop("line_id")), patterns, returned)


# --- pairs of interest -----------------------------------------------------

def semi_join_interest(spark, tables_dir, release: str = LINKS, key_release: str = KEYS) -> DataFrame:
    """Full-IRI key pairs whose compound some article of the links release discusses."""
    t = _t(spark, tables_dir)
    interest = G.distinct_objects(P.link_triples(t, release))
    return G.semi_join_interest(P.shard_pairs(t, key_release).select("cid", "inchikey"), interest)


def strip_namespace_pairs(spark, tables_dir, release: str = LINKS, key_release: str = KEYS) -> DataFrame:
    """The semi-joined pairs with the compound and key namespaces deleted."""
    return G.strip_pair_namespaces(semi_join_interest(spark, tables_dir, release, key_release))


def extract_pairs(spark, tables_dir, release: str = LINKS, key_release: str = KEYS,
                  predicates: Sequence[str] = vocab.DEFAULT_PAIR_PREDICATES) -> DataFrame:
    """(cid, inchikey) for every compound an article of the links release discusses."""
    return P.extract_pairs(_t(spark, tables_dir), release, key_release, predicates)


def distinct_pairs(spark, tables_dir, release: str = LINKS, key_release: str = KEYS) -> DataFrame:
    """Distinct (cid, inchikey) of the extracted pairs."""
    return G.distinct_pairs(extract_pairs(spark, tables_dir, release, key_release))


def keys_to_lookup(spark, tables_dir, release: str = LINKS, key_release: str = KEYS) -> DataFrame:
    """Distinct keys to send to the service, with how many compounds each serves."""
    pairs = distinct_pairs(spark, tables_dir, release, key_release)
    return pairs.groupBy("inchikey").agg(F.count(F.lit(1)).cast("bigint").alias("compounds"))


def pairs_sharing_key(spark, tables_dir, release: str = LINKS, key_release: str = KEYS) -> DataFrame:
    """Keys shared by two or more discussed compounds, with the sorted compound list."""
    pairs = distinct_pairs(spark, tables_dir, release, key_release)
    grouped = pairs.groupBy("inchikey").agg(F.count(F.lit(1)).cast("bigint").alias("compounds"),
                                            F.sort_array(F.collect_list("cid")).alias("cids"))
    return grouped.where(F.col("compounds") >= 2)


def compounds_with_several_keys(spark, tables_dir, release: str = LINKS, key_release: str = KEYS) -> DataFrame:
    """Discussed compounds paired with two or more keys, with the sorted key list."""
    pairs = distinct_pairs(spark, tables_dir, release, key_release)
    grouped = pairs.groupBy("cid").agg(F.count(F.lit(1)).cast("bigint").alias("keys"),
                                       F.sort_array(F.collect_list("inchikey")).alias("inchikeys"))
    return grouped.where(F.col("keys") >= 2)


def discussed_compounds_without_key(spark, tables_dir, release: str = LINKS, key_release: str = KEYS) -> DataFrame:
    """Compounds of interest that no listed shard pairs with a key, with their article counts."""
    t = _t(spark, tables_dir)
    paired = P.shard_pairs(t, key_release).select("cid").distinct()
    return _article_counts(P.link_triples(t, release)).join(paired, "cid", "left_anti")


# --- lookups ---------------------------------------------------------------

def _outcomes(spark, tables_dir, release=LINKS, key_release=KEYS, policy=L.RetryPolicy()):
    t = _t(spark, tables_dir)
    keys = G.distinct_pairs(P.extract_pairs(t, release, key_release)).select("inchikey").distinct()
    return L.lookup_entities(keys, P.lookup_service(t), policy)


def lookup_entities(spark, tables_dir, release: str = LINKS, key_release: str = KEYS) -> DataFrame:
    """Final outcome of each distinct key of interest under the retry policy."""
    return _outcomes(spark, tables_dir, release, key_release)


def lookup_in_rounds(spark, tables_dir, release: str = LINKS, key_release: str = KEYS) -> DataFrame:
    """The lookups run as rounds of one attempt per unsettled key."""
    t = _t(spark, tables_dir)
    keys = G.distinct_pairs(P.extract_pairs(t, release, key_release)).select("inchikey").distinct()
    return L.lookup_in_rounds(keys, P.lookup_service(t), L.RetryPolicy())


def lookup_retry(spark, tables_dir, release: str = LINKS, key_release: str = KEYS) -> DataFrame:
    """Every request the retry policy makes per key, and what it gave."""
    t = _t(spark, tables_dir)
    return L.attempt_log(_outcomes(spark, tables_dir, release, key_release), P.lookup_service(t))


def lookup_cost(spark, tables_dir, release: str = LINKS, key_release: str = KEYS) -> DataFrame:
    """Keys, requests and pause time per final lookup status."""
    return L.lookup_cost(_outcomes(spark, tables_dir, release, key_release))


def drop_failed_lookups(spark, tables_dir, release: str = LINKS, key_release: str = KEYS) -> DataFrame:
    """Outcomes of the keys whose lookup finally succeeded."""
    return _outcomes(spark, tables_dir, release, key_release).where(F.col("status") == "ok")


def validate_responses(spark, tables_dir) -> DataFrame:
    """What each recorded service exchange can yield."""
    return L.validate_responses(_t(spark, tables_dir).lookup_responses)


def _valid_answers(t: P.Tables) -> DataFrame:
    answered = t.lookup_responses.where(F.col("http_status") == 200).select("exchange_id", "body")
    return with_json_validity(answered).where("valid")


def json_direct_parent_job(spark, tables_dir) -> DataFrame:
    """Direct class id of each valid recorded answer."""
    ok = _valid_answers(_t(spark, tables_dir))
    return ok.select(F.col("exchange_id").cast("bigint"), json_direct_parent(F.col("body")).alias("direct_parent"))


def json_alternative_parents_job(spark, tables_dir) -> DataFrame:
    """Alternative class ids of each valid recorded answer, all or nothing."""
    ok = _valid_answers(_t(spark, tables_dir))
    return ok.select(F.col("exchange_id").cast("bigint"),
                     json_alternative_parents(F.col("body")).alias("alternative_parents"))


# --- classification --------------------------------------------------------

def _classified(spark, tables_dir, release=LINKS, key_release=KEYS):
    t = _t(spark, tables_dir)
    return P.classify_release(t, release, key_release)


def _kept_classes(t: P.Tables, release=LINKS, key_release=KEYS) -> DataFrame:
    """Classified pairs for jobs that use direct and alternative classes: answers are read once, not for each kind."""
    return kept_table(P.classify_release(t, release, key_release)[2], scratch_path(t.spark, "classified"))


def classify_pairs(spark, tables_dir, release: str = LINKS, key_release: str = KEYS) -> DataFrame:
    """One classification per distinct pair whose key lookup succeeded."""
    return _classified(spark, tables_dir, release, key_release)[2]


def lookup_rejects(spark, tables_dir, release: str = LINKS, key_release: str = KEYS,
                   target: str | None = None) -> DataFrame:
    """Distinct pairs whose key lookup finally failed or found nothing, kept as Parquet at ``target``."""
    pairs, outcomes, _ = _classified(spark, tables_dir, release, key_release)
    return kept_table(C.lookup_rejects(pairs, outcomes), target or scratch_path(spark, "rejects"))


def split_direct(spark, tables_dir) -> DataFrame:
    """(cid, class_id) of classifications with a direct class."""
    return C.split_direct(classify_pairs(spark, tables_dir))


def split_alternatives(spark, tables_dir) -> DataFrame:
    """(cid, inchikey, class_ids) of classifications with an alternative list."""
    return C.split_alternatives(classify_pairs(spark, tables_dir))


def type_triples(spark, tables_dir) -> DataFrame:
    """One rdf:type triple per direct edge."""
    return G.type_triples(C.split_direct(classify_pairs(spark, tables_dir)))


def explode_type_triples(spark, tables_dir) -> DataFrame:
    """One rdf:type triple per alternative class."""
    return G.explode_type_triples(C.split_alternatives(classify_pairs(spark, tables_dir)))


def mint_compound_iri_job(spark, tables_dir) -> DataFrame:
    """Compound IRI of every classified compound."""
    cids = classify_pairs(spark, tables_dir).select("cid").distinct()
    return cids.select("cid", mint_compound_iri(F.col("cid")).alias("iri"))


def class_id_to_iri_job(spark, tables_dir) -> DataFrame:
    """Ontology IRI of every class id of the classification, direct or alternative."""
    c = _kept_classes(_t(spark, tables_dir))
    ids = c.select(F.col("direct_parent").alias("id")).unionByName(
        c.select(F.explode("alternative_parents").alias("id"))
    ).where(F.col("id").isNotNull()).distinct()
    return ids.select("id", class_id_to_iri(F.col("id")).alias("iri"))


def classify_all_keys(spark, tables_dir, release: str = KEYS,
                      predicates: Sequence[str] = vocab.DEFAULT_PAIR_PREDICATES, rejects: str | None = None) -> DataFrame:
    """Classify every key of the listed shards, without the literature filter.

    Pairs whose key lookup failed or found nothing are kept as Parquet at ``rejects``.
    """
    t = _t(spark, tables_dir)
    pairs = G.strip_pair_namespaces(P.shard_pairs(t, release, predicates).select("cid", "inchikey")).select(
        "cid", "inchikey"
    ).distinct()
    pairs = kept_table(pairs, scratch_path(spark, "pairs"))
    outcomes = L.lookup_entities(pairs.select("inchikey").distinct(), P.lookup_service(t))
    outcomes = kept_table(outcomes, scratch_path(spark, "outcomes"))
    kept_table(C.lookup_rejects(pairs, outcomes), rejects or scratch_path(spark, "rejects"))
    return C.classify_pairs(pairs, outcomes)


# --- release build and its reports ------------------------------------------

def build_release(spark, tables_dir, root: str | None = None, release: str | None = None,
                  key_release: str | None = None, started_at: dt.datetime = FIXED_START) -> DataFrame:
    """The whole job; returns the union of the two published graphs."""
    root = root or scratch_path(spark, "rdf")
    build = P.build_release(_t(spark, tables_dir), root, release, key_release, started_at=started_at)
    return build.graphs


def resume_build_after_stop(spark, tables_dir, root: str | None = None, run_id: str = "resumable",
                            release: str | None = None, key_release: str | None = None) -> DataFrame:
    """A release build that reuses the lookups kept by an earlier, stopped attempt of ``run_id``.

    Without ``root``, all attempts over the same tables folder share one under the checkpoint folder.
    """
    root = root or f"{checkpoint_root(spark)}/rdf-{hashlib.sha256(tables_dir.encode()).hexdigest()[:12]}"
    build = P.build_release(_t(spark, tables_dir), root, release, key_release, run_id=run_id,
                            started_at=FIXED_START)
    return build.graphs


def build_direct_parent_graph(spark, tables_dir, root: str | None = None) -> DataFrame:
    """The direct-class graph of the default release, as published."""
    g = build_release(spark, tables_dir, root)
    return g.where(F.col("graph") == vocab.DIRECT_GRAPH).select("s", "p", "o")


def build_alternative_parents_graph(spark, tables_dir, root: str | None = None) -> DataFrame:
    """The alternative-class graph of the default release, as published."""
    g = build_release(spark, tables_dir, root)
    return g.where(F.col("graph") == vocab.ALTERNATIVE_GRAPH).select("s", "p", "o")


def _graphs(spark, tables_dir, release: str = LINKS, key_release: str = KEYS) -> DataFrame:
    return P.class_graphs(_kept_classes(_t(spark, tables_dir), release, key_release))


def graph_counts(spark, tables_dir) -> DataFrame:
    """Triple, subject and class counts of each output graph."""
    return P.graph_counts(_graphs(spark, tables_dir))


def write_provenance(spark, tables_dir, root: str | None = None, started_at: dt.datetime = FIXED_START,
                     release: str = LINKS, key_release: str = KEYS) -> DataFrame:
    """Provenance of a build: writes ``root/prov/<job>-<release>.ttl`` and returns its rows.

    Rows: releases, start time, triple and subject counts per graph.
    """
    root = root or scratch_path(spark, "rdf")
    rows = P.provenance_rows(_graphs(spark, tables_dir, release, key_release), release, key_release, started_at)
    kept = f"{root}/prov/_rows-{release}"
    rows.write.mode("overwrite").parquet(kept)
    rows = spark.read.parquet(kept)
    out_dir = P.release_dir(root, release)
    W.write_ntriples(P.provenance_triples(rows, vocab.JOB_NAME, out_dir).coalesce(1),
                     f"{root}/prov/{vocab.JOB_NAME}-{release}.ttl")
    return rows


def class_frequencies(spark, tables_dir) -> DataFrame:
    """Distinct compounds per class IRI, as direct class and as alternative."""
    g = _graphs(spark, tables_dir)
    direct = F.when(F.col("graph") == vocab.DIRECT_GRAPH, F.col("s"))
    alt = F.when(F.col("graph") == vocab.ALTERNATIVE_GRAPH, F.col("s"))
    shares = 1 + g.count() // COMPARED_ROWS
    return G.distinct_rows(g.select("o", "s", "graph"), shares).groupBy(F.col("o").alias("class_iri")).agg(
        F.count(direct).cast("bigint").alias("direct_compounds"),
        F.count(alt).cast("bigint").alias("alternative_compounds"),
    )


def article_classes(spark, tables_dir, release: str = LINKS, t: P.Tables | None = None) -> DataFrame:
    """Direct classes of the compounds each article discusses, with compound counts."""
    t = t or _t(spark, tables_dir)
    links = P.keep_links(t, release).where(F.col("p") == vocab.CITO_DISCUSSES).select(
        F.col("s").alias("article"), F.col("o").alias("cid_iri")
    ).distinct()
    direct = P.class_graphs(_kept_classes(t)).where(F.col("graph") == vocab.DIRECT_GRAPH).select(
        F.col("s").alias("cid_iri"), F.col("o").alias("class_iri")
    ).distinct()
    joined = links.join(direct, "cid_iri", "inner")
    return joined.groupBy("article", "class_iri").agg(F.count(F.lit(1)).cast("bigint").alias("compounds"))


# --- writers ---------------------------------------------------------------

def write_ntriples(spark, tables_dir, target: str | None = None) -> DataFrame:
    """Write all link statements as N-Triples, then read them back as a triple bag."""
    target = target or scratch_path(spark, "ntriples")
    triples = P.link_triples(_t(spark, tables_dir), None)
    W.write_ntriples(triples, target)
    back = N.scan_ntriples(read_text_lines(spark, target))
    return back.select("s", "p", "o", "o_kind", "o_datatype", "o_lang")


def write_turtle(spark, tables_dir, target: str | None = None) -> DataFrame:
    """Write the build's graphs as Turtle, one folder per graph, then read them back."""
    target = target or scratch_path(spark, "turtle")
    graphs = _graphs(spark, tables_dir)
    W.write_turtle(graphs, target, graph_col="graph")
    lines = read_text_lines(spark, target)
    back = TT.scan_turtle(lines)
    graph = F.regexp_extract(F.col("file_path"), r"/graph=([^/]+)/", 1)
    return back.select(graph.alias("graph"), "s", "p", "o")


def write_text(spark, tables_dir, target: str | None = None, release: str = LINKS) -> DataFrame:
    """Write the raw link lines of a release as text, then read the lines back."""
    target = target or scratch_path(spark, "text")
    lines = release_lines(_t(spark, tables_dir).link_lines, vocab.LINKS_DATASET, release).select("line")
    W.write_text(lines, target)
    return spark.read.option("lineSep", "\n").text(target).select(F.col("value").alias("line"))
