"""VoID manifests: which dump files a release consists of."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplewise import vocab
from triplewise.functions.terms import dump_url_to_name, expand_curie
from triplewise.sources.catalog import is_data_file
from triplewise.sources.turtle import scan_turtle


class MissingManifestError(FileNotFoundError):
    """The manifest of a release is absent."""


class EmptyShardListError(ValueError):
    """A manifest lists no shard of the wanted kind."""


def manifest_path(release: str, dataset: str = vocab.VOID_DATASET) -> str:
    return f"{dataset.rstrip('/')}/{release}/void.ttl"


def scan_manifest(manifest_lines: DataFrame, release: str, dataset: str = vocab.VOID_DATASET,
                  check: bool = True) -> DataFrame:
    """The manifest of ``release`` as a triple table (s, p, o, o_kind, o_datatype, o_lang).

    With ``check``, a release without a manifest file is an error naming the path.
    """
    path = manifest_path(release, dataset)
    lines = manifest_lines.where(F.col("file_path") == path)
    if check and not lines.limit(1).collect():
        raise MissingManifestError(f"manifest not found: {path}")
    return scan_turtle(lines).drop("file_path")


def match_pattern(triples: DataFrame, subject: str, predicate: str) -> DataFrame:
    """Bind the object of the pattern ``<subject> <predicate> ?o``; a repeated triple binds once."""
    return (
        triples.where((F.col("s") == subject) & (F.col("p") == predicate))
        .select("o", "o_kind")
        .distinct()
    )


def dump_urls(manifest: DataFrame) -> DataFrame:
    """Distinct dump URLs of a manifest with their local file names."""
    return (
        manifest.where((F.col("p") == vocab.VOID_DATA_DUMP) & (F.col("o_kind") == "iri"))
        .select(F.col("o").alias("url"))
        .distinct()
        .select("url", dump_url_to_name(F.col("url")).alias("name"))
    )


def manifest_shards(manifest: DataFrame, release: str, subject: str, marker: str, shard_dir: str) -> DataFrame:
    """(url, path) of the dumps listed under ``subject`` whose URL contains ``marker``."""
    base = f"{shard_dir.rstrip('/')}/{release}/"
    return (
        match_pattern(manifest, subject, vocab.VOID_DATA_DUMP)
        .where((F.col("o_kind") == "iri") & F.col("o").contains(marker))
        .select(F.col("o").alias("url"))
        .select("url", F.concat(F.lit(base), dump_url_to_name(F.col("url"))).alias("path"))
    )


def manifest_key_shards(manifest: DataFrame, release: str) -> DataFrame:
    """Local paths of the key-to-compound shards the manifest lists."""
    return manifest_shards(manifest, release, vocab.MANIFEST_INCHIKEY, vocab.KEY_SHARD_MARKER,
                           vocab.INCHIKEY_DATASET)


def manifest_reference_shards(manifest: DataFrame, release: str) -> DataFrame:
    """Local paths of the article-type shards the manifest lists."""
    return manifest_shards(manifest, release, vocab.MANIFEST_REFERENCE, vocab.REFERENCE_SHARD_MARKER,
                           vocab.REFERENCE_DATASET)


def check_manifest_shards(listed: DataFrame, files: DataFrame, release: str,
                          shard_dir: str = vocab.INCHIKEY_DATASET,
                          marker: str = vocab.KEY_SHARD_MARKER) -> DataFrame:
    """Compare listed shard paths with shard files on disk: state ok, missing or unlisted."""
    base = f"{shard_dir.rstrip('/')}/{release}/"
    on_disk = files.where(
        F.col("path").startswith(base)
        & F.substring_index(F.col("path"), "/", -1).startswith(marker)
        & is_data_file(F.col("path"), F.col("size_bytes"))
    ).select("path", F.lit(True).alias("__disk"))
    lst = listed.select("path").distinct().select("path", F.lit(True).alias("__listed"))
    both = lst.join(on_disk, "path", "full_outer")
    return both.select(
        "path",
        F.when(F.col("__listed") & F.col("__disk"), "ok")
        .when(F.col("__listed"), "missing")
        .otherwise("unlisted")
        .alias("state"),
    )


# A prefixed name used as a whole token: label (possibly empty), ':', non-empty local part.
_CURIE_TOKEN = r"\A([A-Za-z][A-Za-z0-9_.\-]*)?:([A-Za-z0-9_][A-Za-z0-9_.:\-]*)\z"


def expand_manifest_curies(manifest_lines: DataFrame, prefixes=None) -> DataFrame:
    """Every distinct prefixed name used as a whole token of a manifest, expanded.

    Tokens are white-space separated, outside IRIs, literals and comments, and
    declaration lines are skipped.  Columns: name, prefix, local, iri.
    """
    prefixes = vocab.MANIFEST_PREFIXES if prefixes is None else prefixes
    line = F.col("line")
    body = manifest_lines.where(~line.rlike(r"\A\s*(?:@prefix|@base|(?i:PREFIX|BASE)\s)"))
    cleaned = F.regexp_replace(line, r"<[^>]*>|\"(?:[^\"\\]|\\.)*\"\S*|'(?:[^'\\]|\\.)*'\S*|#.*$", " ")
    tokens = body.select(F.explode(F.split(F.trim(cleaned), r"\s+")).alias("name"))
    names = tokens.where(F.col("name").rlike(_CURIE_TOKEN)).distinct()
    prefix = F.substring_index(F.col("name"), ":", 1)
    local = F.expr("substring(name, length(substring_index(name, ':', 1)) + 2)")
    return names.select("name", prefix.alias("prefix"), local.alias("local")).select(
        "name", "prefix", "local", expand_curie(F.col("prefix"), F.col("local"), prefixes).alias("iri")
    )


# Reference SQL (DuckDB): prefixed names used as whole tokens of the manifests, expanded.
EXPAND_CURIE_SQL = r"""
with body as (
  select line from manifest_lines
  where not regexp_matches(line, '^\s*(@prefix|@base|(?i:PREFIX|BASE)\s)')
), cleaned as (
  select regexp_replace(line, '<[^>]*>|"(?:[^"\\]|\\.)*"\S*|''(?:[^''\\]|\\.)*''\S*|#.*$', ' ', 'g') as text from body
), tokens as (
  select distinct unnest(regexp_split_to_array(trim(text), '\s+')) as name from cleaned
)
select name, split_part(name, ':', 1) as prefix, substr(name, strpos(name, ':') + 1) as local,
       case split_part(name, ':', 1)
         when '' then 'http://rdf.ncbi.nlm.nih.gov/pubchem/void.ttl#'
         when 'void' then 'http://rdfs.org/ns/void#'
         else '' end || substr(name, strpos(name, ':') + 1) as iri
from tokens
where regexp_full_match(name, '([A-Za-z][A-Za-z0-9_.\-]*)?:([A-Za-z0-9_][A-Za-z0-9_.:\-]*)')
"""
