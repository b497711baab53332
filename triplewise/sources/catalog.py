"""Release catalog over a recursive file listing.

A dataset directory holds one directory per release.  The listing is a table
``(path, size_bytes, modified)``; everything here is a filter, a grouping or a
top-1 per group over it, so it scales with the number of files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplewise import vocab


class MissingReleaseError(LookupError):
    """A dataset has no release with data, or a named release has no data file."""


def is_data_file(path: Column, size: Column) -> Column:
    """A non-empty file whose name does not start with '_' or '.'."""
    name = F.substring_index(path, "/", -1)
    return (size > 0) & ~name.startswith("_") & ~name.startswith(".")


def release_catalog(files: DataFrame, datasets: Sequence[str] = vocab.DEFAULT_DATASETS) -> DataFrame:
    """One row per (dataset, release) with data: files, bytes and newest modified time.

    A data file under ``d/r/...`` belongs to release ``r`` of dataset ``d``;
    files directly in ``d`` belong to no release.
    """
    dirs = [d.rstrip("/") for d in datasets]
    data = files.where(is_data_file(F.col("path"), F.col("size_bytes")))
    matches = F.filter(
        F.array(*[F.lit(d) for d in dirs]), lambda d: F.col("path").startswith(F.concat(d, F.lit("/")))
    )
    rows = data.select("path", "size_bytes", "modified", F.explode(matches).alias("dataset"))
    rest = F.expr("substring(path, length(dataset) + 2)")
    rows = rows.select("dataset", rest.alias("__rest"), "size_bytes", "modified").where(
        F.col("__rest").contains("/")
    )
    rows = rows.select(
        "dataset", F.substring_index("__rest", "/", 1).alias("release"), "size_bytes", "modified"
    ).where(F.col("release") != "")
    return rows.groupBy("dataset", "release").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.max("modified").alias("modified"),
    )


def latest_release(
    files: DataFrame,
    datasets: Sequence[str] = vocab.DEFAULT_DATASETS,
    explicit: Mapping[str, str] | None = None,
) -> DataFrame:
    """Each dataset's newest release by data-file modification time (ties: greatest name).

    A release named in ``explicit`` wins; it must hold a data file.
    Columns: dataset, release, modified.
    """
    catalog = release_catalog(files, datasets)
    newest = catalog.groupBy("dataset").agg(
        F.max(F.struct("modified", "release")).alias("__best")
    ).select("dataset", F.col("__best.release").alias("release"), F.col("__best.modified").alias("modified"))
    if not explicit:
        return newest
    pinned_pairs = [F.struct(F.lit(d.rstrip("/")).alias("d"), F.lit(r).alias("r")) for d, r in explicit.items()]
    chosen = catalog.where(
        F.exists(F.array(*pinned_pairs), lambda x: (x["d"] == F.col("dataset")) & (x["r"] == F.col("release")))
    ).select("dataset", "release", "modified")
    found = {row["dataset"] for row in chosen.select("dataset").collect()}
    missing = [f"{d.rstrip('/')}/{r}" for d, r in explicit.items() if d.rstrip("/") not in found]
    if missing:
        raise MissingReleaseError(f"no data file in release {', '.join(missing)}")
    pinned = [d.rstrip("/") for d in explicit]
    return newest.where(~F.col("dataset").isin(pinned)).unionByName(chosen)


def resolve_release(files: DataFrame, dataset: str, release: str | None = None) -> str:
    """The release to use for one dataset: ``release`` if given and present, else the newest."""
    explicit = {dataset: release} if release else None
    rows = latest_release(files, [dataset], explicit).where(F.col("dataset") == dataset.rstrip("/")).collect()
    if not rows:
        raise MissingReleaseError(f"no release with data under {dataset}")
    return rows[0]["release"]


def list_release_files(files: DataFrame, dataset: str, release: str, pattern: str) -> DataFrame:
    """Direct children of ``dataset/release`` whose whole path matches ``pattern`` (Java regex).

    A child is a data file directly in the release (is_dir false) or a
    directory holding data files below it (is_dir true).
    """
    base = f"{dataset.rstrip('/')}/{release}/"
    data = files.where(F.col("path").startswith(base) & is_data_file(F.col("path"), F.col("size_bytes")))
    rest = F.substring(F.col("path"), len(base) + 1, 1 << 30)
    child = data.select(
        F.concat(F.lit(base), F.substring_index(rest, "/", 1)).alias("path"),
        rest.contains("/").alias("is_dir"),
    )
    return (
        child.groupBy("path")
        .agg(F.max("is_dir").alias("is_dir"))
        .where(F.col("path").rlike(r"\A(?:" + pattern + r")\z"))
    )


# Reference SQL (DuckDB) of the catalog over the default dataset folders.
RELEASE_CATALOG_SQL = """
with data as (
  select path, size_bytes, modified from release_files
  where size_bytes > 0 and not regexp_matches(regexp_extract(path, '[^/]*$'), '^[_.]')
), ds(dataset) as (
  values ('/rdf/forum/DiseaseChem/PMID_CID'), ('/rdf/forum/DiseaseChem/ClassyFire'),
         ('/rdf/forum/DiseaseChem/MeSH_CID'), ('/rdf/pubchem/void'), ('/rdf/pubchem/inchikey'),
         ('/rdf/pubchem/reference'), ('/rdf/pubchem/compound')
), rel as (
  select dataset, substr(path, length(dataset) + 2) as rest, size_bytes, modified
  from data join ds on starts_with(path, dataset || '/')
)
select dataset, split_part(rest, '/', 1) as release, count(*)::bigint as files,
       sum(size_bytes)::bigint as bytes, max(modified)::timestamp as modified
from rel where contains(rest, '/') and split_part(rest, '/', 1) <> ''
group by 1, 2
"""

# Reference SQL (DuckDB): newest release per dataset, ties broken by the greatest name.
LATEST_RELEASE_SQL = (
    "with c as (" + RELEASE_CATALOG_SQL + ") "
    "select dataset, arg_max(release, (modified, release)) as release, max(modified) as modified "
    "from c group by dataset"
)

# Reference SQL (DuckDB): shard files directly in the 2025-06 key release.
LIST_KEY_SHARD_FILES_SQL = r"""
with data as (
  select path from release_files
  where size_bytes > 0 and not regexp_matches(regexp_extract(path, '[^/]*$'), '^[_.]')
    and starts_with(path, '/rdf/pubchem/inchikey/2025-06/')
), child as (
  select '/rdf/pubchem/inchikey/2025-06/' || split_part(substr(path, 31), '/', 1) as path,
         contains(substr(path, 31), '/') as is_dir
  from data
)
select path, bool_or(is_dir) as is_dir from child
where regexp_full_match(path, '.*/pc_inchikey2compound_[0-9]+\.ttl')
group by path
"""
