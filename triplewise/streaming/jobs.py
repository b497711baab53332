"""Runnable streaming jobs over a folder of input tables.

The line tables and the file listing are read as file streams; each job drains
what is available, keeps its progress in a checkpoint under the session's
checkpoint folder, and returns the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplewise.operators.lookup import RecordedService
from triplewise.plans import pipeline as P
from triplewise.session import kept_table, read_table, scratch_path
from triplewise.streaming import pairs as S
from triplewise.streaming import releases as R

LINKS = "2025-05"
KEYS = "2025-06"


def _key_pairs(spark: SparkSession, tables_dir: str, key_release: str) -> DataFrame:
    """Distinct key pairs, read from the shards once for all micro-batches."""
    pairs = P.shard_pairs(P.Tables(spark, tables_dir), key_release).select("cid", "inchikey").distinct()
    return kept_table(pairs, scratch_path(spark, "key-pairs"))


def stream_extract_pairs(spark: SparkSession, tables_dir: str, release: str = LINKS,
                         key_release: str = KEYS, work_dir: str | None = None) -> DataFrame:
    """Pairs of interest kept up to date while link files stream in."""
    work_dir = work_dir or scratch_path(spark, "stream-pairs")
    lines = S.link_line_stream(spark, f"{tables_dir}/link_lines*.parquet")
    pairs = S.new_pairs(lines, _key_pairs(spark, tables_dir, key_release), release)
    S.run_pair_stream(pairs, f"{work_dir}/pairs", f"{work_dir}/checkpoint")
    return spark.read.parquet(f"{work_dir}/pairs").select("cid", "inchikey")


def stream_classify_pairs(spark: SparkSession, tables_dir: str, release: str = LINKS,
                          key_release: str = KEYS, work_dir: str | None = None) -> DataFrame:
    """Classification of newly discussed compounds as link files stream in."""
    work_dir = work_dir or scratch_path(spark, "stream-classify")
    lines = S.link_line_stream(spark, f"{tables_dir}/link_lines*.parquet")
    pairs = S.new_pairs(lines, _key_pairs(spark, tables_dir, key_release), release)
    service = RecordedService(read_table(spark, tables_dir, "lookup_responses"))
    S.run_classify_stream(pairs, service, f"{work_dir}/state", f"{work_dir}/checkpoint")
    return S.classified_so_far(spark, f"{work_dir}/state")


def stream_new_releases(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each dataset's newest release, maintained from a stream of the file listing."""
    work_dir = work_dir or scratch_path(spark, "stream-releases")
    files = R.listing_stream(spark, f"{tables_dir}/release_files*.parquet")
    R.run_release_watch(R.newest_releases(files), f"{work_dir}/latest", f"{work_dir}/checkpoint")
    return R.latest_answer(spark, f"{work_dir}/latest")
