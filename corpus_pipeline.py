"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplewise.llm.language_id import keep_identified
from triplewise.llm.packing import pack_rows
from triplewise.llm.quality_rules import keep_good
from triplewise.llm.simhash import keep_one_of_each_group
from triplewise.session import kept_table, read_table, scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return keep_identified(spark, docs, sf_dir)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(spark, docs, sf_dir)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into token sequences."""
    return pack_rows(docs)


STAGES = [
    ("identify_language", identify_language),
    ("filter_quality", filter_quality),
    ("remove_near_duplicates", remove_near_duplicates),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again as the next stage's input."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept_table(stage(spark, docs, sf_dir), scratch_path(spark, name))
    return docs
