"""The line table: text files as a line reader sees them.

Schema ``(line_id bigint, file_path string, line_no bigint, line string)``; one
row per physical line, ``line`` without its line feed.  Scanners take this
table, so dumps can come from Parquet snapshots or straight from text files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def under(col, prefix: str):
    """Rows whose path lies under directory ``prefix`` (pushed to Parquet)."""
    return col.startswith(prefix.rstrip("/") + "/")


def release_lines(lines: DataFrame, dataset_dir: str, release: str | None) -> DataFrame:
    """Lines of one release of a dataset, or all lines, wherever their file lies, when ``release`` is None."""
    if release is None:
        return lines
    return lines.where(under(F.col("file_path"), f"{dataset_dir.rstrip('/')}/{release}"))


def files_lines(lines: DataFrame, paths: DataFrame | Sequence[str] | None) -> DataFrame:
    """Lines of the listed files only (a semi-join, or an IN filter for a short list)."""
    if paths is None:
        return lines
    if isinstance(paths, DataFrame):
        return lines.join(paths.select(F.col(paths.columns[0]).alias("file_path")).distinct(),
                          "file_path", "left_semi")
    return lines.where(F.col("file_path").isin(list(paths)))


def read_text_lines(spark: SparkSession, paths: Sequence[str] | str, named: Callable[[Column], Column] | None = None) -> DataFrame:
    """Read text files into the line table, numbering lines within each file.

    Files are split as usual, so no file is read whole by one task.  A first pass only counts the lines
    of each split; a line's number follows from its place in its split, so lines are never shuffled.
    ``named`` turns the path of a file into the one to show; it is worked out once for each split.
    """
    raw = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file", "block").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("lines"))
    whole = Window.partitionBy("file")
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Taken from the window, as a filter by a path would else be moved to the lines and decode it for each.
    path = F.url_decode(F.replace(F.max("file").over(whole), F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(path, "^file:(//)?", "")
    splits = splits.select(
        "file", "block", (named(path) if named else path).alias("file_path"),
        (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"),
    )
    numbered = raw.join(F.broadcast(splits), ["file", "block"]).withColumn("line_no", F.col("pos") + F.col("shift"))
    return numbered.select(F.xxhash64("file_path", "line_no").alias("line_id"), "file_path", "line_no", "line")
