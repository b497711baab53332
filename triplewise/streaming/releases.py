"""Streaming watch of the file listing: each dataset's newest release as files appear."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplewise import vocab
from triplewise.sources.catalog import is_data_file

FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified", T.TimestampType()),
    ]
)


def listing_stream(spark: SparkSession, path: str) -> DataFrame:
    """A stream of file-listing rows from Parquet files arriving at ``path``: a folder, a file or a pattern of either."""
    return spark.readStream.schema(FILES_SCHEMA).parquet(path)


def newest_releases(files: DataFrame, datasets: Sequence[str] = vocab.DEFAULT_DATASETS) -> DataFrame:
    """Streaming aggregation: per dataset, the release with the newest data file (ties: name)."""
    dirs = [d.rstrip("/") for d in datasets]
    data = files.where(is_data_file(F.col("path"), F.col("size_bytes")))
    matches = F.filter(F.array(*[F.lit(d) for d in dirs]), lambda d: F.col("path").startswith(F.concat(d, F.lit("/"))))
    rows = data.select("path", "modified", F.explode(matches).alias("dataset"))
    rest = F.expr("substring(path, length(dataset) + 2)")
    rows = rows.select("dataset", rest.alias("__rest"), "modified").where(F.col("__rest").contains("/"))
    rows = rows.select("dataset", F.substring_index("__rest", "/", 1).alias("release"), "modified").where(
        F.col("release") != ""
    )
    return rows.groupBy("dataset").agg(F.max(F.struct("modified", "release")).alias("__best")).select(
        "dataset", F.col("__best.release").alias("release"), F.col("__best.modified").alias("modified")
    )


def run_release_watch(latest: DataFrame, sink: str, checkpoint: str) -> None:
    """Keep the complete answer in ``sink/batch=<id>`` after every micro-batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    q = (
        latest.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def latest_answer(spark: SparkSession, sink: str) -> DataFrame:
    """The answer after the last completed micro-batch."""
    df = spark.read.parquet(sink)
    last = df.agg(F.max("batch")).collect()[0][0]
    return df.where(F.col("batch") == last).drop("batch")
