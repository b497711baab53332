"""Lookup outcomes kept by the batches of a stream, in buckets of keys.

A batch reads only the buckets of its own keys.  After every ``MERGE_AFTER`` batches all
outcomes are written together once, so the number of files to open stays small however long
the stream runs.  A folder counts only once its write has finished, and a repeated batch
replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplewise.session import complete_batches

BUCKETS = 64
MERGE_AFTER = 20


def _bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


class SettledKeys:
    """The outcomes below ``folder``, as batch ``batch_id`` finds them."""

    def __init__(self, spark: SparkSession, folder: str, batch_id: int):
        self.spark, self.folder, self.batch_id = spark, folder, batch_id
        kept: dict[str, dict[int, str]] = {"before": {}, "batch": {}}
        for path in complete_batches(spark, folder):
            kind, number = path.rsplit("=", 1)[-1].split("-")
            kept[kind][int(number)] = path
        merged = max((n for n in kept["before"] if n <= batch_id), default=None)
        self.later = [path for n, path in kept["batch"].items() if (merged or 0) <= n < batch_id]
        self.paths = self.later + ([] if merged is None else [kept["before"][merged]])

    def of(self, keys: DataFrame) -> DataFrame | None:
        """Outcomes of the buckets that ``keys`` fall in; None if no earlier batch left any."""
        if not self.paths:
            return None
        buckets = [r[0] for r in keys.select(_bucket(F.col("inchikey"))).distinct().collect()]
        return self._read().where(F.col("bucket").isin(buckets)).drop("bucket")

    def _read(self) -> DataFrame:
        return self.spark.read.option("basePath", self.folder).parquet(*self.paths).drop("of")

    def add(self, outcomes: DataFrame) -> DataFrame:
        """Keep the outcomes of this batch, and merge the earlier ones if they have become many; returns those of this batch."""
        if len(self.later) >= MERGE_AFTER:
            earlier = self._read().repartition(BUCKETS, "bucket")
            earlier.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.folder}/of=before-{self.batch_id}")
        path = f"{self.folder}/of=batch-{self.batch_id}"
        bucketed = outcomes.withColumn("bucket", _bucket(F.col("inchikey")))
        bucketed.write.mode("overwrite").partitionBy("bucket").parquet(path)
        return self.spark.read.schema(bucketed.schema).parquet(path).drop("bucket")
