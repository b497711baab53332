"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplewise.session import kept_table, scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node that is not its own root.

    ``links`` has the columns ``a`` and ``b`` of type long.  In every pass each node
    points to its smallest neighbour, pointers are followed one step, and links are
    drawn anew between what nodes point to; a star collapses in one pass and a chain
    shrinks by more than half.  Each pass is written to the shared scratch folder.
    """
    spark = links.sparkSession
    links = kept_table(links.where("a <> b").distinct(), scratch_path(spark, "links"))
    roots: DataFrame | None = None
    while not links.isEmpty():
        both = links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(links.select("b", "a"))
        nearest = both.groupBy("node").agg(F.min("near").alias("to")).select("node", F.least("node", "to").alias("to"))
        # The smallest of a neighbourhood points to itself, so following pointers ends there.
        ahead = nearest.select(F.col("node").alias("to"), F.col("to").alias("next"))
        pointers = kept_table(nearest.join(ahead, "to").select("node", F.col("next").alias("root")), scratch_path(spark, "pointers"))
        moved = (
            links.join(pointers.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
            .join(pointers.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
            .where("ra <> rb").select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct()
        )
        links = kept_table(moved, scratch_path(spark, "links"))
        if roots is None:
            roots = pointers
        else:
            later = pointers.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = roots.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
            roots = kept_table(roots, scratch_path(spark, "roots"))
    if roots is None:
        return spark.createDataFrame([], "node long, root long")
    return roots.where("node <> root")
