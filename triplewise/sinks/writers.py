"""Distributed writers for triple tables.

Every part file is valid alone: N-Triples is one statement per line, and the
Turtle writer uses full IRIs and groups objects of one (subject, predicate)
into a single statement, so no part needs a header from another.  A very long
list of objects becomes several statements, each written by its own task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplewise.functions.terms import nt_line, render_nt, subject_kind


def ntriples_lines(triples: DataFrame) -> DataFrame:
    """One N-Triples line per row (column ``value``)."""
    cols = set(triples.columns)
    o_kind = F.col("o_kind") if "o_kind" in cols else F.lit("iri")
    o_dt = F.col("o_datatype") if "o_datatype" in cols else F.lit(None).cast("string")
    o_lang = F.col("o_lang") if "o_lang" in cols else F.lit(None).cast("string")
    return triples.select(
        nt_line(F.col("s"), subject_kind(F.col("s")), F.col("p"), F.col("o"), o_kind, o_dt, o_lang).alias("value")
    )


def write_ntriples(triples: DataFrame, path: str) -> None:
    """Write ``triples`` as N-Triples text files under ``path``, replacing its content."""
    ntriples_lines(triples).write.mode("overwrite").option("lineSep", "\n").text(path)


def write_text(values: DataFrame, path: str, column: str | None = None) -> None:
    """Write one string column as UTF-8 lines under ``path``, creating or replacing it."""
    col = column or values.columns[0]
    values.select(F.col(col).alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path)


#: Objects of one statement from which on it is written as several.
MOST_OBJECTS = 500_000


def turtle_lines(triples: DataFrame, group_cols: tuple[str, ...] = (), most_objects: int = MOST_OBJECTS) -> DataFrame:
    """Turtle with one statement per (group..., s, p), one object a line: ``<s> <p> o1 ,``, ``o2 .``.

    The lines of a statement stand together and in order in one partition.  A subject and
    predicate with over ``most_objects`` objects get one statement for each share of about so many,
    so that no task sorts them all.
    """
    cols = set(triples.columns)
    o_kind = F.col("o_kind") if "o_kind" in cols else F.lit("iri")
    o_dt = F.col("o_datatype") if "o_datatype" in cols else F.lit(None).cast("string")
    o_lang = F.col("o_lang") if "o_lang" in cols else F.lit(None).cast("string")
    keys = [*group_cols, "s", "p"]
    terms = triples.select(*keys, render_nt(F.col("o"), o_kind, o_dt, o_lang).alias("__o"))
    shares = terms.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / most_objects).alias("__shares")).where(F.col("__shares") > 1)
    share = F.coalesce(F.pmod(F.xxhash64("__o"), F.col("__shares")), F.lit(0)).alias("__share")
    # Without this shuffle Spark would leave all shares of a statement where the join put them together.
    terms = terms.join(shares, keys, "left").select(*keys, "__o", share).repartition(*keys, "__share")
    in_order = Window.partitionBy(*keys, "__share").orderBy("__o")
    placed = terms.select(*keys, "__o", F.row_number().over(in_order).alias("__n"), F.lead("__o").over(in_order).isNull().alias("__last"))
    subject = F.concat(render_nt(F.col("s"), subject_kind(F.col("s"))), F.lit(" "), render_nt(F.col("p"), F.lit("iri")), F.lit(" "))
    return placed.select(
        *group_cols,
        F.concat(
            F.when(F.col("__n") == 1, subject).otherwise(F.lit("\t\t")), F.col("__o"), F.when(F.col("__last"), " .").otherwise(" ,")
        ).alias("value"),
    )


def write_turtle(triples: DataFrame, path: str, graph_col: str | None = None) -> None:
    """Write Turtle under ``path`` (one sub-directory per graph when ``graph_col`` is set)."""
    if graph_col:
        stmts = turtle_lines(triples, (graph_col,))
        stmts.write.mode("overwrite").partitionBy(graph_col).option("lineSep", "\n").text(path)
    else:
        turtle_lines(triples).write.mode("overwrite").option("lineSep", "\n").text(path)
