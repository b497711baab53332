"""The prefix tree of conversations: which begin alike, how far, and what sharing the beginnings saves.

The tree is peeled from its deepest turns upwards.  At each depth the conversations that
end there join the nodes left over from below; equal beginnings become one node, which
loses its last turn and is grouped anew one level up.  So nodes are found and summed up in
the same pass.  Branches of up to ``most`` different conversations are peeled by one task
each.  What is above them is peeled the same way in a next round, in which every branch
has become part of a single row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplewise.session import kept_table, scratch_path

#: Key of the node without turns, where all conversations begin.
ROOT = hashlib.md5(b"").digest()
#: Heavy nodes that are sent to all tasks at most; more are joined by a shuffle.
MOST_SENT = 100_000
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_PATH = "path array<binary>, words array<long>"
_PEELED = f"{NODE}, key binary, {_PATH}"
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _in_batches(rows: Iterator[tuple], types: pa.Schema, most: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about ``most`` turns; the last column holds lists of turns."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1]) + 1
        if size >= most:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types.types)], schema=types)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types.types)], schema=types)


_TURNS = [("path", pa.list_(pa.binary())), ("words", pa.list_(pa.int64()))]
_PATHS = pa.schema([("conv_id", pa.int64()), *_TURNS])
_ENDS = pa.schema([("n", pa.int64()), ("first", pa.int64()), ("ends", pa.string()), *_TURNS])


def paths(turns: DataFrame) -> DataFrame:
    """One row per conversation: the key of every beginning of it, the empty one first, and the words of each turn.

    A key is a hash of all turns up to there.  One conversation is read by one task, turn by turn.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            current, path, words = None, [], []
            for conv_id, digest, n in _rows(batches):
                if conv_id != current:
                    if path:
                        yield current, path, words
                    current, path, words = conv_id, [ROOT], [0]
                if digest is not None:
                    path.append(hashlib.md5(path[-1] + digest).digest())
                    words.append(n)
            if path:
                yield current, path, words

        return _in_batches(found(), _PATHS)

    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.when(F.col("is_turn"), F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", role, text)
    return ordered.select("conv_id", digest.alias("digest"), words.alias("words")).mapInArrow(run, f"conv_id long, {_PATH}")


def endings(conversations: DataFrame) -> DataFrame:
    """One row per different conversation: how many there are, the smallest id and a hash of all ids in order.

    The ids are hashed as they stream by in order, so any number of copies takes little memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            current = None
            for conv_id, path, words in _rows(batches):
                if current is None or path[-1] != current[1][-1]:
                    if current:
                        yield n, current[0], ids.hexdigest(), *current[1:]
                    current, n, ids = (conv_id, path, words), 0, hashlib.sha256()
                ids.update(b"%s%d" % (b"," if n else b"", conv_id))
                n += 1
            if current:
                yield n, current[0], ids.hexdigest(), *current[1:]

        return _in_batches(found(), _ENDS)

    last = F.element_at("path", -1)
    ordered = conversations.repartition(last).sortWithinPartitions(last, "conv_id").select("conv_id", "path", "words")
    return ordered.mapInArrow(run, f"n long, first long, ends string, {_PATH}")


def _peel(branch: pa.Table) -> pa.Table:
    """All nodes of one branch, down to its top at depth ``floor``.

    The top also gives its ``path`` and ``words`` without itself, as it has yet to join its parent.
    """
    rows = branch.to_pylist()
    floor, above, words_above = rows[0]["floor"], rows[0]["above"], rows[0]["words_above"]
    ended: dict[int, list[dict]] = {}
    for row in rows:
        ended.setdefault(len(row["path"]) - 1, []).append(row)
    done: list[dict] = []
    below: list[dict] = []
    for depth in range(max(ended), -1, -1):
        level: dict[bytes, dict] = {}
        for part in ended.get(depth, []) + [
            {"path": b["path"], "words": b["words"], "n": b["n"], "first": b["first"], "children": 1, "leaves": b["leaves"],
             "saved": b["saved"], "ends": None} for b in below
        ]:
            node = level.setdefault(part["path"][depth], part)
            if node is not part:
                for c in ("n", "children", "leaves", "saved"):
                    node[c] += part[c]
                node["first"], node["ends"] = min(node["first"], part["first"]), node["ends"] or part["ends"]
        for child in below:
            child["parent"] = level[child["path"][depth]]["first"]
        for key, node in level.items():
            node |= {"key": key, "depth": floor + depth, "parent": None, "leaves": node["leaves"] if node["children"] else 1,
                     "saved": node["saved"] + (node["n"] - 1) * node["words"][depth]}
        below = list(level.values())
        done += below
    top = below[0]
    names = {"conv_id": "first", "depth": "depth", "parent_conv_id": "parent", "n_convs": "n", "n_children": "children",
             "n_leaves": "leaves", "saved_tokens": "saved", "key": "key"}
    columns = {c: pa.array([d[k] for d in done], pa.binary() if c == "key" else pa.int64()) for c, k in names.items()}
    columns["ends_sha256"] = pa.array([d["ends"] or _NO_ENDS for d in done])
    columns["path"] = pa.array([above if d is top else None for d in done], pa.list_(pa.binary()))
    columns["words"] = pa.array([words_above if d is top else None for d in done], pa.list_(pa.int64()))
    return pa.table(columns).select([c.split()[0] for c in _PEELED.split(", ")])


def _with_floor(parts: DataFrame, most: int) -> DataFrame:
    """Adds ``floor``: how many beginnings of a row, from the empty one on, have more than ``most`` rows below them."""
    keys = parts.select(F.element_at("path", -1).alias("own"), F.explode("path").alias("key"))
    heavy = kept_table(keys.groupBy("key").count().where(F.col("count") > most).select("key"), scratch_path(parts.sparkSession, "heavy"))
    if heavy.count() <= MOST_SENT:
        heavy = F.broadcast(heavy)
    floors = keys.join(heavy, "key", "left_semi").groupBy("own").agg(F.count("key").cast("int").alias("floor"))
    return parts.join(floors, F.element_at("path", -1) == F.col("own"), "left").withColumn("floor", F.coalesce("floor", F.lit(0))).drop("own")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, most: int = 4096) -> DataFrame:
    """All nodes of the prefix tree of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, null first, then by role and text; a repeated row is a turn of its own.
    A null role or text is an empty one.  ``conversations`` (``conv_id``) may name some without turns.  Rows
    without ``conv_id`` belong to no conversation and are left out.

    Per node: its smallest member ``conv_id``, ``depth`` in turns, the parent's smallest member, members,
    children, childless nodes below (or itself), the words that need not be read again below it and in its own last
    turn, and a hash of the ids of the conversations that end with it.  No conversation gives no node.
    """
    spark = turns.sparkSession
    own = turns.select(F.col("conv_id").cast("long"), F.lit(True).alias("is_turn"), "turn", "role", "text")
    named = (turns if conversations is None else conversations).select(F.col("conv_id").cast("long")).distinct()
    none = [F.lit(None).cast(own.schema[c].dataType).alias(c) for c in ("turn", "role", "text")]
    members = own.unionByName(named.select("conv_id", F.lit(False).alias("is_turn"), *none)).where(F.col("conv_id").isNotNull())
    zero = [F.lit(0).cast("long").alias(c) for c in ("children", "leaves", "saved")]
    parts = kept_table(endings(paths(members)).select("*", *zero), scratch_path(spark, "endings"))
    rounds: list[DataFrame] = []
    while not parts.isEmpty():
        marked = kept_table(_with_floor(parts, most), scratch_path(spark, "marked"))
        below = lambda c: F.slice(c, F.col("floor") + 1, F.size("path") - F.col("floor"))
        branches = marked.where(F.size("path") > F.col("floor")).select(
            F.get("path", F.col("floor")).alias("top"), "floor", below("path").alias("path"), below("words").alias("words"),
            F.slice("path", F.lit(1), F.col("floor")).alias("above"), F.slice("words", F.lit(1), F.col("floor")).alias("words_above"),
            "n", "first", "children", "leaves", "saved", "ends")
        peeled = kept_table(branches.groupBy("top").applyInArrow(_peel, _PEELED), scratch_path(spark, "peeled"))
        rounds.append(peeled)
        tops = peeled.where(F.size("path") > 0).select(
            F.col("n_convs").alias("n"), F.col("conv_id").alias("first"), F.lit(None).cast("string").alias("ends"), "path", "words",
            F.lit(1).cast("long").alias("children"), F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved"))
        joined = tops.unionByName(marked.where(F.size("path") == F.col("floor")).drop("floor"))
        parts = joined.groupBy(F.element_at("path", -1).alias("key")).agg(
            *(F.sum(c).alias(c) for c in ("n", "children", "leaves", "saved")), F.min("first").alias("first"),
            F.max("ends").alias("ends"), F.first("path").alias("path"), F.first("words").alias("words")).drop("key")
        parts = kept_table(parts, scratch_path(spark, "above"))
    names = [c.split()[0] for c in NODE.split(", ")]
    nodes = spark.createDataFrame([], NODE)
    for i, peeled in enumerate(rounds):
        is_top = F.coalesce(F.size("path") > 0, F.lit(False))
        nodes = nodes.unionByName(peeled.where(~is_top).select(names))
        if i + 1 < len(rounds):  # the parent of a branch is a node of a later round
            later = rounds[i + 1].select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
            for more in rounds[i + 2 :]:
                later = later.unionByName(more.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found")))
            tops = peeled.where(is_top).withColumn("parent_key", F.element_at("path", -1)).join(later, "parent_key")
            nodes = nodes.unionByName(tops.withColumn("parent_conv_id", F.col("found")).select(names))
    return nodes
