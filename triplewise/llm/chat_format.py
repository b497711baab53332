"""Conversations rendered once for every speaker, who then is the assistant to learn from.

The other speakers appear as named users.  Each rendering carries the character
spans that the speaker wrote, the only ones that training should count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplewise.operators.ordered import running_sum
from triplewise.session import read_table

#: Marks around a turn: role line, text, end.
OPEN, CLOSE = "<|start|>", "<|end|>\n"
#: Roles that set the scene; they are shown as they are and never learned from.
CONTEXT_ROLES = ("system",)
#: Turns rendered together.  The texts of a conversation's blocks, joined in order, are the whole conversation.
BLOCK_TURNS = 1024


def blocks(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """``conv_id``, ``block`` and its ordered ``turns``; a row repeated exactly is one turn.

    Turns are ordered by ``turn``, null last, then by role and text.  They are numbered in shares of their
    conversation, so that no task sorts or holds a very long one.
    """
    rows = turns.select("conv_id", F.col("turn").isNull().alias("last"), "turn", "role", "text").distinct()
    keyed = rows.select("*", F.col("conv_id").isNull().alias("no_id"), F.coalesce("conv_id", F.lit(0)).alias("id"),
                        F.coalesce(F.floor(F.col("turn") / 65536), F.lit((1 << 63) - 1)).alias("share"))
    numbered = running_sum(keyed, ["no_id", "id"], "share", ["last", "turn", "role", "text"], {"at": F.lit(1)})
    turn = F.struct("at", "role", "text")
    return numbered.groupBy("conv_id", F.floor(F.col("at") / block_turns).alias("block")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def render(turns: Column, speaker: Column) -> Column:
    """Struct of the ``text`` seen from ``speaker`` and the ``learned`` spans of characters (start, end)."""
    body = lambda t: F.coalesce(t["text"], F.lit(""))
    header = lambda t: F.concat(
        F.lit(OPEN),
        F.when(t["role"].isin(*CONTEXT_ROLES), t["role"]).when(t["role"] == speaker, F.lit("assistant"))
        .otherwise(F.concat(F.lit("user name="), F.coalesce(t["role"], F.lit("unknown")))),
        F.lit("\n"),
    )
    empty = F.struct(F.lit(0).alias("size"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, t: Column) -> Column:
        start = done["size"] + F.length(header(t))
        end = start + F.length(body(t)) + len(CLOSE.strip())
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct((end + len(CLOSE) - len(CLOSE.strip())).alias("size"),
                        F.when(t["role"] == speaker, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    text = F.array_join(F.transform(turns, lambda t: F.concat(header(t), body(t), F.lit(CLOSE))), "")
    return F.struct(text.alias("text"), F.aggregate(turns, empty, add)["spans"].alias("learned"))


def rotate_speakers(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each block of a conversation and each speaker of the whole conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A learned span covers the speaker's text and its
    end mark, counted from the block's start.  Turns without a role are shown as those of ``unknown`` and are
    nobody's view; a null text is empty.
    """
    speakers = turns.where(~F.col("role").isin(*CONTEXT_ROLES)).select(F.col("conv_id").alias("c"), F.col("role").alias("speaker")).distinct()
    seen = blocks(turns, block_turns).join(speakers, F.col("conv_id").eqNullSafe(F.col("c")))
    shown = seen.withColumn("shown", render(F.col("turns"), F.col("speaker")))
    return shown.select("conv_id", "block", "speaker", F.size("turns").alias("n_turns"), "shown.text", "shown.learned")


def conversation_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the view of each of its speakers."""
    return rotate_speakers(read_table(spark, tables_dir, "conversations"))
