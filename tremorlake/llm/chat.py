"""Chat rendering of logged conversations, each told once.

A chat service logs the whole conversation again with every answer, under a
new id each time.  A log that is the beginning of a longer one adds nothing.
Rolling hashes over the turns give every prefix of every conversation a key;
an anti-join then leaves the conversations that are no prefix of another,
and those are rendered.  All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorlake.sources.tables import read_table

#: Turns in one rendered part; longer conversations have several parts.
PART_TURNS = 256
_BEGIN, _END = "<|im_start|>", "<|im_end|>"


def _turns(log: DataFrame) -> DataFrame:
    """Distinct turns with a key for their conversation; nulls have a place of their own."""
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**62))
    return log.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(-(2**63))).alias("key"), F.col("conv_id").cast("long"), turn.alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.floor(turn / PART_TURNS).alias("part"),
    ).distinct()


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``key`` of each conversation that is no prefix of another; of equal ones the smallest.

    A prefix is hashed in two steps, within a part and over the parts before
    it, so that no task sorts all turns of a very long conversation."""
    hashes = [F.xxhash64("turn", "role", "text"), F.xxhash64(F.lit("second"), "text", "role", "turn")]
    hashed = turns.select("key", "part", "turn", hashes[0].alias("a"), hashes[1].alias("b"))
    parts = hashed.groupBy("key", "part").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("key")

    def so_far(name: str, over) -> Column:
        return F.coalesce((F.sum(name) if name == "n" else F.bit_xor(name)).over(over), F.lit(0))

    before = parts.select("key", "part", *(so_far(c, earlier).alias(f"{c}_before") for c in "abn"), F.sum("n").over(whole).alias("total"))
    rolling = Window.partitionBy("key", "part").orderBy("turn")
    prefixes = (
        hashed.select("key", "part", *(F.bit_xor(c).over(rolling).alias(c) for c in "ab"), F.count(F.lit(1)).over(rolling).alias("n"))
        .join(before, ["key", "part"])
        .select("key", F.col("a").bitwiseXOR(F.col("a_before")).alias("a"), F.col("b").bitwiseXOR(F.col("b_before")).alias("b"), (F.col("n") + F.col("n_before")).alias("n"), "total")
    )
    complete = prefixes.where(F.col("n") == F.col("total")).groupBy("a", "b", "n").agg(F.min("key").alias("key"))
    begun = prefixes.where(F.col("n") < F.col("total")).select("a", "b", "n").distinct()
    return complete.join(begun, ["a", "b", "n"], "left_anti").select("key")


def render_chats(log: DataFrame) -> DataFrame:
    """``conv_id``, ``part``, ``n_turns`` and ``text`` of every maximal conversation.

    ``log`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Exactly repeated rows count once, null texts are empty, null
    roles read "unknown", turns without a number come last in a part of
    their own, and rows without ``conv_id`` form one conversation.  A turn
    marker inside a text is broken up, so that it can't end the turn."""
    turns = _turns(log)
    kept = turns.join(maximal_conversations(turns), "key", "left_semi")
    safe = F.replace(F.replace("text", F.lit(_BEGIN), F.lit("<| im_start|>")), F.lit(_END), F.lit("<| im_end|>"))
    line = F.concat(F.lit(_BEGIN), "role", F.lit("\n"), safe, F.lit(_END + "\n"))
    parts = kept.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct("turn", "role", line.alias("line")))).alias("turns"))
    return parts.select("conv_id", "part", F.size("turns").alias("n_turns"), F.array_join("turns.line", "").alias("text"))


def rendered_conversations(spark: SparkSession, base: str) -> DataFrame:
    """The conversation log as training text, without logs that a longer one contains."""
    return render_chats(read_table(spark, base, "conversations"))
