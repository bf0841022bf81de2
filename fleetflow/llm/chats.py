"""Training text from chat logs that repeat a conversation at every turn.

A logging service writes the whole conversation each time it grows, so most
logged conversations are the beginning of a longer one.  Rolling hashes of
their turns tell which, and only complete ones are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetflow.llm.storage import documents, stored

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def complete_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns`` of the conversations that no other one continues.

    Of equal conversations the smallest ``conv_id`` stays.  Turns are compared
    by place, role and text; repeated rows count once, and rows that share a
    turn number stand in a fixed order.  Rows without ``conv_id`` are ignored.
    One conversation's hashes, not its texts, are ordered in one task.
    """
    said = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", F.xxhash64(
        F.coalesce("role", F.lit("")), F.lit("\n"), F.coalesce("text", F.lit(""))).alias("said"),
        F.md5(F.concat_ws("\n", "role", "text")).alias("check")).distinct()
    place = Window.partitionBy("conv_id").orderBy("turn", "said", "check")
    rolling = said.withColumn("n_turns", F.row_number().over(place)) \
        .withColumn("a", F.bit_xor(F.xxhash64("n_turns", "said")).over(place)) \
        .withColumn("b", F.bit_xor(F.xxhash64("check", "n_turns")).over(place)) \
        .withColumn("more", F.lead("said").over(place).isNotNull())
    rolling = stored(rolling.select("conv_id", "n_turns", "a", "b", "more"), "turns")
    key = ["n_turns", "a", "b"]
    whole = rolling.where("NOT more").groupBy(key).agg(F.min("conv_id").alias("conv_id"))
    return whole.join(rolling.where("more").select(key).distinct(), key, "left_anti").select("conv_id", "n_turns")


def render_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, text`` of each complete conversation, with its turns
    marked by role.  A null role is a user, a null text is empty."""
    turn = F.struct("turn", F.xxhash64(F.coalesce("role", F.lit("")), F.lit("\n"), F.coalesce("text", F.lit(""))).alias("said"),
                    F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rendered = F.transform(F.array_sort(F.collect_set(turn)), lambda t: F.concat(
        F.lit(OPEN), t["role"], F.lit("\n"), t["text"], F.lit(CLOSE + "\n")))
    return turns.select("conv_id", "turn", "role", "text").join(complete_conversations(turns), "conv_id").groupBy("conv_id", "n_turns") \
        .agg(F.array_join(rendered, "").alias("text"))


def rendered_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete stored conversations as training text."""
    return render_conversations(documents(spark, tables_dir, "conversations"))
