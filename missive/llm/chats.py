"""Logged conversations as training texts, each once and at its full length.

Chat services log a conversation again after every turn, so that most logged
conversations are the beginning of a longer one.  A rolling hash over the turns
identifies every beginning.  Conversations that are a beginning of another are
dropped by an anti-join, and of equal ones the smallest conv_id stays.

All of it is DataFrame operations, and only distinct hashes meet in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missive.llm.work import store

START, END = "<|im_start|>", "<|im_end|>"


def _turn_hashes(turns: DataFrame) -> DataFrame:
    """Each turn with its place and the hash of the conversation up to it, in two halves."""
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("turn", "role", "text")
    numbered = turns.withColumn("place", F.row_number().over(order)).withColumn("n_turns", F.count("*").over(whole))
    # A turn's hash depends on its place, so that their exclusive or depends on the order.
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    part = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), "place", "role", "text")).over(so_far)
    return numbered.select("conv_id", "place", "n_turns", part(1).alias("h1"), part(2).alias("h2"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id of the conversations that are neither a beginning nor a copy of another."""
    hashes = store(_turn_hashes(turns), "turn-hashes")
    key = ["place", "h1", "h2"]
    ends = hashes.where("place = n_turns").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    beginnings = hashes.where("place < n_turns").select(*key).distinct()
    return ends.join(beginnings, key, "left_anti").select("conv_id")


def render_chats(conversations: DataFrame) -> DataFrame:
    """Render maximal conversations of (conv_id, turn, role, text) with a marked line before each turn.

    Returns conv_id, n_turns and text.  Turns are in the order of their
    number, null first, then role and text; rows repeated in full count once.
    A null role reads ``unknown``, a null text is empty, and rows without
    conv_id belong to no conversation and are left out.  The markers within a
    text are spelt apart, so that no turn can pass for several.
    """
    clean = F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("<| im_"))
    turns = (conversations.where("conv_id IS NOT NULL")
             .select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), clean.alias("text")).distinct())
    lines = F.transform(F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-2**31)).alias("turn"), "role", "text"))),
                        lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END + "\n")))
    kept = store(maximal_conversations(turns), "maximal-conversations")
    return (turns.join(kept, "conv_id", "left_semi").groupBy("conv_id")
            .agg(F.count("*").alias("n_turns"), F.array_join(lines, "").alias("text")))
