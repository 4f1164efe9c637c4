"""Preference pairs for training: one shared prompt, two masked completions.

A chosen and a rejected conversation usually begin alike. Their longest common
run of turns becomes the prompt and is rendered once. The turns after it are
the two completions, cut into segments that say whether a model learns them:
what the assistant says and its end marker are learnt, all else is context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit(TURN_END + "\n"))), "")


def _segments(turns: Column) -> Column:
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("learn")),
        F.struct(F.concat(t["text"], F.lit(TURN_END)).alias("text"), (t["role"] == "assistant").alias("learn")),
        F.struct(F.lit("\n").alias("text"), F.lit(False).alias("learn")))))


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per conversation id of either side: conv_id, common_turns, prompt, chosen, rejected.

    Both tables have conv_id, turn, role and text. Turns follow by ``turn``
    (null first), then role and text; repeated rows count once. A null role or
    text is empty. Sides that are equal throughout give a prompt and two empty
    completions, and so does the side that a conversation lacks. Turns without
    a conversation id belong to no conversation and take no part.
    """

    def side(turns: DataFrame, is_chosen: bool) -> DataFrame:
        return turns.where("conv_id IS NOT NULL").select("conv_id", F.lit(is_chosen).alias("is_chosen"), F.struct(
            F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text")).alias("said"))

    def turns_of(is_chosen: bool) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("is_chosen") == is_chosen, F.col("said"))))

    both = side(chosen, True).unionByName(side(rejected, False)).groupBy("conv_id") \
        .agg(turns_of(True).alias("good"), turns_of(False).alias("bad"))
    shorter = F.least(F.size("good"), F.size("bad"))
    alike = F.zip_with("good", "bad", lambda a, b: (a["role"] == b["role"]) & (a["text"] == b["text"]))
    first_other = F.array_position(F.transform(alike, lambda same: F.coalesce(same, F.lit(False))), F.lit(False))
    split = both.withColumn("common_turns", F.when(first_other > 0, first_other - 1).otherwise(shorter).cast("int"))
    rest = F.col("common_turns") + 1
    return split.select(
        "conv_id", "common_turns", _render(F.slice("good", F.lit(1), F.col("common_turns"))).alias("prompt"),
        _segments(F.slice("good", rest, F.size("good"))).alias("chosen"),
        _segments(F.slice("bad", rest, F.size("bad"))).alias("rejected"))
