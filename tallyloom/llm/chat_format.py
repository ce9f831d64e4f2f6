"""Chat transcripts rendered for training, one per finished conversation.

Chat services often log a conversation again after every turn, so the log holds
each one many times over, as ever longer snapshots.  Each turn carries a rolling
hash of the conversation up to it.  A conversation whose last hash also stands
inside a longer one is a snapshot of it and is dropped before anything is
rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.session import materialized

TURN_TEMPLATE = "<|%s|>\n%s\n<|end|>\n"


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns with their place in the conversation, from 1."""
    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").distinct()
    return rows.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, snapshots)`` of the conversations that no other one
    continues.  Of equal conversations the one with the smallest id stays;
    ``snapshots`` counts the equal ones, itself included."""
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "place", F.coalesce("role", F.lit("")), F.col("role").isNull(),
                                   F.coalesce("text", F.lit("")), F.col("text").isNull())).over(so_far).alias(name)
              for seed, name in ((1, "hash_a"), (2, "hash_b"))]
    last = F.lead("place").over(Window.partitionBy("conv_id").orderBy("place")).isNull().alias("last")
    prefixes = materialized(turns.sparkSession, _ordered_turns(turns).select("conv_id", "place", *hashes, last))
    same = ["place", "hash_a", "hash_b"]
    whole = (prefixes.where("last").groupBy(*same)
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("snapshots")))
    continued = prefixes.where("not last").select(*same).distinct()
    return whole.join(continued, same, "left_anti").select("conv_id", F.col("place").alias("n_turns"), "snapshots")


def render_chats(turns: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """``(conv_id, n_turns, snapshots, chat)``: every maximal conversation of
    ``turns(conv_id, turn, role, text)`` as one text.

    Turns follow in order of ``turn``, ties by role and text; exactly repeated
    rows count once.  A null role is rendered as ``unknown`` and a null text as
    an empty one.  Turns with a null ``conv_id`` form one conversation.
    """
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "kept_id")
    line = F.format_string(template, F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit("")))
    chats = (_ordered_turns(turns).select("conv_id", F.struct("place", line.alias("line")).alias("turn"))
             .groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")))
    return (chats.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")))
            .select("conv_id", "n_turns", "snapshots", F.array_join(F.col("turns.line"), "").alias("chat")))
