"""Chat logs to training texts: whole conversations only, in one format."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.tables import stored


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with its place ``n`` and a hash ``h1``, ``h2`` of the conversation up to it.

    The hash takes in place, role and text of one turn after the other, so two conversations
    share it up to a turn exactly if they are equal so far. Turns that repeat number, role
    and text are one turn; NULL turn numbers come first. Turns without a ``conv_id`` are left out.
    """
    distinct = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = distinct.withColumn("n", F.row_number().over(order))
    part = lambda seed: F.bit_xor(F.xxhash64(
        F.lit(seed), "n", F.col("role").isNull(), "role", F.col("text").isNull(), "text")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return placed.withColumns({"h1": part(1), "h2": part(2), "last": F.lead("n").over(order).isNull()})


def format_conversations(turns: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """Render the conversations that no longer one continues.

    Chat services log a conversation anew after each turn. ``turns`` has ``conv_id``, ``turn``,
    ``role`` and ``text``. A conversation whose turns begin a longer one is left out; of equal
    ones the smallest id stays. Returns ``conv_id``, ``n_turns``, ``n_copies`` (equal
    conversations, itself included) and ``text``, in which each turn stands between the
    markers after its role. A NULL role is 'unknown', a NULL text empty; other columns are
    ignored and an empty table gives no rows. Turns without a ``conv_id`` give no text, as
    nothing tells which of them form a conversation, and have no effect on the others.
    """
    prefixes = stored(turn_prefixes(turns), "turn-prefixes")
    key = ["n", "h1", "h2"]
    whole = prefixes.where("last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    begun = prefixes.where("NOT last").select(*key).distinct()
    longest = whole.join(begun, key, "left_anti").select("conv_id", "n_copies")
    turn = F.concat(
        F.lit(start), F.coalesce("role", F.lit("unknown")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit(end + "\n"))
    return (
        prefixes.select("conv_id", "n", turn.alias("turn")).join(longest, "conv_id")
        .groupBy("conv_id").agg(F.count("*").alias("n_turns"), F.first("n_copies").alias("n_copies"),
                                F.array_sort(F.collect_list(F.struct("n", "turn"))).alias("turns"))
        .select("conv_id", "n_turns", "n_copies", F.array_join("turns.turn", "").alias("text"))
    )
