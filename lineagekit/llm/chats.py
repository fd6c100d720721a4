"""Chat formatting: snapshots of growing conversations collapse into the longest, then turns are rendered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineagekit.llm.store import stored

# Turns are numbered and hashed in blocks of this many turn values, so a very long conversation
# is spread over many tasks.
BLOCK = 4096


def render_turn(role: Column, text: Column) -> Column:
    """One message between start and end marks, with its role on the first line."""
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("")), F.lit("\n"),
                    F.coalesce(text, F.lit("")), F.lit("<|im_end|>\n"))


def _carried(turns: DataFrame, total: Column, start: Column) -> DataFrame:
    """For each block of a conversation, `total` over the blocks before it, as column `carry`."""
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = turns.groupBy("conv_id", "block").agg(total.alias("part"))
    return sums.select("conv_id", "block", F.coalesce(start.over(before), F.lit(0)).alias("carry"))


def render_conversations(turns: DataFrame, part_turns: int = 4096) -> DataFrame:
    """Maximal conversations as training text.

    Chat services log a conversation anew after each turn. A conversation whose turns all stand at the
    start of a longer one is dropped; of conversations with the same turns the smallest conv_id stays.
    Rolling hashes of all leading turns find them: 128 bits, each turn's hash mixed with its position.

    `turns` has conv_id, turn, role and text. Repeated rows count once; turns with the same number
    follow each other by role and text; a null role or text counts as empty; rows without conv_id are
    left out, as they belong to no conversation. Returns conv_id, part, turns and text. A conversation
    of more than `part_turns` turns continues in the next part, so no row grows without bound.
    """
    block = F.floor(F.coalesce("turn", F.lit(0)) / BLOCK)
    turns = (turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .distinct().withColumn("block", block))
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    ranked = turns.join(_carried(turns, F.count("*"), F.sum("part")), ["conv_id", "block"]).select(
        "conv_id", "block", "role", "text", (F.col("carry") + F.row_number().over(inside)).alias("position"))
    hashed = ranked.select("*", *(F.xxhash64("role", "text", "position", F.lit(salt)).alias(name)
                                  for salt, name in ((1, "a"), (2, "b"))))
    hashed = stored(hashed, "chat-turns")
    running = Window.partitionBy("conv_id", "block").orderBy("position")
    prefixes = hashed
    for name in ("a", "b"):
        carried = _carried(hashed, F.bit_xor(name), F.bit_xor("part")).withColumnRenamed("carry", f"carry_{name}")
        prefixes = prefixes.join(carried, ["conv_id", "block"])
    prefixes = prefixes.select("conv_id", "position", *(
        F.bit_xor(n).over(running).bitwiseXOR(F.col(f"carry_{n}")).alias(n) for n in ("a", "b")))
    lengths = hashed.groupBy("conv_id").agg(F.max("position").alias("turns"))
    prefixes = stored(prefixes.join(lengths, "conv_id"), "chat-prefixes")
    whole = prefixes.filter("position = turns")
    first = whole.groupBy("turns", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    longer = prefixes.filter("position < turns").select(F.col("position").alias("turns"), "a", "b").distinct()
    maximal = first.join(longer, ["turns", "a", "b"], "left_anti").select("conv_id")
    part = F.floor((F.col("position") - 1) / part_turns).alias("part")
    lines = F.array_sort(F.collect_list(F.struct("position", render_turn(F.col("role"), F.col("text")).alias("line"))))
    return hashed.join(maximal, "conv_id").groupBy("conv_id", part).agg(
        F.count("*").alias("turns"), F.array_join(lines.getField("line"), "").alias("text"))
