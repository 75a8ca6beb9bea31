"""Formatting logged conversations, each once and at its full length.

A log often holds a conversation anew after every turn.  A running hash names
each prefix of each conversation; one whose turns all open a longer one is left
out, and of equal ones the least id stays.  The rest are rendered as one text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def longest_conversations(turns: DataFrame) -> DataFrame:
    """The ids of the conversations that no other one continues or repeats, with their length.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Repeated rows
    count once; turns without a ``conv_id`` belong to no conversation; a null
    role or text equals another null only.
    """
    said = [F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    marks = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    prefixes = marks.withColumn("n", F.row_number().over(order)) \
        .select("conv_id", "n", F.bit_xor(F.xxhash64("n", "a")).over(running).alias("a"),
                F.bit_xor(F.xxhash64("n", "b")).over(running).alias("b"),
                F.lead("n").over(order).isNull().alias("whole"))
    ends = prefixes.filter("whole").groupBy("n", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    inner = prefixes.filter("not whole").select("n", "a", "b").distinct()
    return ends.join(inner, ["n", "a", "b"], "left_anti").select("conv_id", F.col("n").alias("n_turns"))


def render(turns: DataFrame) -> DataFrame:
    """One text per conversation: each turn as ``<|role|>``, its text and ``<|end|>``.

    The same marks inside a text lose their bars, so that no text can open a turn.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(\w*)\|>", "<$1>")
    line = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), text, F.lit("<|end|>\n"))
    return turns.select("conv_id", "turn", F.xxhash64(F.col("role").isNull(), "role", F.col("text").isNull(), "text")
                        .alias("mark"), line.alias("line")) \
        .groupBy("conv_id").agg(F.array_sort(F.collect_set(F.struct("turn", "mark", "line"))).alias("lines")) \
        .select("conv_id", F.array_join("lines.line", "").alias("text"))


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation that no longer one contains, as one text."""
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet").select("conv_id", "turn", "role", "text")
    kept = longest_conversations(turns)
    return render(turns.join(kept, "conv_id", "left_semi")).join(kept, "conv_id") \
        .select("conv_id", F.col("n_turns").cast("long").alias("n_turns"), "text")
