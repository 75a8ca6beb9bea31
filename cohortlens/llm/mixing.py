"""Mixing text sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of about equal token counts.  Slot i maps the
i-th van der Corput point through the cumulative target shares to a source, so
any stretch of the mix holds each source close to its share.  The r-th slot of
a source takes the r-th block of its shuffled documents, which repeat as often
as the target needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.tables import sent_if_small
from cohortlens.sources.storage import checkpoint_root

_BITS = 40
_CELLS = 4096


def word_count(text: Column) -> Column:
    """Words, as runs of characters other than space and controls 9 to 13; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], repeat: int) -> DataFrame:
    """Adds ``number`` and ``target`` to each source of ``sizes`` (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn and share
    the total size by them.  No target exceeds ``repeat`` times its source's
    size; what lies above is shared among the others by weight.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    cycle = F.lit([float(w) for w in weights])
    ranked = sizes.withColumn("number", F.row_number().over(by_name)) \
        .withColumn("weight", F.element_at(cycle, (F.col("number") - 1) % len(weights) + 1)) \
        .withColumn("most", repeat * F.col("source_size"))
    every = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before, rest = every.rowsBetween(Window.unboundedPreceding, -1), every.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(Window.partitionBy())
             - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(rest)
    return ranked.withColumn("level", level) \
        .withColumn("level", F.max("level").over(Window.partitionBy())) \
        .select("source", "source_size", F.col("number").cast("long").alias("number"),
                F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def _running(df: DataFrame, group: str, part: str, order: list, amount: str, name: str) -> DataFrame:
    """Adds the sum of ``amount`` over earlier rows of a group, which is split by ``part``."""
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(group, part).agg(F.sum(amount).alias("_sum")) \
        .select(group, part, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(name, F.coalesce(F.sum(amount).over(within), F.lit(0))) \
        .join(starts, [group, part]).withColumn(name, F.col(name) + F.col("_start")).drop("_start")


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """(number, rank, slot): the source of each slot, and the slot's rank in its source.

    A source with a target, but too small for a slot, gets one at the end.
    """
    share = Window.orderBy("number")
    whole = F.sum("target").over(Window.partitionBy())
    cut = targets.filter("target > 0").withColumn("end", F.sum("target").over(share) / whole) \
        .withColumn("start", F.coalesce(F.lag("end").over(share), F.lit(0.0))) \
        .withColumn("end", F.when(F.lead("end").over(share).isNull(), 1.0).otherwise(F.col("end")))
    cells = cut.select("number", "start", "end", F.explode(F.sequence(
        F.floor(F.col("start") * _CELLS), F.least(F.floor(F.col("end") * _CELLS), F.lit(_CELLS - 1)))).alias("cell"))
    spark = targets.sparkSession
    point = F.conv(F.reverse(F.lpad(F.bin("id"), _BITS, "0")), 2, 10).cast("double") / float(1 << _BITS)
    points = spark.range(slots).withColumn("point", point).withColumn("cell", F.floor(F.col("point") * _CELLS))
    placed = points.join(cells, "cell").filter("start <= point AND point < end") \
        .select("number", F.col("id").alias("slot"), F.lit(1).alias("one"),
                F.floor(F.col("id") / 65536).alias("part"))
    ranked = _running(placed, "number", "part", ["slot"], "one", "rank").select("number", "rank", "slot")
    left = cut.join(ranked.select("number").distinct(), "number", "left_anti")
    return ranked.union(left.select("number", F.lit(0).cast("long"), slots + F.col("number")))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), repeat: int = 3,
        slot_words: int = 4096, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` (``doc_id``, ``source``, ``text``): its documents and its pieces.

    The first table has a row per document with ``size``, ``source_size``,
    ``target`` and ``place``, its position among the shuffled words of its
    source ``number``.  The second has the pieces that make up the mix:
    ``slot``, ``number``, ``place``, ``doc_id``, and the words ``first`` to
    ``last`` (exclusive) of that document.  Empty documents have no piece.
    Order depends on ids and sizes only, so reruns agree; repeated rows are
    separate documents.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, repeat).checkpoint()
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    known = sized.alias("d").join(sent_if_small(targets).alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))) \
        .select("doc_id", "d.source", "size", "number", "source_size", "target",
                F.xxhash64(F.lit(seed), "doc_id").alias("shuffle")) \
        .withColumn("part", F.shiftrightunsigned("shuffle", 54))
    placed = _running(known, "number", "part", ["shuffle", "doc_id", "size"], "size", "place").checkpoint()

    slots = schedule(targets, -(-total // slot_words)).checkpoint()
    cut = slots.groupBy("number").agg(F.count("*").alias("n")).join(targets, "number") \
        .select("number", "n", F.round("target").cast("long").alias("words")) \
        .select("number", "words", F.expr("words div n").alias("q"), F.expr("words % n").alias("r"))
    # The first r blocks of a source have q + 1 words, the others q.
    block = lambda x: F.expr(f"CASE WHEN {x} < r * (q + 1) THEN {x} div (q + 1) "
                             f"ELSE r + ({x} - r * (q + 1)) div greatest(q, 1) END")
    pieces = placed.filter("size > 0").join(sent_if_small(cut), "number") \
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(repeat - 1)))) \
        .withColumn("from", F.col("place") + F.col("turn") * F.col("source_size")) \
        .withColumn("to", F.least(F.col("from") + F.col("size"), "words")).filter("from < to") \
        .withColumn("rank", F.explode(F.sequence(block("from"), block("(to - 1)")))) \
        .withColumn("low", F.expr("greatest(from, rank * q + least(rank, r))")) \
        .withColumn("high", F.expr("least(to, (rank + 1) * q + least(rank + 1, r))")) \
        .join(slots, ["number", "rank"]) \
        .select("slot", "number", "place", "doc_id", F.expr("low - from").alias("first"),
                F.expr("high - from").alias("last"))
    return placed.drop("shuffle", "part"), pieces


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of all sources takes, and from which slot on."""
    docs, pieces = mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    taken = pieces.groupBy("number", "place").agg(
        F.sum(F.col("last") - F.col("first")).alias("taken"), F.min("slot").alias("first_slot"))
    some = docs.filter("size > 0").join(taken, ["number", "place"], "left")
    return some.unionByName(docs.filter("size = 0"), allowMissingColumns=True).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot")
