"""SimHash fingerprints of documents, and the search for near ones.

Every word votes with its hash on 64 signed bits, as often as it occurs; the signs
of the sums are the fingerprint.  Texts that share four of five runs of five words
differ in at most five bits, with few exceptions.  To find the fingerprints
within a Hamming radius, the bits are cut into more blocks than the radius:
two near fingerprints agree on some choice of blocks, so one table per choice,
keyed by the bits of those blocks, finds every pair.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.tables import sent_if_small
from cohortlens.llm.words import each_chunk
from cohortlens.sources.storage import checkpoint_root

BITS = 64


def simhash(text: Column, words: int = 1) -> Column:
    """The fingerprint of a text as a long; 0 for a null text or one without words.

    The terms that vote are all runs of ``words`` words.
    """

    def votes(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), np.uint64)
        for lo, hi, hashes, at in each_chunk(texts, words):
            some = np.flatnonzero(np.diff(at))
            if len(some):
                bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
                ones = np.add.reduceat(bits, at[some], axis=0, dtype=np.int32)
                signs = 2 * ones > np.diff(at)[some, None]
                out[lo + some] = np.packbits(signs, axis=1).view(np.uint64)[:, 0]
        return pa.array(out.view(np.int64))

    return F.arrow_udf(votes, "long")(text)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def with_next(df: DataFrame, key: str, after: dict[str, str]) -> DataFrame:
    """Adds columns of the next row by descending ``key``; the first row follows the last.

    ``after`` maps the name of each new column to the one that it takes the next
    value of.  The rows are dealt out by ranges of the key whose upper ends are keys of the
    table.  The row that follows a range is then the first row of the one below,
    which is known by its key, and a copy of it goes along.  Rows without a key
    have no next row.  Names that start with ``_next_`` are reserved.
    """
    spark = df.sparkSession
    n = min(10_000, 8 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    ends = df.agg(F.percentile_approx(
        F.col(key).cast("double"), [i / n for i in range(1, n + 1)], 10 * n)).first()[0]
    splits = [-float("inf"), *sorted({-x for x in ends or [0.0]}), float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="_next_down", outputCol="_next_range", handleInvalid="keep") \
        .transform(df.withColumn("_next_down", -F.col(key).cast("double"))) \
        .withColumn("_next_tie", F.xxhash64(*after.values()))
    part = F.col("_next_range")
    own = F.coalesce(part, F.pmod("_next_tie", F.lit(n)).cast("double"))
    above = F.when(part > 1, part - 1).otherwise(float(len(splits) - 2))
    is_end = F.element_at(F.lit(splits), part.cast("int") + 1) == F.col("_next_down")
    copy = lambda at, extra: F.struct(at.alias("at"), F.lit(extra).alias("extra"))
    copies = F.when(is_end, F.array(copy(own, False), copy(above, True))).otherwise(F.array(copy(own, False)))
    order = Window.partitionBy("_next_at").orderBy(F.col(key).isNull(), "_next_extra", F.desc(key), "_next_tie")
    return dealt.withColumn("_next_copy", F.explode(copies)) \
        .select(*df.columns, "_next_tie", F.col("_next_copy.at").alias("_next_at"), F.col("_next_copy.extra").alias("_next_extra")) \
        .select("*", *(F.lead(c).over(order).alias(f"_next_{name}") for name, c in after.items())) \
        .filter("not _next_extra").select(
            *df.columns, *(F.when(F.col(key).isNotNull(), F.col(f"_next_{name}")).alias(name) for name in after))


def block_masks(radius: int, blocks: int) -> tuple[list[int], list[list[int]], list[int]]:
    """A bit mask for each block, the blocks of each table, and the first table for each set of equal blocks.

    There is a table for each choice of ``blocks - radius`` blocks.
    """
    ends = [BITS * i // blocks for i in range(blocks + 1)]
    tables = [sum(1 << k for k in chosen) for chosen in combinations(range(blocks), blocks - radius)]
    first = [next((i for i, t in enumerate(tables) if t & equal == t), -1) for equal in range(1 << blocks)]
    return [(1 << b) - (1 << a) for a, b in zip(ends, ends[1:])], tables, first


def near(queries: DataFrame, fingerprints: DataFrame, radius: int = 5, blocks: int = 8) -> DataFrame:
    """All pairs (query, fingerprint, distance) within ``radius`` bits.

    Both tables have a long column ``fingerprint``; the pairs hold its distinct
    values, so copies of a text cost nothing.  A pair that several tables hold is
    taken from the first.  A null fingerprint is near none.
    """
    checkpoint_root(queries.sparkSession)
    parts, tables, first = block_masks(radius, blocks)
    signed = lambda m: m - (1 << BITS) if m >> (BITS - 1) else m
    masks = F.lit([signed(sum(p for k, p in enumerate(parts) if t >> k & 1)) for t in tables])

    def table(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col("fingerprint").alias(name)).dropna().distinct() \
            .select(name, F.posexplode(masks).alias("_table", "_mask")) \
            .select(name, "_table", F.col(name).bitwiseAND(F.col("_mask")).alias("_bits"))

    differing = F.col("query").bitwiseXOR(F.col("fingerprint"))
    equal = reduce(lambda a, b: a + b, (F.when(differing.bitwiseAND(F.lit(signed(p))) == 0, 1 << k).otherwise(0)
                                        for k, p in enumerate(parts)))
    asked = sent_if_small(table(queries, "query").checkpoint())
    return table(fingerprints, "fingerprint").join(asked, ["_table", "_bits"]) \
        .filter((F.bit_count(differing) <= radius) & (F.element_at(F.lit(first), equal + 1) == F.col("_table"))) \
        .select("query", "fingerprint", F.bit_count(differing).alias("distance"))


def near_counts(queries: DataFrame, fingerprints: DataFrame, radius: int = 5) -> DataFrame:
    """(fingerprint, n) for each distinct query: the rows of ``fingerprints`` within ``radius`` bits."""
    known = fingerprints.groupBy("fingerprint").agg(F.count("*").alias("n"))
    return near(queries, known, radius).join(known, "fingerprint") \
        .groupBy(F.col("query").alias("fingerprint")).agg(F.sum("n").alias("n"))
