"""Join operators in which null keys match each other.

Every join here is an equi-join on at least one entity key, so Spark plans it
as a shuffled (or, when AQE measures a small side, broadcast) hash or
sort-merge join; range conditions are residual filters on the matched pairs.
``a <=> b`` keys stay equi-join keys for the planner.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _null_safe_condition(left: DataFrame, right: DataFrame, keys, renamed) -> Column:
    return reduce(
        lambda a, b: a & b,
        [left[k].eqNullSafe(right[r]) for k, r in zip(keys, renamed)],
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner",
                   residual=None) -> DataFrame:
    """Equi-join on ``keys`` with null equal to null, keeping one copy of each key.

    ``residual`` is an optional function ``(left_cols, right_cols) -> Column``
    evaluated on the candidate pairs, given dict-like accessors for each side.
    For ``left_semi`` and ``left_anti`` only the left columns are returned.
    """
    keys = list(keys)
    renamed = [f"__r_{k}" for k in keys]
    r = right
    for k, rk in zip(keys, renamed):
        r = r.withColumnRenamed(k, rk)
    cond = _null_safe_condition(left, r, keys, renamed)
    if residual is not None:
        cond = cond & residual(_Side(left), _Side(r, dict(zip(keys, renamed))))
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("full", "outer", "full_outer", "fullouter"):
        out = joined
        for k, rk in zip(keys, renamed):
            out = out.withColumn(k, F.coalesce(left[k], r[rk]))
        return out.drop(*renamed)
    return joined.drop(*renamed)


class _Side:
    """Column accessor for one side of a join, aware of renamed keys."""

    def __init__(self, df: DataFrame, renames=None):
        self._df = df
        self._renames = renames or {}

    def __getitem__(self, name: str) -> Column:
        return self._df[self._renames.get(name, name)]


def semi_join(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right`` (null equal to null)."""
    return join_null_safe(left, right.select(*keys).distinct(), keys, "left_semi")


def maybe_in(df: DataFrame, few: DataFrame, keys, words: int = 1 << 18) -> DataFrame:
    """Rows of ``df`` whose key may occur in ``few``: all whose key does, and by chance some others.

    Put before a join of a very large table with few keys, it drops most rows before they
    are shuffled.  Each key of ``few`` sets four bits of one number by its hash, in a table of
    at most ``words`` numbers, which every task gets, however many keys there are.  With four
    keys to a number about one other row in 200 stays; with a single bit a key it would be one in 16.
    """
    own = F.xxhash64(*keys)
    word = F.pmod(own, F.lit(words))
    bits = [F.shiftrightunsigned(own, by).bitwiseAND(63).cast("int") for by in (58, 52, 46, 40)]
    own_bits = reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("long"), b) for b in bits])
    marks = few.select(word.alias("__word"), own_bits.alias("__bit")).groupBy("__word").agg(F.bit_or("__bit").alias("__bits"))
    return df.withColumn("__word", word).join(F.broadcast(marks), "__word") \
        .filter(reduce(Column.__and__, [F.getbit("__bits", b) == 1 for b in bits])).select(*df.columns)


def anti_join(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Rows of ``left`` whose key does not occur in ``right`` (null equal to null).

    Unlike ``NOT IN``, a null in ``right`` does not empty the result.
    """
    return join_null_safe(left, right.select(*keys).distinct(), keys, "left_anti")


def interval_join(events: DataFrame, spans: DataFrame, keys, at: str, start: str,
                  end: str, bucket_days: int = 7) -> DataFrame:
    """Pair each event with every span of the same entity that contains it.

    ``at`` (a date on ``events``) must lie in ``[start, end]`` (dates on
    ``spans``), closed at both ends; a null bound or a reversed span matches
    nothing.

    A span enters each time bucket of ``bucket_days`` days that it touches, an
    event its own bucket, and both are joined on ``(keys, bucket)``.  So even a
    very large entity (one patient, or the null key, holding many events and
    many spans) is split by time.  A span is spread only over the time in which
    its entity has events, which also bounds spans with a far-off end.
    """
    keys = list(keys)

    def bucket(day: Column) -> Column:
        return F.floor(F.datediff(day, F.lit(dt.date(1970, 1, 1))) / F.lit(bucket_days))

    reach = events.groupBy(*keys).agg(F.min(at).alias("__from"), F.max(at).alias("__to"))
    first, last = F.greatest(start, "__from"), F.least(end, "__to")
    dealt = join_null_safe(spans.filter(F.col(start) <= F.col(end)), reach, keys) \
        .filter(first <= last) \
        .withColumn("__bucket", F.explode(F.sequence(bucket(first), bucket(last)))) \
        .drop("__from", "__to")
    return join_null_safe(events.withColumn("__bucket", bucket(F.col(at))), dealt, [*keys, "__bucket"],
                          residual=lambda e, s: e[at].between(s[start], s[end])).drop("__bucket")
