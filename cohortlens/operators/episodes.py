"""Gaps-and-islands merging of stays into episodes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.time import MICROS_PER_HOUR, micros_between


def mark_episodes(df: DataFrame, by, start: str, end: str, gap_hours: float,
                  gap_from: str = "previous", order=None, name: str = "episode",
                  bucket_days: int | None = None) -> DataFrame:
    """Number the episodes of each ``by`` group, from 1.

    Rows are ordered by ``start`` then ``end`` (then ``order`` columns).  A row
    opens an episode when it is the first or when its ``start`` is at least
    ``gap_hours`` after the previous row's ``end`` (``gap_from='previous'``)
    or after the latest ``end`` of all earlier rows (``'running_max'``).
    Times are instants; the gap is exact, so 4 h 59 min merges and 5 h splits.

    With ``bucket_days`` the ordered scan runs per ``(by, time bucket)``
    instead of per ``by`` group, so one group holding a large share of all
    rows is spread over many tasks; see :func:`_mark_bucketed`.
    """
    if bucket_days is not None:
        return _mark_bucketed(df, list(by), start, end, gap_hours, gap_from, order, name,
                              bucket_days)
    by = list(by)
    order_cols = [F.col(start), F.col(end)] + [F.col(c) for c in (order or [])]
    w = Window.partitionBy(*by).orderBy(*order_cols)
    if gap_from == "previous":
        ref = F.lag(F.col(end)).over(w)
    elif gap_from == "running_max":
        ref = F.max(F.col(end)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    else:
        raise ValueError(f"unknown gap_from {gap_from!r}")
    threshold = F.lit(int(round(gap_hours * MICROS_PER_HOUR)))
    opens = (ref.isNull() | (micros_between(ref, F.col(start)) >= threshold)).cast("int")
    return (
        df.withColumn("__opens", opens)
        .withColumn(name, F.sum("__opens").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
        .drop("__opens")
    )


def _mark_bucketed(df: DataFrame, by: list, start: str, end: str, gap_hours: float,
                   gap_from: str, order, name: str, bucket_days: int) -> DataFrame:
    """``mark_episodes`` with the ordered scan split by time bucket.

    Rows are windowed per ``(by, bucket)``, the bucket being ``start``'s day
    number divided by ``bucket_days`` (null starts form their own, first,
    bucket).  Each bucket reports what the next one needs -- the end of its
    last row (``previous``) or its greatest end (``running_max``), and its
    count of opened episodes -- and a window over these per-bucket rows,
    which are far fewer than the rows, carries them across buckets.  The
    result equals the single scan: same opening rule, same numbering.
    """
    order_cols = [F.col(start), F.col(end)] + [F.col(c) for c in (order or [])]
    bucket = "__bucket"
    day = F.datediff(F.to_date(F.col(start)), F.lit(dt.date(1970, 1, 1)))
    rows = df.withColumn(bucket, F.floor(day / F.lit(int(bucket_days))))
    # One struct key per (group, bucket): struct equality treats null fields
    # as equal, so the joins below are plain equi-joins on it, and the rows
    # keep the hash partitioning of the first window throughout.
    rows = rows.withColumn("__key", F.struct(*[F.col(c) for c in by], F.col(bucket)))
    w = Window.partitionBy("__key").orderBy(*order_cols)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    across = Window.partitionBy(*[F.col("__key")[c] for c in by]).orderBy(F.col("__key")[bucket])
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    if gap_from == "previous":
        local, carry = F.lag(F.col(end)).over(w), F.last(F.col(end)).over(whole)
    elif gap_from == "running_max":
        local = F.max(F.col(end)).over(w.rowsBetween(Window.unboundedPreceding, -1))
        carry = F.max(F.col(end)).over(whole)
    else:
        raise ValueError(f"unknown gap_from {gap_from!r}")
    rows = rows.withColumns({
        "__local": local, "__carry": carry, "__rn": F.row_number().over(w),
    })
    carried = rows.groupBy("__key").agg(F.max("__carry").alias("__carry"))
    prev = F.lag("__carry").over(across) if gap_from == "previous" \
        else F.max("__carry").over(earlier)
    carried = carried.select("__key", prev.alias("__prev"))
    rows = rows.drop("__carry").join(carried, "__key")
    if gap_from == "previous":
        ref = F.when(F.col("__rn") == 1, F.col("__prev")).otherwise(F.col("__local"))
    else:
        ref = F.greatest(F.col("__local"), F.col("__prev"))
    threshold = F.lit(int(round(gap_hours * MICROS_PER_HOUR)))
    opens = (ref.isNull() | (micros_between(ref, F.col(start)) >= threshold)).cast("int")
    # Ordered by the first scan's row numbers: the joins may reorder rows
    # that tie on the order columns, and the running count must follow the
    # same order as the opening flags.
    numbered = Window.partitionBy("__key").orderBy("__rn")
    rows = rows.withColumn("__opens", opens).withColumn(
        "__run", F.sum("__opens").over(numbered.rowsBetween(Window.unboundedPreceding, 0)))
    totals = rows.groupBy("__key").agg(F.sum("__opens").alias("__n"))
    totals = totals.select("__key", F.sum("__n").over(earlier).alias("__offset"))
    rows = rows.join(totals, "__key")
    episode = F.when(F.col("__run").isNull() & F.col("__offset").isNull(), F.lit(None)) \
        .otherwise(F.coalesce(F.col("__offset"), F.lit(0)) + F.coalesce(F.col("__run"), F.lit(0)))
    return rows.withColumn(name, episode.cast("int")).drop(
        "__key", bucket, "__local", "__rn", "__prev", "__opens", "__run", "__offset")


def merge_episodes(df: DataFrame, by, start: str, end: str, gap_hours: float,
                   gap_from: str = "previous", out_start: str | None = None,
                   out_end: str | None = None, count_name: str | None = None,
                   episode_name: str = "episode", bucket_days: int | None = None) -> DataFrame:
    """One row per episode: ``by`` keys, episode number, earliest start, latest end.

    Unbucketed: one shuffle on ``by``; the window and the aggregate share its
    partitioning.  The closing aggregate combines partially, so even one very
    long episode is merged without gathering its rows in one place.
    """
    by = list(by)
    marked = mark_episodes(df, by, start, end, gap_hours, gap_from, name=episode_name,
                           bucket_days=bucket_days)
    aggs = [F.min(start).alias(out_start or start), F.max(end).alias(out_end or end)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return marked.groupBy(*by, episode_name).agg(*aggs)


def merge_day_spans(df: DataFrame, by, first: str, last: str, gap_days: int,
                    number: str = "period", count_name: str = "spans") -> DataFrame:
    """Join spans of whole days (``first`` to ``last``, both included) into periods per ``by`` group.

    A span belongs to the running period if it starts at most ``gap_days`` after the
    latest ``last`` so far.  One row per period: its number from 1, its days, the
    number of its spans, and ``covered``, the days on which any of them runs.

    Spans that start on one day are first reduced to a row, so a group never has
    more rows in a task than there are days, however many spans it holds.
    """
    by = list(by)
    days = df.groupBy(*by, first).agg(F.max(last).alias(last), F.count(F.lit(1)).alias(count_name))
    in_order = Window.partitionBy(*by).orderBy(first)
    days = days.withColumn("__so_far", F.max(last).over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    opens = F.coalesce(F.datediff(first, "__so_far") > gap_days, F.lit(True)).cast("int")
    new_days = F.greatest(F.datediff(last, F.greatest(F.date_sub(first, 1), "__so_far")), F.lit(0))
    return days.withColumns({number: F.sum(opens).over(in_order).cast("int"), "__new": new_days}) \
        .groupBy(*by, number).agg(
            F.min(first).alias(first), F.max(last).alias(last), F.sum(count_name).alias(count_name),
            F.sum("__new").cast("int").alias("covered"))
