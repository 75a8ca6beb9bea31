"""Picking an event inside a window, without pairing every event with every window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.joins import join_null_safe


def pick_in_window(windows: DataFrame, events: DataFrame, keys, start: str, end: str, at: str,
                   tie: str, pick: str = "first", bucket_days: int = 365) -> DataFrame:
    """Each window that holds an event, with the ``at`` and ``tie`` of its first or last one.

    A window holds the events of its entity from ``start`` to just before ``end``
    (``timestamp_ntz`` columns); one with a null bound holds none.  Of events at the
    same time the least ``tie`` counts as first and the greatest as last.

    Events and windows are put in one order, and a running minimum (or maximum)
    carries the nearest event to each window.  This is done per time bucket; the
    nearest event of the other buckets comes from one row per bucket.  So an entity
    with very many events is split by time.
    """
    keys, first = list(keys), pick == "first"
    near, border = (F.min, start) if first else (F.max, end)
    bucket = lambda c: F.floor(F.datediff(F.col(c).cast("date"), F.lit(dt.date(1970, 1, 1))) / F.lit(bucket_days))
    event = events.filter(F.col(at).isNotNull()).select(
        *keys, bucket(at).alias("__bucket"), F.col(at).alias("__time"), F.struct(F.col(at), F.col(tie)).alias("__event"))
    asked = windows.filter(F.col(start) < F.col(end)).select(
        *keys, bucket(border).alias("__bucket"), F.col(border).alias("__time"), F.struct(*windows.columns).alias("__window"))

    # One row per bucket that has events or windows, with the nearest event beyond it.
    marks = event.groupBy(*keys, "__bucket").agg(near("__event").alias("__nearest")) \
        .unionByName(asked.select(*keys, "__bucket").distinct(), allowMissingColumns=True) \
        .groupBy(*keys, "__bucket").agg(F.first("__nearest", ignorenulls=True).alias("__nearest"))
    towards = F.col("__bucket").desc() if first else F.col("__bucket")
    beyond = marks.withColumn("__beyond", near("__nearest").over(
        Window.partitionBy(*keys).orderBy(towards).rowsBetween(Window.unboundedPreceding, -1))) \
        .filter(F.col("__beyond").isNotNull()).drop("__nearest")

    # At a shared time an event comes before a window's start, and after its end.
    line = F.col("__time").desc() if first else F.col("__time")
    events_first = F.col("__window").isNotNull() if first else F.col("__window").isNull()
    running = Window.partitionBy(*keys, "__bucket").orderBy(line, events_first) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = event.unionByName(asked, allowMissingColumns=True) \
        .withColumn("__found", near("__event").over(running)).filter(F.col("__window").isNotNull()) \
        .select(*keys, "__bucket", "__window", "__found")
    best = F.coalesce("__found", "__beyond")
    inside = best[at] < F.col(f"__window.{end}") if first else best[at] >= F.col(f"__window.{start}")
    return join_null_safe(found, beyond, [*keys, "__bucket"], "left").filter(inside) \
        .select("__window.*", best[at].alias(at), best[tie].alias(tie))
