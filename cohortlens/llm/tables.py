"""Joins with tables that are usually, but not always, small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def sent_if_small(table: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``table``, with a hint to broadcast it if its rows, which are counted, are at most ``most``.

    So the other side of a join stays where it is, however its keys are spread.
    A larger table is joined by a shuffle.  Rows should be of a few numbers or
    short names.
    """
    return F.broadcast(table) if table.count() <= most else table
