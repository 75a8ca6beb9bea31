"""Top-1 per key without relying on row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sort_key(col: str, nulls_last: bool) -> list[Column]:
    c = F.col(col)
    return [c.isNull(), c] if nulls_last else [c]


def first_per_key(df: DataFrame, by, order, descending: bool = False,
                  nulls_last: bool = True, keep=None) -> DataFrame:
    """The first whole row per ``by`` group in a total order.

    ``order`` lists column names compared lexicographically, all ascending (or
    all descending with ``descending=True``); nulls sort last either way.
    Written as a min (or max) over a struct, so Spark aggregates partially
    before the shuffle and a group holding a large share of the rows never
    lands in one task whole.  ``keep`` selects the payload columns (default:
    all columns not in ``by``).  Include enough columns in ``order`` to make
    the order total.
    """
    by = list(by)
    keep = [c for c in (keep or df.columns) if c not in by]
    key_parts = []
    for c in order:
        if descending:
            # Largest first, nulls last: null must compare smallest.
            key_parts += [F.col(c).isNotNull(), F.col(c)] if nulls_last else [F.col(c)]
        else:
            key_parts += _sort_key(c, nulls_last)
    packed = F.struct(
        F.struct(*key_parts).alias("k"),
        F.struct(*[F.col(c) for c in keep]).alias("v"),
    )
    agg = F.max(packed) if descending else F.min(packed)
    return df.groupBy(*by).agg(agg.alias("__top")).select(*by, "__top.v.*")


def rank_in_order(df: DataFrame, order_cols, name: str = "rank") -> DataFrame:
    """Attach a unique 1-based rank in a global total order.

    Use only on results that are already small (one row per reported entity);
    a global window has a single partition.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)).cast("int"))
