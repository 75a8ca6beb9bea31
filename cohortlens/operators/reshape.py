"""Long-to-wide and wide-to-long reshaping with declared column levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_pivot(df: DataFrame, by, attr: str, value: str, levels, prefix: str = "x",
                absent: str = "TX") -> DataFrame:
    """One row per ``by`` group, one column ``<prefix><level>`` per level.

    A column holds the greatest non-null ``value`` of that level; null when the
    level is present with only null values; ``absent`` when the level does not
    occur in the group.  Levels are declared, so the schema never depends on
    the data.  One aggregation, no pivot shuffle of its own.
    """
    by = list(by)
    aggs = []
    for lv in levels:
        hit = F.col(attr) == F.lit(lv)
        present = F.max(hit.cast("int"))
        greatest = F.max(F.when(hit, F.col(value)))
        aggs.append(
            F.when(present == 1, greatest).otherwise(F.lit(absent)).alias(f"{prefix}{lv}")
        )
    return df.groupBy(*by).agg(*aggs)


def indicator_pivot(df: DataFrame, by, category: str, levels) -> DataFrame:
    """One 0/1 column per declared category level; 0 where the level is absent."""
    by = list(by)
    aggs = [
        F.max((F.col(category) == F.lit(lv)).cast("int")).alias(str(lv)) for lv in levels
    ]
    out = df.groupBy(*by).agg(*aggs)
    return out.fillna(0, subset=[str(lv) for lv in levels])


def unnest_wider(df: DataFrame, col: str, width: int, prefix: str | None = None) -> DataFrame:
    """Spread an array over ``<prefix>_1 .. <prefix>_width``, padded with nulls."""
    prefix = prefix or col
    spread = [F.get(F.col(col), i).alias(f"{prefix}_{i + 1}") for i in range(width)]
    return df.select(*[c for c in df.columns if c != col], *spread)


def longest_list(df: DataFrame, col: str) -> int:
    """Length of the longest array in ``col`` (a single bounded number)."""
    row = df.agg(F.max(F.size(col)).alias("k")).first()
    return int(row["k"] or 0)
