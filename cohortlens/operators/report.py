"""Grouped summary tables with a total column, transposed for reporting."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summarise_with_total(df: DataFrame, group: str, aggregates: dict[str, Column],
                         derived: dict[str, Callable[[dict[str, Column]], Column]],
                         total_label: str = "All") -> DataFrame:
    """The same measures per ``group`` value and over all rows.

    ``aggregates`` are aggregate expressions; ``derived`` are computed from
    them in a second projection (so a ratio never binds to an input column of
    the same name).  One ``rollup`` computes the groups and the total in a
    single aggregation.
    """
    agg_cols = [expr.alias(f"__a_{name}") for name, expr in aggregates.items()]
    rolled = df.rollup(group).agg(*agg_cols, F.grouping(group).alias("__total"))
    label = F.when(F.col("__total") == 1, F.lit(total_label)).otherwise(F.col(group))
    refs = {name: F.col(f"__a_{name}") for name in aggregates}
    out_cols = [label.alias(group)]
    for name in list(aggregates) + list(derived):
        if name in aggregates:
            out_cols.append(refs[name].cast("double").alias(name))
        else:
            out_cols.append(derived[name](refs).cast("double").alias(name))
    return rolled.select(*out_cols)


def report_table(summary: DataFrame, group: str, names: Sequence[str],
                 levels: Sequence[str], digits: int = 3) -> DataFrame:
    """Transpose a summary: one row per statistic, one column per group level.

    Values are rounded half to even.  Levels without rows give nulls, and an
    empty summary gives a row of nulls per statistic.  The rows come sorted in
    the order of ``names``.
    """
    every = summary.sparkSession.range(1).select(
        F.lit(None).cast("string").alias(group), F.explode(F.lit(list(names))).alias("name"),
        F.lit(None).cast("double").alias("value"))
    long = summary.unpivot([group], list(names), "name", "value").unionByName(every)
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("name"))
    wide = (
        long.withColumn("__ord", order)
        .groupBy("__ord", "name")
        .pivot(group, list(levels))
        .agg(F.max(F.bround(F.col("value"), digits)))
    )
    for lv in levels:
        wide = wide.withColumn(lv, F.col(lv).cast("double"))
    return wide.orderBy("__ord").select("name", *levels)


def ratio(num: str, den: str) -> Callable[[dict[str, Column]], Column]:
    """A share of two aggregates; null when the denominator is 0 or null."""
    return lambda a: F.try_divide(a[num].cast("double"), a[den].cast("double"))


def difference(*terms: str) -> Callable[[dict[str, Column]], Column]:
    """First aggregate minus the others."""
    def compute(a: dict[str, Column]) -> Column:
        out = a[terms[0]]
        for t in terms[1:]:
            out = out - a[t]
        return out
    return compute
