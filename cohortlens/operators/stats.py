"""Contingency tables and Pearson's chi-squared test of independence."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def contingency(df: DataFrame, row: str, col: str, name: str = "n") -> DataFrame:
    """Counts for every (row, col) combination of levels present, zero cells included.

    Rows with a null in either column are dropped.  Counts come from one
    aggregation; the grid of levels is completed from that (already tiny)
    table of cells by spreading the set of column levels over each row level.
    """
    kept = df.filter(F.col(row).isNotNull() & F.col(col).isNotNull()).select(row, col)
    counts = kept.groupBy(row, col).agg(F.count(F.lit(1)).alias(name))
    grid = (
        counts.select(row, F.collect_set(col).over(Window.partitionBy()).alias("__levels"))
        .select(row, F.explode("__levels").alias(col))
        .distinct()
    )
    return (
        grid.join(counts, [row, col], "left")
        .select(row, col, F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name))
    )


def chi2_upper_tail(x: float, df: int) -> float:
    """P(X >= x) for a chi-squared variable with ``df`` degrees of freedom."""
    if x is None or df is None or df <= 0 or math.isnan(x):
        return float("nan")
    if x <= 0:
        return 1.0
    h = x / 2.0
    if df % 2 == 0:
        term, total = 1.0, 1.0
        for k in range(1, df // 2):
            term *= h / k
            total += term
        return math.exp(-h) * total
    total = math.erfc(math.sqrt(h))
    term = math.sqrt(h) / math.gamma(1.5)
    acc = term
    for k in range(2, (df - 1) // 2 + 1):
        term *= h / (k - 0.5)
        acc += term
    if df >= 3:
        total += math.exp(-h) * acc
    return total


def chi2_upper_tail_col(x: Column, df: Column) -> Column:
    """P(X >= x) as a column, evaluated in the JVM.

    The upper tail is the regularised upper incomplete gamma function
    ``Q(df / 2, x / 2)``, called through ``reflect`` from Commons Math, which
    every Spark distribution ships.  Null in, null out.
    """
    ok = x.isNotNull() & df.isNotNull() & (df > 0)
    a = F.when(ok, df.cast("double") / 2).otherwise(F.lit(1.0))
    h = F.when(ok, F.greatest(x.cast("double"), F.lit(0.0)) / 2).otherwise(F.lit(1.0))
    q = F.reflect(F.lit("org.apache.commons.math3.special.Gamma"),
                  F.lit("regularizedGammaQ"), a, h).cast("double")
    return F.when(ok, q)


def chi_squared(cells: DataFrame, row: str, col: str, n: str = "n",
                yates: bool | None = None) -> DataFrame:
    """Pearson's test over a complete contingency table (from :func:`contingency`).

    ``E = row total * column total / N``.  With ``yates`` (default: only for a
    2 x 2 table) each ``|O - E|`` is reduced by ``min(0.5, |O - E|)``.  One
    result row: ``statistic``, ``df``, ``p_value``, ``n``, plus
    ``statistic_plain`` (no correction).  With a single level on either side
    the statistic, df and p-value are null.
    """
    w_all = Window.partitionBy()
    w_row = Window.partitionBy(row)
    w_col = Window.partitionBy(col)
    o = F.col(n).cast("double")
    t = (
        cells.withColumn("__N", F.sum(n).over(w_all))
        .withColumn("__R", F.sum(n).over(w_row))
        .withColumn("__C", F.sum(n).over(w_col))
        .withColumn("__E", F.col("__R").cast("double") * F.col("__C") / F.col("__N"))
    )
    dev = F.abs(o - F.col("__E"))
    corrected = dev - F.least(F.lit(0.5), dev)
    summary = t.agg(
        F.count_distinct(F.col(row)).alias("__nr"),
        F.count_distinct(F.col(col)).alias("__nc"),
        F.coalesce(F.sum(F.col(n)), F.lit(0)).cast("long").alias("n"),
        F.sum(F.pow(o - F.col("__E"), 2) / F.col("__E")).alias("__plain"),
        F.sum(F.pow(corrected, 2) / F.col("__E")).alias("__yates"),
    )
    valid = (F.col("__nr") > 1) & (F.col("__nc") > 1)
    is_2x2 = (F.col("__nr") == 2) & (F.col("__nc") == 2)
    use_yates = is_2x2 if yates is None else F.lit(bool(yates))
    stat = F.when(valid, F.when(use_yates, F.col("__yates")).otherwise(F.col("__plain")))
    dof = F.when(valid, ((F.col("__nr") - 1) * (F.col("__nc") - 1)).cast("int"))
    out = summary.select(
        stat.alias("statistic"),
        dof.alias("df"),
        F.when(valid, F.col("__plain")).alias("statistic_plain"),
        F.col("n"),
    )
    return out.select(
        "statistic", "df",
        chi2_upper_tail_col(F.col("statistic"), F.col("df")).alias("p_value"),
        "statistic_plain",
        chi2_upper_tail_col(F.col("statistic_plain"), F.col("df")).alias("p_plain"),
        "n",
    )
