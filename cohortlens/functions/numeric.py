"""Numeric parsing of text values and R-style aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+\z"
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"


def is_integer_text(col: Column) -> Column:
    """Text that is an integer: optional sign and digits, nothing else."""
    return col.rlike(_INTEGER)


def is_number_text(col: Column) -> Column:
    """Text that is an integer or decimal number, white space allowed around it."""
    return col.rlike(_NUMBER)


def text_to_double(col: Column) -> Column:
    """The number in a text value, or null for anything that is not a number."""
    return F.when(is_number_text(col), F.trim(col).try_cast("double"))


def strict_sum(col: Column) -> Column:
    """Sum that is null as soon as one input is null (R's ``sum``)."""
    return F.when(F.count(col) == F.count(F.lit(1)), F.sum(col))


def strict_mean(col: Column) -> Column:
    """Mean that is null as soon as one input is null."""
    return F.when(F.count(col) == F.count(F.lit(1)), F.avg(col))


def strict_sd(col: Column) -> Column:
    """Sample standard deviation that is null as soon as one input is null."""
    return F.when(F.count(col) == F.count(F.lit(1)), F.stddev_samp(col))


def null_skipping_sum(col: Column) -> Column:
    """Sum over non-null values; 0 when every value is null."""
    return F.coalesce(F.sum(col), F.lit(0))


def count_distinct_with_null(*cols: Column) -> Column:
    """Exact distinct count in which a null value counts as one more value."""
    return F.count_distinct(F.struct(*cols))


def nullable_flag(cond: Column) -> Column:
    """1 when ``cond`` holds, 0 when it fails, null when it is null."""
    return F.when(cond, F.lit(1)).when(~cond, F.lit(0))
