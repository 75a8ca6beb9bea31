"""Hierarchical code families, tested by prefix on the raw code text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def starts_with_any(col: Column, prefixes) -> Column:
    """True when ``col`` starts with any prefix; null for a null code."""
    return reduce(lambda a, b: a | b, [col.startswith(p) for p in prefixes])


def in_families(col: Column, include=(), exclude=()) -> Column:
    """Keep-predicate for code families: any include prefix, no exclude prefix.

    A null code never passes, also when only exclusions are given.
    """
    keep = col.isNotNull()
    if include:
        keep = keep & starts_with_any(col, include)
    if exclude:
        keep = keep & ~starts_with_any(col, exclude)
    return keep


def first_family(col: Column, prefixes) -> Column:
    """The first prefix, in the order given, that ``col`` starts with."""
    return F.coalesce(*[F.when(col.startswith(p), F.lit(p)) for p in prefixes])


def label_by_prefix(col: Column, labelled) -> Column:
    """Label of the first ``(label, prefix)`` pair whose prefix matches."""
    return F.coalesce(*[F.when(col.startswith(p), F.lit(lbl)) for lbl, p in labelled])
