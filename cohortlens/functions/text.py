"""Text rules over free-text columns: case-sensitive substring tests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, StudyConfig


def contains_any(col: Column, phrases) -> Column:
    """True when ``col`` contains any of ``phrases`` (case-sensitive, untrimmed)."""
    return reduce(lambda a, b: a | b, [col.contains(p) for p in phrases])


def conduction_flags(text: Column, cfg: StudyConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """0/1 flags for bundle-branch and fascicular blocks in one text line.

    LBBB and RBBB are phrase tests.  A fascicular-block line is LAFB when it
    also names the anterior fascicle and LPFB otherwise.
    """
    fascicular = contains_any(text, cfg.fascicular_phrases)
    anterior = text.contains(cfg.anterior_phrase)
    return {
        "LBBB": contains_any(text, cfg.lbbb_phrases).cast("int"),
        "RBBB": contains_any(text, cfg.rbbb_phrases).cast("int"),
        "LAFB": (fascicular & anterior).cast("int"),
        "LPFB": (fascicular & ~anterior).cast("int"),
    }


def any_flag(text: Column, cfg: StudyConfig = DEFAULT_CONFIG) -> Column:
    """True when the line sets at least one conduction flag."""
    return (
        contains_any(text, cfg.lbbb_phrases)
        | contains_any(text, cfg.rbbb_phrases)
        | contains_any(text, cfg.fascicular_phrases)
    )


def is_paced_text(text: Column, cfg: StudyConfig = DEFAULT_CONFIG) -> Column:
    """A paced rhythm is named and no nodal pacemaker text is present."""
    return contains_any(text, cfg.paced_phrases) & ~text.contains(cfg.paced_veto_phrase)


def mentions_block_any_case(text: Column, cfg: StudyConfig = DEFAULT_CONFIG) -> Column:
    """The lower-cased text mentions a bundle-branch or fascicular block."""
    return contains_any(F.lower(text), cfg.block_audit_stems)
