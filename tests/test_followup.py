"""Patients followed beside comparable others, against a plain version."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import followup
from cohortlens.plans._base import open_study


def plain_matches(rows, end):
    """The same table by looking at every pair of patients."""
    of = {}
    for r in rows:
        of.setdefault(r.PID, set()).add((r.TAVI_YMD, r.GROUP, r.DEV_DATE, r.DOB, r.DOD, r.SEX))
    of = {p: next(iter(v)) for p, v in of.items() if p is not None and len(v) == 1}
    of = {p: v for p, v in of.items() if None not in (v[0], v[3], v[5])}
    out = set()
    for pid, (index, group, device, born, _, sex) in of.items():
        if group not in ("Early", "Late"):
            continue
        day = (device - index).days

        def follow(who, control):
            index, _, device, _, death, _ = of[who]
            start = index + dt.timedelta(day)
            if start > end or death and start > death or control and device and device <= start:
                return None
            last = min(d for d in (death, end, device if control else None) if d)
            return (last - start).days, int(last == death)

        if follow(pid, False) is None:
            continue
        out.add((pid, 0, pid, day, *follow(pid, False)))
        near = sorted((abs((v[3] - born).days), p) for p, v in of.items()
                      if p != pid and v[5] == sex and abs((v[3] - born).days) <= 730 and follow(p, True))
        out |= {(pid, n, p, day, *follow(p, True)) for n, (_, p) in enumerate(near[:4], 1)}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matched_patients(spark, data_root, folder):
    s = open_study(spark, f"{data_root}/{folder}")
    end = s.reg.population.agg(F.max("PROC_YMD")).first()[0].date()
    got = [tuple(r) for r in followup.matched_pacing_survival(spark, f"{data_root}/{folder}").collect()]
    assert len(got) == len(set(got)) and set(got) == plain_matches(s.cohort.collect(), end)


def test_nearest_births_among_many_on_one_day_and_few_elsewhere(spark):
    rng = random.Random(3)
    day = lambda: dt.date(1940, 1, 1) + dt.timedelta(rng.choice([0, 0, 0, rng.randrange(4000)]))
    people = [(f"{i:04}", rng.choice("MK"), day(), rng.randrange(40)) for i in range(600)]
    cases = people[:80]
    frame = lambda rows, last: spark.createDataFrame(rows, f"PID string, SEX string, DOB date, {last} int")
    got = {tuple(r) for r in followup.nearest_births(frame(cases, "day"), frame(people, "last"), 4, 730).collect()}
    want = set()
    for pid, sex, born, on in cases:
        near = sorted((abs((b - born).days), p) for p, x, b, last in people if p != pid and x == sex and last >= on)
        want |= {(pid, p, n) for n, (d, p) in enumerate(near[:4], 1) if d <= 730}
    assert got == want
