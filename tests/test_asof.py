"""Picking events inside windows, against a comparison of all pairs of made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cohortlens.operators.asof import pick_in_window


@pytest.mark.parametrize("pick", ["first", "last"])
@pytest.mark.parametrize("bucket_days", [1, 5, 1000])
def test_pick_equals_comparing_all_pairs(spark, pick, bucket_days):
    rng = random.Random(bucket_days)
    day = lambda: dt.datetime(1969, 12, 20) + dt.timedelta(hours=12 * rng.randrange(60))
    some = lambda make: make() if rng.random() > .05 else None
    who = lambda: rng.choice(["a", "a", "a", "b", None])
    events = [(who(), some(day), rng.choice(["x", "y", "z"])) for _ in range(80)]
    windows = [(i, who(), some(day), some(day)) for i in range(120)]
    got = pick_in_window(
        spark.createDataFrame(windows, "n int, k string, s timestamp_ntz, e timestamp_ntz"),
        spark.createDataFrame(events, "k string, at timestamp_ntz, id string"), ["k"], "s", "e", "at", "id", pick, bucket_days)
    want = {}
    for n, k, s, e in windows:
        inside = [(t, x) for j, t, x in events if j == k and t and s and e and s <= t < e]
        if inside:
            want[n] = min(inside) if pick == "first" else max(inside)
    assert {r.n: (r["at"], r["id"]) for r in got.collect()} == want and len(want) > 20
