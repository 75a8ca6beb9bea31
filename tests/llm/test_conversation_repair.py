"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from cohortlens.llm import conversation_repair as repairs

SPACE = " \t\n\x0b\x0c\r"


def fault(turns: list[tuple], i: int) -> str | None:
    role, text = turns[i]
    shown = (text or "").strip(SPACE)
    if not shown:
        return "blank"
    return "duplicate" if (role, text) in turns[:i] else None if shown[-1] in ".!?" else "truncated"


def cheapest(turns: list[tuple], merge: bool) -> tuple[int, str]:
    """Least (cost, initials of the edits): ways are tried in that order, equal states once if ``merge``."""
    faults = [fault(turns, i) for i in range(len(turns))]
    ways, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, roles = heapq.heappop(ways)
        state = (i, roles[-1:] if merge else roles)
        if merge and state in seen:
            continue
        seen.add(state)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        options = [(2, "I", i, r) for r in "ua"]
        if i < len(turns):
            options.append((3, "D", i + 1, ""))
            if faults[i] not in ("blank", "duplicate"):
                cut = faults[i] == "truncated"
                options += [(cut, "K", i + 1, (turns[i][0] or "?")[:1]), *((2 + cut, "R", i + 1, r) for r in "ua")]
        for more, name, at, role in options:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(ways, (cost + more, audit + name, at, roles + role))


def found(rows: list) -> tuple[int, str, str, list]:
    """Cost, initials, roles and faults that the operator's rows state."""
    rows = sorted(rows, key=lambda r: r.place)
    kept = [r for r in rows if r.edit != "Delete"]
    assert all(r.text == "" and r.turn is None for r in rows if r.edit == "Insert")
    assert all(r.role in ("user", "assistant") for r in rows if r.edit in ("Insert", "Rerole"))
    return sum(r.cost for r in rows), "".join(r.edit[0] for r in rows), "".join(r.role[0] for r in kept), \
        [(r.fault, r.illegal) for r in rows if r.edit != "Insert"]


def described(turns: list[tuple]) -> list:
    initials = [(role or "")[:1] for role, _ in turns]
    return [(fault(turns, i), i > 0 and initials[i - 1] + initials[i] not in ("su", "ua", "au")) for i in range(len(turns))]


def talk(rng: random.Random, n: int) -> list[tuple]:
    roles, ends = ["system", "user", "user", "assistant", "assistant", "tool", None, "u"], [".", "?", "!\n ", "", ","]
    return [(rng.choice(roles[:rng.choice([4, 8])]), rng.choice([None, "", " \n", *[f"t{rng.randrange(9)}{rng.choice(ends)}"] * 9]))
            for _ in range(n)]


def test_short_talks_match_a_search_over_all_edits(spark):
    rng = random.Random(1)
    talks = {i: talk(rng, rng.randrange(1, 6)) for i in range(250)}
    talks |= {1000: [("user", "Hi.")], 1001: [("system", "Be kind.")], 1002: [("assistant", "x"), ("user", "y.")]}
    rows = [(c, t, role, text, 0) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    by_talk: dict = {}
    for r in repairs.repair(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int")).collect():
        by_talk.setdefault(r.conv_id, []).append(r)
    for c, turns in talks.items():
        cost, audit, roles, faults = found(by_talk[c])
        assert (cost, audit) == cheapest(turns, merge=False), turns
        assert re.fullmatch("(s?(ua)+)?", roles) and faults == described(turns)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_talks_that_span_partitions(spark, seed):
    rng = random.Random(seed)
    talks = {c: [(role, f"{text or ''}{i if rng.random() < .9 else ''}{rng.choice(['.', '', '?'])}")
                 for i, (role, text) in enumerate(talk(rng, n))] for c, n in (("b", 1500), ("a", 5), ("c", 300), (None, 20))}
    rows = [(c, t, *turn) for c, turns in talks.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = repairs.repair(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string"))
        assert got.rdd.getNumPartitions() > 4
        by_talk: dict = {}
        for r in got.collect():
            by_talk.setdefault(r.conv_id, []).append(r)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for c, turns in talks.items():
        cost, audit, _, faults = found(by_talk[c])
        assert (cost, audit) == cheapest(turns, merge=True) and faults == described(turns)


def test_null_turns_come_first_and_equal_rows_are_duplicates(spark):
    rows = [(1, 2, "assistant", "Yes."), (1, 2, "assistant", "Yes."), (1, None, "user", "Really?"), (1, 1, None, None)]
    got = repairs.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [(r.turn, r.edit, r.fault) for r in got.orderBy("place").collect()] == [
        (None, "Keep", None), (1, "Delete", "blank"), (2, "Keep", None), (2, "Delete", "duplicate")]
    assert repairs.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
