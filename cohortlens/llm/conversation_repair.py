"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A conversation should open with at most one system turn and go on in pairs of a user
and an assistant turn.  An LR parser for that grammar reads the turns and may also
edit them: delete a turn, give it another role or insert an empty one.  It follows all
edits at once; stacks with an equal top are merged, and the cheapest stays, of equally
cheap ones the one whose edits come first in the alphabet.

A conversation that spans several partitions is parsed in parts, from every state that
the part may start in.  Only the costs of the first and last part of each partition
reach the driver, which chains them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.sources.storage import checkpoint_root

# The grammar: talk -> nothing | pairs | system pairs; pairs -> pair | pairs pair; pair -> user assistant.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (4, "u"): 2, (2, "a"): 5}
REDUCE = {5: ("pair", 2), 6: ("pairs", 1), 7: ("pairs", 2)}
GOTO = {(0, "pair"): 6, (1, "pair"): 6, (3, "pair"): 7, (4, "pair"): 7, (0, "pairs"): 3, (1, "pairs"): 4}
#: A stack for each state that can be on top between turns, and the turns that complete the talk from there.
STACKS = {0: (0,), 1: (0, 1), 2: (0, 2), 3: (0, 3), 4: (0, 1, 4)}
MISSING = {0: "", 1: "ua", 2: "a", 3: "", 4: ""}
LEGAL = {"su", "ua", "au"}
#: Places kept for each turn: two inserted before it, itself, and two at the end of the talk.
_PLACES = 5

KEEP, REROLE, DELETE, INSERT = "Keep", "Rerole", "Delete", "Insert"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
ROLES = {"u": "user", "a": "assistant"}
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
REPAIRED = "place long, turn long, role string, text string, edit string, fault string, illegal boolean, cost int"


class Path(NamedTuple):
    """The cheapest way from state ``start`` to ``stack``; ``rank`` orders the edits of all paths."""

    start: int
    cost: int
    rank: int
    stack: tuple[int, ...]


Edits = tuple[tuple[str, str], ...]
Step = tuple[int, tuple[Path, ...], tuple[tuple[int, Edits], ...]]


def push(stack: tuple[int, ...], role: str) -> tuple[int, ...] | None:
    """The stack after a turn of ``role`` (s, u or a) and all reductions; None if the grammar has no such turn there."""
    state = SHIFT.get((stack[-1], role))
    while state is not None:
        stack += (state,)
        if state not in REDUCE:
            return stack
        part, length = REDUCE[state]
        stack = stack[:-length]
        state = GOTO[stack[-1], part]
    return None


def _initials(edits: Edits) -> str:
    return "".join(kind[0] for kind, _ in edits)


def _dense(keys: list) -> dict:
    return {key: i for i, key in enumerate(sorted(set(keys)))}


def advance(paths: tuple[Path, ...], role: str, fault: str | None) -> Step:
    """Takes one turn: its least cost, the new paths, and for each the path it continues and the edits."""
    found: dict[tuple[int, int], tuple] = {}
    extra = int(fault == TRUNCATED)
    for i, path in enumerate(paths):
        fronts: list[tuple[tuple, Edits]] = [(path.stack, ())]
        for stack, inserted in fronts:
            cost = path.cost + COST[INSERT] * len(inserted)
            edits = [(DELETE, "", stack, COST[DELETE])]
            if fault not in (BLANK, DUPLICATE):
                edits.append((KEEP, role, push(stack, role), COST[KEEP] + extra))
                edits += [(REROLE, r, push(stack, r), COST[REROLE] + extra) for r in ROLES]
            for kind, as_role, after, more in edits:
                if after is not None:
                    made = (*inserted, (kind, as_role))
                    way = (cost + more, path.rank, _initials(made), i, after, made)
                    key = (path.start, after[-1])
                    found[key] = min(found.get(key, way), way, key=lambda w: w[:3])
            if len(inserted) < 2:
                fronts += [(after, (*inserted, (INSERT, r))) for r in ROLES if (after := push(stack, r))]
    least = min(way[0] for way in found.values())
    ranks = _dense([way[1:3] for way in found.values()])
    return least, tuple(Path(start, w[0] - least, ranks[w[1:3]], w[4]) for (start, _), w in found.items()), \
        tuple((w[3], w[5]) for w in found.values())


class Parser:
    """Parses turns; remembers every step, since few different ones occur."""

    def __init__(self) -> None:
        self._steps: dict[tuple, Step] = {}

    def parse(self, turns: list[tuple[str, str | None]], starts: list[int]) -> tuple[int, tuple[Path, ...], list]:
        """Parses (role initial, fault) pairs: a cost common to all paths, the paths, and how to trace them."""
        paths = tuple(Path(s, 0, 0, STACKS[s]) for s in starts)
        total, back = 0, []
        for turn in turns:
            key = (paths, turn)
            if key not in self._steps:
                self._steps[key] = advance(paths, *turn)
            cost, paths, made = self._steps[key]
            total += cost
            back.append(made)
        return total, paths, back

    def edits(self, turns: list[tuple[str, str | None]], start: int, end: int | None) -> tuple[list[Edits], int]:
        """The edits of each turn on the cheapest path from ``start`` to ``end``, and the state it ends in.

        Without ``end`` the talk ends here, and the path that is cheapest to complete counts.
        """
        _, paths, back = self.parse(turns, [start])
        ways = [i for i, p in enumerate(paths) if end in (None, p.stack[-1])]
        last = at = min(ways, key=lambda i: completed(paths[i]))
        out = []
        for made in reversed(back):
            at, edits = made[at]
            out.append(edits)
        return out[::-1], paths[last].stack[-1]


def completed(path: Path) -> tuple[int, int, str]:
    """What decides between paths at the end of a talk."""
    missing = MISSING[path.stack[-1]]
    return path.cost + COST[INSERT] * len(missing), path.rank, INSERT[0] * len(missing)


def chain(parts: list[dict]) -> list[tuple[int, int]]:
    """The states in which the cheapest path through the parts of one conversation enters and leaves each."""
    best = {0: Path(0, 0, 0, STACKS[0])}
    back: list[dict[int, int]] = []
    for part in parts:
        ways: dict[int, tuple] = {}
        for start, end, cost, rank in part["paths"]:
            if start in best:
                way = (best[start].cost + cost, (best[start].rank, rank), start)
                ways[end] = min(ways.get(end, way), way)
        ranks = _dense([rank for _, rank, _ in ways.values()])
        best = {end: Path(0, cost, ranks[rank], STACKS[end]) for end, (cost, rank, _) in ways.items()}
        back.append({end: start for end, (*_, start) in ways.items()})
    at, out = min(best, key=lambda end: completed(best[end])), []
    for step in reversed(back):
        out.append((step[at], at))
        at = step[at]
    return out[::-1]


def faults(turns: DataFrame) -> DataFrame:
    """``turns`` with ``fault``: blank, duplicate, truncated or null, the first that holds.

    A turn is blank without a visible character, a duplicate if its conversation has
    the same role and text earlier, and truncated if its last visible character is
    not one of ``.!?``.  A null text is blank; nulls equal each other.
    ``copy`` numbers equal turns of a conversation.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    last = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r")), F.lit(1))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text") \
        .withColumn("copy", F.row_number().over(same)).withColumn(
            "fault", F.when(last == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
            .when(~last.isin(*".!?"), TRUNCATED))


def _conversations(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[object, dict[str, list]]]:
    """The runs of rows that share ``conv_id``, each as one list per column."""
    held: dict[str, list] = {}
    current: object = None
    for batch in batches:
        rows = [batch.column(c).to_pylist() for c in columns]
        ids = batch.column("conv_id").to_pylist()
        at = 0
        for i in range(1, len(ids) + 1):
            if i == len(ids) or ids[i] != ids[at]:
                if held and ids[at] != current:
                    yield current, held
                    held = {}
                held = held or {c: [] for c in columns}
                current = ids[at]
                for c, values in zip(columns, rows):
                    held[c] += values[at:i]
                at = i
    if held:
        yield current, held


def _turns(rows: dict[str, list]) -> list[tuple[str, str | None]]:
    return [((role or "")[:1], fault) for role, fault in zip(rows["role"], rows["fault"])]


def _border_parts(turns: DataFrame) -> list[dict]:
    """The first and last conversation of each partition, with the cost from each state to each other."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser, ends = Parser(), []
        for found in _conversations(batches, ["place", "role", "fault"]):
            ends = [*ends[:1], found]
        for conv, rows in ends:
            read = _turns(rows)
            total, paths, _ = parser.parse(read, list(STACKS))
            yield pa.RecordBatch.from_arrays(
                [pa.array([None if conv is None else str(conv)], pa.string()), pa.array(rows["place"][:1], pa.int64()),
                 pa.array([read[-1][0]]), pa.array([[[p.start, p.stack[-1], total + p.cost, p.rank] for p in paths]],
                                                   pa.list_(pa.list_(pa.int64())))], ["conv", "place", "last", "paths"])

    return [r.asDict() for r in turns.select("conv_id", "place", "role", "fault").mapInArrow(
        parts, "conv string, place long, last string, paths array<array<long>>").orderBy("place").collect()]


def _edited(turns: dict[str, list], edits: list[Edits], before: str | None, end: int | None
            ) -> Iterator[tuple]:
    """A row of ``REPAIRED`` for each edit; ``end`` is the state in which the talk ends, if it does."""
    insert = lambda at, r: (at, None, ROLES[r], "", INSERT, None, False, COST[INSERT])
    for place, turn, role, text, fault, made in zip(
            turns["place"], turns["turn"], turns["role"], turns["text"], turns["fault"], edits):
        at, own = place * _PLACES, (role or "")[:1]
        for at, (kind, r) in enumerate(made, at):
            if kind == INSERT:
                yield insert(at, r)
            else:
                cost = COST[kind] + (fault == TRUNCATED and kind != DELETE)
                yield (at, turn, ROLES[r] if kind == REROLE else role, text, kind, fault,
                       before is not None and before + own not in LEGAL, cost)
        before = own
    if end is not None:
        for at, r in enumerate(MISSING[end], at + 1):
            yield insert(at, r)


def repair(turns: DataFrame) -> DataFrame:
    """The turns of each conversation with the cheapest edits that make its roles legal.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; they are taken by
    ``turn``, nulls first, and within it by role and text.  Roles go by their first
    letter.  Blank turns and duplicates must be deleted (cost 3); others may also get
    another role (2); an empty turn may be inserted anywhere (2), and a truncated
    turn that stays costs 1.  The result has a row for each edit: ``place`` orders them, ``edit`` is
    Keep, Rerole, Delete or Insert, and ``fault`` and ``illegal`` (a role that may not
    follow that of the turn before) describe the turn as it was.  The repaired
    conversation is what remains without the rows to delete.  Turns without a
    ``conv_id`` form one conversation; other columns are left out.
    """
    checkpoint_root(turns.sparkSession)
    # Cut by ranges, a conversation of any length is spread over partitions.
    ordered = faults(turns).repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(32))) \
        .sortWithinPartitions("conv_id", "turn", "role", "text", "copy") \
        .withColumn("place", F.monotonically_increasing_id()).drop("copy").checkpoint()

    borders = _border_parts(ordered)
    # By the place of a part's first turn: the states it starts and ends in, the role before it, and if the talk ends.
    known: dict[int, tuple[int, int, str | None, bool]] = {}
    for _, group in groupby(borders, lambda part: part["conv"]):
        parts, before = list(group), None
        for part, (start, end) in zip(parts, chain(parts)):
            known[part["place"]] = (start, end, before, part is parts[-1])
            before = part["last"]

    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(REPAIRED)])
    arrow = to_arrow_schema(schema)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = Parser()
        rows = ((conv, *row) for conv, held in _conversations(batches, ["place", "turn", "role", "text", "fault"])
                for row in edited(conv, held, parser))
        while some := list(islice(rows, 2000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), arrow.types)], schema=arrow)

    def edited(conv: object, turns: dict[str, list], parser: Parser) -> Iterator[tuple]:
        start, end, before, ends = known.get(turns["place"][0], (0, None, None, True))
        edits, end = parser.edits(_turns(turns), start, end)
        return _edited(turns, edits, before, end if ends else None)

    return ordered.mapInArrow(edit, schema)
