"""Repair the turns of conversations with as few edits as possible, so that user and assistant take turns.

A repaired conversation is empty, or one system turn at most and then pairs of
a user turn and an assistant turn.  Turns are kept, given another role, deleted
or inserted.  All ways to edit a conversation form a lattice: a node is a number
of turns read and the role written last.  Two searches cross it, one from each
end, always going on from the cheapest node (Dijkstra's method).  Where they
have met, they finish every crossing of the same cost; of the cheapest edit
lists, the first in alphabetical order is taken.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE_COST = 2
INSERT_COST = 2
DELETE_COST = 3
CUT_SHORT_COST = 1

WHITE_SPACE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
# Roles that may follow what was written last; "" is the beginning.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
LAWFUL_PAIRS = ("su", "ua", "au")

# A turn that must go; other turns are the initial of their role, in upper case when their text is cut short.
UNUSABLE = "-"
OTHER_ROLE = "x"

# Turns that one search covers; longer conversations are searched part by part.
PART_TURNS = 256

Edit = tuple[str, str, int, str]


def _inserts() -> list[Edit]:
    return [(last, role, INSERT_COST, "I") for last, roles in FOLLOWERS.items() for role in roles if role in ROLES]


@lru_cache
def _edits(turn: str) -> list[Edit]:
    """Ways to handle one turn: role written before, role written last afterwards, cost, and letter of the edit."""
    edits = [(last, last, DELETE_COST, "D") for last in FOLLOWERS]
    if turn == UNUSABLE:
        return edits
    extra = CUT_SHORT_COST if turn.isupper() else 0
    for last, roles in FOLLOWERS.items():
        for role in roles:
            if role == turn.lower():
                edits.append((last, role, extra, "K"))
            if role in ROLES:
                edits.append((last, role, REROLE_COST + extra, "R"))
    return edits


@lru_cache(maxsize=10_000)
def _search(turns: str, first: str, ends: tuple[str, ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits from ``first`` to one of ``ends``, searched from both sides."""
    count = len(turns)
    labels = [{(0, first): (0, "")}, {(count, last): (0, "") for last in ends}]
    heaps = [[(0, 0, 0, first)], [(0, 0, count, last) for last in ends]]
    done: list[set] = [set(), set()]
    best = float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, _, place, last = heapq.heappop(heaps[side])
        if (place, last) in done[side]:
            continue
        done[side].add((place, last))
        letters = labels[side][place, last][1]
        if side == 0:
            steps = [(place, after, c, x) for before, after, c, x in _inserts() if before == last]
            if place < count:
                steps += [(place + 1, after, c, x) for before, after, c, x in _edits(turns[place]) if before == last]
        else:
            steps = [(place, before, c, x) for before, after, c, x in _inserts() if after == last]
            if place > 0:
                steps += [(place - 1, before, c, x) for before, after, c, x in _edits(turns[place - 1]) if after == last]
        for to, role, extra, letter in steps:
            label = (cost + extra, letters + letter if side == 0 else letter + letters)
            if label < labels[side].get((to, role), (float("inf"), "")):
                labels[side][to, role] = label
                # Free edits always read a turn, so nodes of one cost are final in the order of turns read.
                heapq.heappush(heaps[side], (label[0], to if side == 0 else count - to, to, role))
        for node in [(place, last), *((to, role) for to, role, _, _ in steps)]:
            if node in labels[0] and node in labels[1]:
                best = min(best, labels[0][node][0] + labels[1][node][0])
    crossings = labels[0].keys() & labels[1].keys()
    return min((labels[0][n][0] + labels[1][n][0], labels[0][n][1] + labels[1][n][1]) for n in crossings)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a whole conversation, of equally cheap ones the first in ASCII order.

    ``turns`` has one character a turn: the initial of its role, in upper case
    if its text is cut short, ``x`` for other roles, ``-`` for turns that must go.
    """
    reached = {"": (0, "")}
    for start in range(0, max(len(turns), 1), PART_TURNS):
        part = turns[start : start + PART_TURNS]
        ends = [COMPLETE] if start + PART_TURNS >= len(turns) else [(last,) for last in FOLLOWERS]
        ways: dict[str, tuple[int, str]] = {}
        for first, (cost, letters) in reached.items():
            for end in ends:
                if first and end == ("",):
                    continue  # nothing leads back to the beginning
                if end == ("s",) and first not in ("", "s"):
                    continue
                if end == ("s",) and first == "" and "s" not in part.lower():
                    continue  # a system turn can only be kept, not made
                extra, more = _search(part, first, end)
                way = (cost + extra, letters + more)
                ways[end[0]] = min(ways.get(end[0], way), way)
        reached = ways
    return min(reached.values())


def apply_edits(turns: list[tuple[str | None, str | None]], edits: str) -> list[tuple[str, str]]:
    """The role and text of every turn after ``edits``; inserted turns have an empty text."""
    repaired, rest, last = [], iter(turns), ""
    for edit in edits:
        role, text = next(rest) if edit != "I" else (None, "")
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if last == "u" else "u"]
        repaired.append((role, text))
        last = role[0]
    return repaired


def _examine(turns: list[tuple[int | None, str | None, str | None]]) -> dict:
    """Faults of one conversation, and its repair."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    seen, marks, initials = set(), [], []
    for _, role, text in turns:
        words = (text or "").rstrip(WHITE_SPACE)
        initial = (role or "")[:1]
        mark = initial if initial and initial in "sua" else OTHER_ROLE
        if not words:
            faults["blank"] += 1
            mark = UNUSABLE
        elif (role, text) in seen:
            faults["duplicate"] += 1
            mark = UNUSABLE
        elif words[-1] not in ".!?":
            faults["truncated"] += 1
            mark = mark.upper()
        seen.add((role, text))
        marks.append(mark)
        initials.append(initial)
    numbers = {turn for turn, _, _ in turns if turn is not None}
    cost, audit = cheapest_edits("".join(marks))
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **faults,
        "illegal": sum(a + b not in LAWFUL_PAIRS for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits([t[1:] for t in turns], audit)],
    }


REPAIRS = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "repaired array<struct<role: string, text: string>>"
)
_ARROW_REPAIRS = pa.struct(
    [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)


def repair_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns`` (``id_col``, ``turn``, ``role``, ``text``).

    Turns are read in order of ``turn``, nulls first, then of role and text.  A
    turn's first fault counts: blank (null, empty or white space), duplicate
    (role and text of an earlier turn), truncated (its last character but white
    space is none of ``.!?``).  ``gaps`` counts the missing turn numbers and
    ``illegal`` the neighbours that may not follow each other.  ``audit`` has one
    letter an edit: Keep, Rerole, Delete, Insert.  Other columns are ignored, and
    without rows there is no result.  A conversation is repaired in one task.
    """
    id_type = turns.schema[id_col].dataType.simpleString()
    whole = turns.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_examine([(t["turn"], t["role"], t["text"]) for t in row.as_py()]) for row in batch.column(1)]
            columns = pa.array(found, _ARROW_REPAIRS).flatten()
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[id_col, *(f.name for f in _ARROW_REPAIRS)])

    return whole.mapInArrow(repair, f"`{id_col}` {id_type}, {REPAIRS}")
