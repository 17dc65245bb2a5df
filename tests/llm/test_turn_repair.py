"""Repair of conversations against a search through all edit lists.  All chat turns are made up for the tests."""

from __future__ import annotations

import random
import re

from clickscrub.llm import turn_repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string"


def try_all_edits(turns, limit):
    """Cheapest (cost, letters) among all edit lists of at most ``limit``."""

    def inserted(ways):
        out, last = list(ways), ways
        for _ in range(2):
            last = [(cost + 2, edits + "I", roles + role) for cost, edits, roles in last for role in "ua"]
            out += last
        return [w for w in out if w[0] <= limit and re.fullmatch("s?(ua)*u?", w[2])]

    ways = inserted([(0, "", "")])
    for turn in turns:
        after = []
        for cost, edits, roles in ways:
            after.append((cost + 3, edits + "D", roles))
            if turn != "-":
                extra = int(turn.isupper())
                if turn.lower() in "sua":
                    after.append((cost + extra, edits + "K", roles + turn.lower()))
                after += [(cost + 2 + extra, edits + "R", roles + role) for role in "ua"]
        ways = inserted(after)
    return min((cost, edits) for cost, edits, roles in ways if re.fullmatch("(s?(ua)+)?", roles))


def test_equals_search_through_all_edits():
    rng = random.Random(3)
    for _ in range(300):
        turns = "".join(rng.choices("suaSUAx-", k=rng.randint(0, 6)))
        found = turn_repair.cheapest_edits(turns)
        assert found == try_all_edits(turns, found[0] + 1), turns


def test_parts_of_long_conversations_join(monkeypatch):
    rng = random.Random(4)
    conversations = ["".join(rng.choices("suauaUA-x", k=40)) for _ in range(50)]
    whole = [turn_repair.cheapest_edits(c) for c in conversations]
    monkeypatch.setattr(turn_repair, "PART_TURNS", 7)
    assert whole == [turn_repair.cheapest_edits(c) for c in conversations]


def repaired(spark, rows):
    turns = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA).repartition(3)
    return {r.conv_id: r for r in turn_repair.repair_turns(turns).collect()}


def test_reports_faults_and_repair(spark):
    rows = [
        (1, 0, "user", "Hi."),
        (1, 1, "assistant", "Hello!"),
        (2, 0, "user", "Hi."),
        (2, 0, "user", "Hi."),
        (2, 3, "assistant", " \t"),
        (2, 4, "assistant", "Cut off"),
        (3, None, None, None),
        (None, 5, "tool", "What?"),
    ]
    found = repaired(spark, rows)
    assert (found[1].cost, found[1].audit) == (0, "KK")
    two = found[2]
    assert (two.gaps, two.blank, two.duplicate, two.truncated, two.illegal) == (2, 1, 1, 1, 2)
    assert (two.cost, two.audit) == (7, "KDDK")
    assert [tuple(t) for t in two.repaired] == [("user", "Hi."), ("assistant", "Cut off")]
    assert (found[3].gaps, found[3].blank, found[3].audit, found[3].repaired) == (0, 1, "D", [])
    assert (found[None].cost, found[None].audit) == (3, "D")


def test_no_turns(spark):
    assert repaired(spark, []) == {}
