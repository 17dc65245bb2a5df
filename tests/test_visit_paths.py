"""Removal effects, frequent paths and common users against brute-force versions."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from clickscrub.operators.approx import common_values, sketch_sets
from clickscrub.operators.journeys import journey_steps, removal_effects
from clickscrub.operators.paths import frequent_paths, longest_only

CHANNELS = ["mail", "search", "video", "unused"]


def chance_of_conversion(journeys, removed=None):
    """Follow all journeys' steps one at a time until next to nobody is left on the way."""
    steps = {}
    for channels, bought in journeys:
        stops = ["start", *channels, "bought" if bought else "nothing"]
        for source, target in zip(stops, stops[1:]):
            steps.setdefault(source, []).append("nothing" if target == removed else target)
    there, bought = {"start": 1.0}, 0.0
    for _ in range(3000):
        after = {}
        for place, share in there.items():
            for target in steps[place]:
                after[target] = after.get(target, 0) + share / len(steps[place])
        bought += after.pop("bought", 0)
        after.pop("nothing", 0)
        there = after
    return bought


@pytest.mark.parametrize("buying", [0.2, 0])
def test_removal_effects_follow_every_journey(spark, buying):
    rng = random.Random(3)
    visits, journeys = [], []
    for user in range(40):
        open_channels = []
        for day in range(120 if user == 0 else rng.randint(1, 6)):
            channel, bought = rng.choice(CHANNELS[:3]), rng.random() < buying
            visits.append((user, day, channel, bought))
            open_channels.append(channel)
            if bought:
                journeys.append((open_channels, True))
                open_channels = []
        if open_channels:
            journeys.append((open_channels, False))
    rng.shuffle(visits)
    table = spark.createDataFrame(visits, "user int, day int, channel string, bought boolean")
    steps = journey_steps(table, "user", [F.col("day").asc()], "channel", "bought", num_ranges=5)
    found = removal_effects({(r.source, r.target): r.steps for r in steps.collect()}, CHANNELS)
    whole = chance_of_conversion(journeys)
    expected = {c: 1 - chance_of_conversion(journeys, c) / whole if whole else 0 for c in CHANNELS}
    assert found == pytest.approx(expected, abs=1e-9)


def test_no_journeys():
    assert removal_effects({}, CHANNELS) == dict.fromkeys(CHANNELS, 0)


@pytest.mark.parametrize("percent", [10, 30])
def test_longest_frequent_paths(spark, percent):
    rng = random.Random(percent)
    visits = ["".join(rng.choices("abbc", k=rng.randint(1, 8))) for _ in range(60)]
    counts = {}
    for visit in visits:
        for path in {part for size in range(1, 9) for part in combinations(visit, size)}:
            counts[path] = counts.get(path, 0) + 1
    frequent = {path: n for path, n in counts.items() if 100 * n >= percent * len(visits)}
    inner = {part for path in frequent for size in range(1, len(path)) for part in combinations(path, size)}
    table = spark.createDataFrame([(list(visit),) for visit in visits], "steps array<string>")
    paths = frequent_paths(table, "steps", percent)
    assert {tuple(r.path): r.visits for r in paths.collect()} == frequent
    assert {tuple(r.path): r.visits for r in longest_only(paths).collect()} == {
        path: n for path, n in frequent.items() if path not in inner
    }


def test_no_visits(spark):
    none = spark.createDataFrame([], "steps array<string>")
    assert longest_only(frequent_paths(none, "steps", 10)).count() == 0


def test_common_values(spark):
    """Small groups exactly, with empty text as a value; large ones within five standard errors."""
    ids = spark.range(200_000).select(F.col("id").cast("string").alias("value"))
    groups = {"a": "value < 60000", "b": "value >= 40000 AND value < 150000", "c": "value >= 150000", "d": "value < 900"}
    rows = [ids.where(rule).select(F.lit(name).alias("name"), "value") for name, rule in groups.items()]
    rows.append(spark.createDataFrame([("e", ""), ("e", "5"), ("e", "5"), ("f", ""), ("f", None), ("g", None)], "name string, value string"))
    table = rows[0]
    for more in rows[1:]:
        table = table.unionByName(more)
    found = {(r.first, r.second): r.common for r in common_values(sketch_sets(table, "name", "value"), "name").collect()}
    assert len(found) == 21
    assert found["d", "e"] == 1 and found["e", "f"] == 1 and found["a", "c"] == 0 and found["f", "g"] == 0
    assert abs(found["a", "b"] - 20_000) < 5 * (20_000 * 150_000 / 2**14) ** 0.5
