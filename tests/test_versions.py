"""Comparison of stored versions against a full comparison, and what it reads."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickscrub.sinks import versions

DAY = dt.date(2025, 9, 1)
SCHEMA = "day date, id bigint, name string, city string"


def rows():
    return [(DAY + dt.timedelta(days=i % 3), i // 2, None if i % 5 else "x", "y" if i % 7 else None) for i in range(600)]


def stored(spark, tmp_path, name, content, levels=1):
    path = str(tmp_path / name)
    versions.store_version(spark.createDataFrame(content, SCHEMA), path, "day", "id", levels)
    return path


@pytest.mark.parametrize(("listed", "levels"), [(10_000, 2), (1, 1)])
def test_finds_exactly_the_differing_rows(spark, tmp_path, monkeypatch, listed, levels):
    monkeypatch.setattr(versions, "LISTED_LEAVES", listed)
    old = rows()
    new = old[:-1] + [old[3], (DAY, 2, "y", None), (DAY + dt.timedelta(days=9), 1, None, None)]
    new[10] = (*new[10][:2], "y", "x")
    new[12] = (*new[12][:2], new[12][3], new[12][2])  # the same values in other columns
    paths = stored(spark, tmp_path, "old", old, levels), stored(spark, tmp_path, "new", new, levels)
    found = Counter((r.change, r.day, r.id, r.name, r.city) for r in versions.compare_versions(spark, *paths, by="day").collect())
    expected = Counter({("added", *r): n for r, n in (Counter(new) - Counter(old)).items()})
    expected += Counter({("removed", *r): n for r, n in (Counter(old) - Counter(new)).items()})
    assert found == expected


def test_reads_only_leaves_that_differ(spark, tmp_path):
    old = rows()
    new = [*old[:-1], (*old[-1][:2], "changed", None)]
    paths = stored(spark, tmp_path, "old", old), stored(spark, tmp_path, "new", new)
    leaves = versions.differing_leaves(spark, *paths, by="day").collect()
    assert [(r.day, r.in_old, r.in_new) for r in leaves] == [(old[-1][0], True, True)]
    read = versions.compare_versions(spark, *paths, by="day").inputFiles()
    assert len(read) == 2
    assert len(spark.read.parquet(f"{paths[0]}/rows").inputFiles()) == 24


def test_compares_only_differing_rows_whole(spark, tmp_path):
    """Rows of a leaf that both versions hold are left out by their hashes before whole rows are grouped."""
    old = rows()
    new = [*old[:-1], (*old[-1][:2], "changed", None)]
    paths = stored(spark, tmp_path, "old", old), stored(spark, tmp_path, "new", new)
    found = versions.compare_versions(spark, *paths, by="day")
    assert {r.change for r in found.collect()} == {"added", "removed"}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan.split("Aggregate")[1]


def test_equal_versions(spark, tmp_path):
    table = spark.createDataFrame(rows(), SCHEMA)
    for name, parts in (("old", 1), ("new", 5)):
        versions.store_version(table.orderBy(F.rand(parts)).repartition(parts), str(tmp_path / name), "day", "id")
    found = versions.compare_versions(spark, str(tmp_path / "old"), str(tmp_path / "new"), by="day")
    assert found.count() == 0 and found.columns == ["change", "day", "id", "name", "city"]


def test_against_an_empty_version(spark, tmp_path):
    paths = stored(spark, tmp_path, "old", []), stored(spark, tmp_path, "new", rows()[:5])
    assert [r.change for r in versions.compare_versions(spark, *paths, by="day").collect()] == ["added"] * 5


def test_versions_of_different_depths(spark, tmp_path):
    paths = stored(spark, tmp_path, "old", rows()[:5]), stored(spark, tmp_path, "new", rows()[:5], levels=2)
    with pytest.raises(ValueError, match="different depths"):
        versions.compare_versions(spark, *paths, by="day")
