"""Survivor choice of the dedupe, allow-lists and NULL fills on test-built rows."""

from __future__ import annotations

import datetime as dt

from clickscrub.operators.dedupe import distinct_rows, keep_first
from clickscrub.operators.filters import fill_missing, keep_allowed, rows_missing

T = dt.datetime(2025, 9, 1, 12, 0, 0)


def test_earliest_created_at_wins_null_last_then_smallest_columns(spark):
    rows = [
        (1, "u", None, "z"),
        (1, "u", T + dt.timedelta(seconds=5), "b"),
        (1, "u", T + dt.timedelta(seconds=5), "a"),
        (1, None, None, "q"),
        (1, None, None, None),
        (2, "u", None, "y"),
        (2, "u", None, "x"),
    ]
    df = spark.createDataFrame(rows, "id long, user_id string, created_at timestamp, other string")
    out = {(r["id"], r["user_id"]): (r["created_at"], r["other"]) for r in keep_first(
        df, ["id", "user_id"], order=["created_at"], nulls_last=["created_at"]).collect()}
    assert out == {
        (1, "u"): (T + dt.timedelta(seconds=5), "a"),
        (1, None): (None, None),
        (2, "u"): (None, "x"),
    }


def test_flood_of_copies_collapses_to_one_row(spark):
    copies = spark.range(0, 20000).selectExpr(
        "7L as id", "'u' as user_id", "timestamp'2025-09-01 00:00:00' as created_at", "'same' as other"
    ).repartition(8)
    out = keep_first(copies, ["id", "user_id"], order=["created_at"], nulls_last=["created_at"])
    assert out.count() == 1


def test_allow_lists_are_exact_and_drop_null(spark):
    df = spark.createDataFrame(
        [("Email",), ("email",), ("Email ",), (None,), ("Organic",)], "traffic_source string"
    )
    kept = keep_allowed(df, {"traffic_source": ["Email", "Organic"]})
    assert sorted(r[0] for r in kept.collect()) == ["Email", "Organic"]


def test_fill_touches_only_strings_and_subset(spark):
    df = spark.createDataFrame([(None, None, ""), ("x", 1, None)], "a string, n int, b string")
    assert fill_missing(df, "Suli").collect() == [("Suli", None, ""), ("x", 1, "Suli")]
    assert fill_missing(df, "?", subset=["b", "n"]).collect() == [(None, None, ""), ("x", 1, "?")]


def test_rows_missing_ignores_blank_text(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " ")], "id int, brand string")
    assert [r["id"] for r in rows_missing(df, "brand").collect()] == [1]


def test_distinct_rows_keep_few_columns_and_tell_all_others_apart(spark):
    rows = [("s", 1, "a", "b"), ("s", 1, "a", "b"), ("s", 1, "ab", ""), ("s", 1, "", "ab"), ("s", 1, None, "ab"), ("s", 1, "ab", None), (None, 2, None, None)]
    table = spark.createDataFrame([*rows, rows[-1]], "session string, at int, city string, page string")
    found = distinct_rows(table, ["session", "at"])
    assert sorted(found.collect(), key=str) == sorted(table.distinct().select("session", "at").collect(), key=str)
    keys = found._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [")[1].split("]")[0]
    assert "city" not in keys and "page" not in keys
