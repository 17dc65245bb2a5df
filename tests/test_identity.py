"""Synthetic ids on small hand-computed batches, including the odd cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickscrub.operators.cleaning import clean_events
from clickscrub.operators.identity import (
    mean_sessions_per_user,
    batch_figures,
    drop_mixed_sessions,
    fill_from_single_known_user,
    impute_user_ids,
    mixed_sessions,
    synthetic_id_map,
)
from clickscrub.schemas import EVENT_SCHEMA

ID_DATE = dt.date(2024, 1, 31)
T0 = dt.datetime(2024, 1, 30, 8, 0, 0)


def row(i, user, session, source, etype, minute=None):
    created = T0 + dt.timedelta(minutes=minute if minute is not None else i)
    return (i, user, 1, session, created, "10.0.0.1", "c", "s", "00001", "Chrome", source, "/x", etype)


# Made-up click rows: two known users (2 and 3 sessions, so k = 2) and three anonymous sessions.
BASE = [
    row(1, "u1", "a", "Email", "home"),
    row(2, "u1", "b", "Email", "cart"),
    row(3, "u2", "c", "Organic", "home"),
    row(4, "u2", "d", "Organic", "home"),
    row(5, "u2", "e", "Organic", "product"),
    row(6, None, "f", "Adwords", "home"),
    row(7, None, "f", "Adwords", "product"),
    row(8, None, "g", "YouTube", "home"),
    row(9, None, "h", "Facebook", "home"),
    row(9, None, "h", "Facebook", "home"),
    row(10, "u1", "b", "Bing", "home"),
    row(11, "u1", "b", "Email", None),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def users_by_id(df):
    return sorted((r["id"], r["user_id"]) for r in df.select("id", "user_id").collect())


def test_k_is_the_half_to_even_mean(spark):
    fig = batch_figures(frame(spark, BASE)).first()
    assert fig["avg_sessions"] == 2.5
    assert fig["k"] == 2
    assert fig["anonymous_sessions"] == 3
    assert fig["synthetic_ids"] == 2 and fig["ids_floor"] == 1


def test_clean_events_hand_computed(spark):
    cleaned = clean_events(frame(spark, BASE), ID_DATE)
    assert users_by_id(cleaned) == [
        (1, "u1"),
        (2, "u1"),
        (3, "u2"),
        (4, "u2"),
        (5, "u2"),
        (6, "fake_id_1_2024-01-31"),
        (7, "fake_id_1_2024-01-31"),
        (8, "fake_id_1_2024-01-31"),
        (9, "fake_id_2_2024-01-31"),
    ]
    assert cleaned.columns == list(EVENT_SCHEMA.names)


def test_floor_remainder_leaves_last_sessions_without_id(spark):
    m = synthetic_id_map(frame(spark, BASE), ID_DATE, remainder="null")
    got = {r["session_id"]: r["synthetic_user_id"] for r in m.collect()}
    assert got == {"f": "fake_id_1_2024-01-31", "g": "fake_id_1_2024-01-31", "h": None}


def test_impute_keeps_every_row_and_real_id(spark):
    events = frame(spark, BASE)
    imputed = impute_user_ids(events, ID_DATE)
    assert imputed.count() == events.count()
    real = {r[0] for r in events.where(F.col("user_id").isNotNull()).select("user_id").distinct().collect()}
    assert real <= {r[0] for r in imputed.select("user_id").distinct().collect()}
    assert imputed.where(F.col("user_id").isNull()).count() == 0


def test_mixed_session_keep_gets_synthetic_id_and_drop_removes_it(spark):
    rows = BASE + [row(12, None, "a", "Email", "home")]
    kept = clean_events(frame(spark, rows), ID_DATE)
    ids = dict(users_by_id(kept))
    # Session a is now anonymous and sorts first, so it opens the first synthetic user.
    assert ids[12] == "fake_id_1_2024-01-31"
    assert ids[1] == "u1"
    dropped = clean_events(frame(spark, rows), ID_DATE, mixed="drop")
    assert 1 not in dict(users_by_id(dropped)) and 12 not in dict(users_by_id(dropped))
    assert [r["session_id"] for r in mixed_sessions(frame(spark, rows)).collect()] == ["a"]
    assert drop_mixed_sessions(frame(spark, rows)).where(F.col("session_id") == "a").count() == 0


def test_fewer_anonymous_sessions_than_k(spark):
    rows = [r for r in BASE if r[3] != "g" and r[3] != "h"]
    m = synthetic_id_map(frame(spark, rows), ID_DATE, remainder="null").collect()
    assert [(r["session_id"], r["synthetic_user_id"]) for r in m] == [("f", None)]
    m = synthetic_id_map(frame(spark, rows), ID_DATE).collect()
    assert [(r["session_id"], r["synthetic_user_id"]) for r in m] == [("f", "fake_id_1_2024-01-31")]


def test_batch_without_anonymous_sessions_passes_through_when_asked(spark):
    rows = [r for r in BASE if r[1] is not None]
    out = clean_events(frame(spark, rows), ID_DATE, validate="if_anonymous")
    assert sorted(r["id"] for r in out.collect()) == [1, 2, 3, 4, 5, 10, 11]
    out = clean_events(frame(spark, rows), ID_DATE)
    assert sorted(r["id"] for r in out.collect()) == [1, 2, 3, 4, 5]


def test_same_id_under_two_users_keeps_both(spark):
    rows = BASE + [row(1, "u2", "c", "Email", "home")]
    out = clean_events(frame(spark, rows), ID_DATE)
    assert sorted(u for i, u in users_by_id(out) if i == 1) == ["u1", "u2"]


def test_no_known_users_means_one_id_per_session(spark):
    rows = [r for r in BASE if r[1] is None]
    fig = batch_figures(frame(spark, rows)).first()
    assert fig["avg_sessions"] is None and fig["k"] == 1
    m = {r["session_id"]: r["synthetic_user_id"] for r in synthetic_id_map(frame(spark, rows), ID_DATE).collect()}
    assert m == {"f": "fake_id_1_2024-01-31", "g": "fake_id_2_2024-01-31", "h": "fake_id_3_2024-01-31"}


def test_null_session_stays_null_and_shifts_nothing(spark):
    rows = BASE + [row(13, None, None, "Email", "home")]
    imputed = dict(users_by_id(impute_user_ids(frame(spark, rows), ID_DATE)))
    assert imputed[13] is None
    assert imputed[9] == "fake_id_2_2024-01-31"


def test_fill_from_single_known_user(spark):
    rows = BASE + [row(14, None, "a", "Email", "home"), row(15, "u3", "c", "Email", "home"), row(16, None, "c", "Email", "home")]
    filled = dict(users_by_id(fill_from_single_known_user(frame(spark, rows))))
    assert filled[14] == "u1"
    assert filled[16] is None  # session c has two known users
    assert filled[6] is None  # fully anonymous session


def test_per_date_groups_match_single_batches(spark):
    day2 = [(i + 100, u, s, c, t, *rest) for (i, u, s, c, t, *rest) in [
        (r[0], r[1], r[2], r[3], r[4] + dt.timedelta(days=1), *r[5:]) for r in BASE
    ]]
    both = frame(spark, BASE + day2).withColumn("delivery_date", F.to_date("created_at"))
    grouped = clean_events(both, F.date_add(F.col("delivery_date"), 1), by=["delivery_date"])
    one = clean_events(frame(spark, BASE), ID_DATE)
    first_day = grouped.where(F.col("delivery_date") == dt.date(2024, 1, 30)).drop("delivery_date")
    assert sorted(map(tuple, first_day.collect())) == sorted(map(tuple, one.select(*first_day.columns).collect()))


@pytest.mark.parametrize("option", [{"mixed": "sometimes"}, {"validate": "never"}, {"remainder": "drop"}])
def test_options_are_checked(spark, option):
    with pytest.raises(ValueError):
        clean_events(frame(spark, BASE), ID_DATE, **option)


def test_passthrough_is_decided_per_group(spark):
    known_only = [r for r in BASE if r[1] is not None]
    day2 = [(r[0] + 100, *r[1:4], r[4] + dt.timedelta(days=1), *r[5:]) for r in BASE]
    both = frame(spark, known_only + day2).withColumn("delivery_date", F.to_date("created_at"))
    out = clean_events(both, F.date_add(F.col("delivery_date"), 1), by=["delivery_date"], validate="if_anonymous")
    first = sorted(r["id"] for r in out.where(F.col("delivery_date") == dt.date(2024, 1, 30)).collect())
    second = sorted(r["id"] for r in out.where(F.col("delivery_date") == dt.date(2024, 1, 31)).collect())
    assert first == [1, 2, 3, 4, 5, 10, 11]  # no anonymous session: rows as read
    assert second == [101, 102, 103, 104, 105, 106, 107, 108, 109]  # cleaned


def test_ids_follow_the_order_of_sessions(spark):
    rows = BASE + [row(20 + i, None, f"z{i:03d}", "Email", "home") for i in range(40)]
    k = mean_sessions_per_user(frame(spark, rows)).first()["k"]
    sessions = sorted({r[3] for r in rows if r[1] is None and r[3] is not None})
    got = {r["session_id"]: (r["session_rank"], r["slot"]) for r in synthetic_id_map(frame(spark, rows), ID_DATE).collect()}
    assert got == {session: (i + 1, i // k) for i, session in enumerate(sessions)}
