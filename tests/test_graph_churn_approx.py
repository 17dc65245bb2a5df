"""Identity stitching against union-find, churn model hold-out accuracy, sketch tolerances."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from clickscrub.operators.approx import approx_distinct_profile, sessions_per_user_quantiles
from clickscrub.operators.graph import identity_groups
from clickscrub.operators.identity import sessions_per_user
from clickscrub.plans.churn import train_churn_model
from clickscrub.schemas import EVENT_SCHEMA
from clickscrub.sources.tables import read_table


def union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, u in pairs:
        find(("s", s))
        if u is not None:
            a, b = find(("s", s)), find(("u", u))
            if a != b:
                parent[a] = b
    members = {}
    for n in list(parent):
        members.setdefault(find(n), []).append(n)
    out = {}
    for group in members.values():
        users = sorted((m[1] for m in group if m[0] == "u"), key=lambda x: x.encode())
        sessions = [m[1] for m in group if m[0] == "s"]
        for s in sessions:
            out[s] = (users[0] if users else None, len(sessions), len(users))
    return out


def test_identity_groups_match_union_find_with_a_hub_and_chains(spark):
    rnd = random.Random(3)
    pairs = [(f"s{i}", "1") for i in range(300)]  # made-up hub account seen on many sessions
    pairs += [(f"c{i}", f"c{i}") for i in range(50)] + [(f"c{i + 1}", f"c{i}") for i in range(49)]  # a long chain
    pairs += [(f"r{rnd.randrange(400)}", f"x{rnd.randrange(300)}") for _ in range(600)]
    pairs += [("lonely", None), ("1", None)]  # a session named like a user id stays apart
    rows = [(i, u, 1, s, None, None, None, None, None, None, None, None, None) for i, (s, u) in enumerate(pairs)]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = {r["session_id"]: (r["group_user"], r["group_sessions"], r["group_users"]) for r in identity_groups(events).collect()}
    assert got == union_find_groups(pairs)


def test_churn_model_learns_a_planted_signal(spark):
    rnd = random.Random(5)
    now = dt.datetime(2025, 9, 30)
    users, orders, lines = [], [], []
    oid = 0
    for uid in range(1, 601):
        loyal = uid % 2 == 0
        users.append((uid, 30, "F" if loyal else "M", "Email", now - dt.timedelta(days=800)))
        # Loyal customers order every month; churners bought a few times long ago.
        days = range(10, 720, 30) if loyal else [rnd.randrange(400, 700) for _ in range(2)]
        for d in days:
            oid += 1
            t = now - dt.timedelta(days=d)
            orders.append((oid, uid, "Complete", t, 1))
            lines.append((oid, uid, t, 10.0))
    u = spark.createDataFrame(users, "id long, age int, gender string, traffic_source string, created_at timestamp")
    o = spark.createDataFrame(orders, "order_id long, user_id long, status string, created_at timestamp, num_of_item int")
    ln = spark.createDataFrame(lines, "order_id long, user_id long, created_at timestamp, sale_price float")
    ev = spark.createDataFrame([], EVENT_SCHEMA)
    result = train_churn_model(u, o, ln, ev, horizon_days=90)
    assert result.holdout_auc > 0.9
    scores = {r["user_id"]: r["churn_risk"] for r in result.scores.collect()}
    assert len(scores) == 600
    loyal = sum(scores[i] for i in range(2, 601, 2)) / 300
    churners = sum(scores[i] for i in range(1, 601, 2)) / 300
    assert churners > loyal


def test_churn_model_learns_from_clicks(spark):
    now = dt.datetime(2025, 9, 30)
    users, orders, clicks = [], [], []
    for uid in range(1, 401):
        users.append((uid, 30, "F", "Email", now - dt.timedelta(days=800)))
        if uid > 380:
            continue  # never bought
        # Made-up customers alike in all but this: those who click before the cutoff buy after it.
        loyal = uid % 2 == 0
        times = [now - dt.timedelta(days=60)] + [now - dt.timedelta(days=i) for i in (0, 5) if loyal]
        orders += [(uid * 10 + i, uid, "Complete", t, 1) for i, t in enumerate(times)]
        if loyal:
            clicks += [(uid * 10 + i, str(uid), i, f"s{uid}", now - dt.timedelta(days=16), *[None] * 8) for i in range(5)]
    u = spark.createDataFrame(users, "id long, age int, gender string, traffic_source string, created_at timestamp")
    o = spark.createDataFrame(orders, "order_id long, user_id long, status string, created_at timestamp, num_of_item int")
    ln = spark.createDataFrame([], "order_id long, user_id long, created_at timestamp, sale_price float")
    result = train_churn_model(u, o, ln, spark.createDataFrame(clicks, EVENT_SCHEMA))
    assert result.holdout_auc > 0.8
    scores = {r["user_id"]: (r["days_since_last_order"], r["churn_risk"]) for r in result.scores.collect()}
    assert len(scores) == 400
    assert all((scores[i] == (None, None)) == (i > 380) for i in scores)


def test_approx_profile_within_five_percent(spark, tiny_tables):
    events = read_table(spark, tiny_tables, "web_events")
    approx = {r["column_name"]: r["approx_distinct"] for r in approx_distinct_profile(events).collect()}
    for c in events.columns:
        exact = events.select(c).where(F.col(c).isNotNull()).distinct().count()
        assert abs(approx[c] - exact) <= 0.05 * exact, c


def test_session_quantiles_rank_within_tolerance(spark, tiny_tables):
    events = read_table(spark, tiny_tables, "web_events")
    counts = sorted(r["sessions"] for r in sessions_per_user(events).collect())
    n = len(counts)
    for r in sessions_per_user_quantiles(events).collect():
        if r["q"] == 1.0:
            assert r["sessions"] == counts[-1]
            continue
        lo, hi = max(1, int((r["q"] - 0.01) * n)), min(n, int((r["q"] + 0.01) * n) + 1)
        assert r["sessions"] in counts[lo - 1:hi]
