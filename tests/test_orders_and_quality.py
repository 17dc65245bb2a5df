"""Order lifecycle checks and click quality findings on test-built rows."""

from __future__ import annotations

import datetime as dt

from clickscrub.plans import audit_queries
from clickscrub.operators.orders import domain_checks, lifecycle_violations, stage_time_order
from clickscrub.operators.quality import id_reuse, sequence_gaps
from clickscrub.schemas import EVENT_SCHEMA

T = dt.datetime(2025, 1, 1)


def d(days):
    return T + dt.timedelta(days=days)


def test_stage_time_order_reports_first_backward_stage(spark):
    rows = [
        (1, d(0), d(1), d(2), d(3)),  # fine
        (2, d(5), d(1), None, None),  # shipped before created
        (3, d(0), None, d(2), d(1)),  # returned before delivered, shipped missing
        (4, d(0), d(0), d(0), d(0)),  # equal times are fine
        (5, d(0), d(4), d(3), d(2)),  # delivered is the first bad stage
    ]
    orders = spark.createDataFrame(rows, "order_id long, created_at timestamp, shipped_at timestamp, delivered_at timestamp, returned_at timestamp")
    got = {r["order_id"]: (r["bad_stage"], r["stage_time"], r["previous_time"]) for r in stage_time_order(orders).collect()}
    assert got == {2: ("shipped", d(1), d(5)), 3: ("returned", d(1), d(2)), 5: ("delivered", d(3), d(4))}
    gaps = lifecycle_violations(orders).first()
    assert (gaps["delivered_not_shipped"], gaps["returned_not_delivered"]) == (1, 0)


def test_domain_checks_are_exact(spark):
    rows = [("Complete", "M", 1), ("complete", "F", 0), ("Shipped ", None, None), (None, "X", 2)]
    orders = spark.createDataFrame(rows, "status string, gender string, num_of_item int")
    assert {r["rule"]: r["violations"] for r in domain_checks(orders).collect()} == {
        "status": 3, "gender": 2, "num_of_item": 2}


def test_sequence_gaps_count_repeated_rows_once(spark):
    def ev(i, seq, session):
        return (i, "u", seq, session, None, None, None, None, None, None, None, None, None)

    rows = [ev(1, 1, "a"), ev(2, 2, "a"), ev(2, 2, "a"),  # exact repeat: still 1..2
            ev(3, 1, "b"), ev(4, 3, "b"),  # gap
            ev(5, None, "c"), ev(6, 1, "c")]  # NULL always fails
    got = {r["session_id"]: tuple(r)[1:] for r in sequence_gaps(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()}
    assert got == {"b": (2, 1, 3, 2, 0), "c": (2, 1, 1, 1, 1)}


def test_id_reuse_counts_null_as_a_value(spark):
    def ev(i, user):
        return (i, user, 1, "s", None, None, None, None, None, None, None, None, None)

    rows = [ev(1, "a"), ev(1, None), ev(1, "a"), ev(2, "a"), ev(2, "a"), ev(3, "a "), ev(3, "a")]
    got = {r["id"]: (r["user_ids"], r["rows"]) for r in id_reuse(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()}
    assert got == {1: (2, 3), 3: (2, 2)}


def test_purchase_clicks_match_orders_within_an_hour(spark):
    import random

    from clickscrub.operators.quality import purchase_clicks_with_orders

    rnd = random.Random(4)
    base = dt.datetime(2025, 9, 15, 0, 0, 0)
    # Made-up orders and purchase clicks for three users, spread over a day at second precision.
    orders = [(i, rnd.choice([1, 2, 3]), base + dt.timedelta(seconds=rnd.randrange(86400))) for i in range(60)]
    clicks = [(i, str(rnd.choice([1, 2, 3, 4])), base + dt.timedelta(seconds=rnd.randrange(86400))) for i in range(300)]
    edge = base + dt.timedelta(hours=5)
    orders.append((999, 5, edge))
    clicks += [(1000, "5", edge + dt.timedelta(seconds=3600)), (1001, "5", edge - dt.timedelta(seconds=3601))]
    o = spark.createDataFrame(orders, "order_id long, user_id long, created_at timestamp")
    e = spark.createDataFrame(
        [(i, u, 1, "s", t, None, None, None, None, None, None, None, "purchase", dt.date(2025, 9, 15), "f")
         for i, u, t in clicks],
        "id long, user_id string, sequence_number int, session_id string, created_at timestamp, ip_address string, "
        "city string, state string, postal_code string, browser string, traffic_source string, uri string, "
        "event_type string, delivery_date date, source_file string",
    )
    got = sorted((r["user_id"], r["t"], r["has_order"]) for r in purchase_clicks_with_orders(e, o).collect())

    def micros(t):
        return int((t - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000

    expected = sorted(
        (u, micros(t), any(str(ou) == u and abs(micros(ot) - micros(t)) <= 3_600_000_000 for _, ou, ot in orders))
        for _, u, t in clicks
    )
    assert got == expected
    assert any(flag for _, _, flag in got) and not all(flag for _, _, flag in got)


def test_catalog_fill_keeps_both_null_profiles(spark, tmp_path):
    products = [(1, None, 2.0), (2, "Tide", None)]
    spark.createDataFrame(products, "id long, brand string, cost double").write.parquet(f"{tmp_path}/catalog_products.parquet")
    audit_queries.product_brand_fill(spark, str(tmp_path), f"{tmp_path}/audit")
    nulls = {(r["stage"], r["column_name"]): r["null_count"] for r in spark.read.parquet(f"{tmp_path}/audit").collect()}
    assert nulls["raw", "brand"] == 1 and nulls["filled", "brand"] == 0
    assert nulls["raw", "cost"] == nulls["filled", "cost"] == 1
