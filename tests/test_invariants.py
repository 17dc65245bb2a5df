"""Invariants of the identity imputation and cleaning on the shop tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickscrub.operators.cleaning import clean_events
from clickscrub.plans.identity_queries import synthetic_user_balance_by_date
from clickscrub.schemas import EVENT_COLUMNS
from clickscrub.sources.tables import read_events_batch, read_table


def test_no_synthetic_user_has_more_than_k_sessions(spark, odd_tables):
    for r in synthetic_user_balance_by_date(spark, odd_tables).collect():
        if r["synthetic_users"]:
            assert r["max_sessions_synthetic"] <= r["k"]


def test_cleaning_does_not_depend_on_partitioning(spark, odd_tables):
    day = dt.date(2025, 9, 15)
    batch = read_events_batch(spark, odd_tables, day)
    a = clean_events(batch.repartition(3), day + dt.timedelta(days=1))
    b = clean_events(batch.repartition(11, "id"), day + dt.timedelta(days=1))
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_all_dates_in_one_plan_equal_dates_one_by_one(spark, odd_tables):
    events = read_table(spark, odd_tables, "web_events").select("delivery_date", *EVENT_COLUMNS)
    together = clean_events(events, F.date_add(F.col("delivery_date"), 1), by=["delivery_date"])
    for day in (dt.date(2025, 9, 3), dt.date(2025, 9, 30)):
        alone = clean_events(read_events_batch(spark, odd_tables, day), day + dt.timedelta(days=1))
        part = together.where(F.col("delivery_date") == day).select(*EVENT_COLUMNS)
        assert sorted(map(tuple, part.collect()), key=repr) == sorted(map(tuple, alone.collect()), key=repr)
