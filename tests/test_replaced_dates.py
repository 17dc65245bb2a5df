"""Component search on chains and shared leaves; dates that a rerun or a reload leaves without rows."""

from __future__ import annotations

import datetime as dt

import pytest

from clickscrub.operators.graph import connected_components, identity_groups
from clickscrub.plans.landing import load_deliveries
from clickscrub.sources.tables import read_table

HEADER = (
    "id,user_id,sequence_number,session_id,created_at,ip_address,city,state,postal_code,"
    "browser,traffic_source,uri,event_type"
)
GOOD = "1,7,1,s1,2025-09-01 10:00:00,10.0.0.1,Rome,RM,00100,Chrome,Email,/cart,cart"
BAD = "1x,7,1"


@pytest.mark.parametrize("length", [1, 2, 5, 10])
def test_a_chain_is_one_component(spark, length):
    edges = spark.createDataFrame([(i, i + 1) for i in range(length)], "a bigint, b bigint")
    found = connected_components(edges).collect()
    assert sorted(tuple(row) for row in found) == [(i, 0) for i in range(length + 1)]


def test_sessions_linked_through_users_are_one_group(spark):
    pairs = [("s0", "2"), ("s2", "2"), ("s2", "1"), ("s1", "1"), ("s3", None), ("s1", None), ("s4", "5")]
    found = identity_groups(spark.createDataFrame(pairs, "session_id string, user_id string")).collect()
    assert sorted(tuple(row) for row in found if row.session_id != "s3") == [
        ("s0", "1", 3, 2),
        ("s1", "1", 3, 2),
        ("s2", "1", 3, 2),
        ("s4", "5", 1, 1),
    ]
    assert [tuple(row) for row in found if row.session_id == "s3"] == [("s3", None, 1, 0)]


def test_every_session_has_one_row(spark, tiny_tables):
    events = read_table(spark, tiny_tables, "web_events")
    sessions = events.where("session_id is not null").select("session_id").distinct().count()
    assert identity_groups(events).count() == sessions


def test_reloading_a_date_replaces_all_of_its_rows(spark, tmp_path):
    folders = {}
    for date, name, lines in (
        ("2025-09-01", "mixed", [GOOD, BAD]),
        ("2025-09-01", "good", [GOOD]),
        ("2025-09-01", "bad", [BAD]),
        ("2025-09-02", "other", [GOOD, BAD]),
    ):
        folder = tmp_path / name / date
        folder.mkdir(parents=True)
        (folder / "events_1.csv").write_text("\n".join([HEADER, *lines]) + "\n")
        folders[name] = str(folder / "events_1.csv")
    out = [str(tmp_path / name) for name in ("landing", "quarantine", "counts")]

    def rows_by_date(path):
        return {str(r[0]): r[1] for r in spark.read.parquet(path).groupBy("delivery_date").count().collect()}

    load_deliveries(spark, [folders["other"]], *out)
    for name, loaded, quarantined in (("mixed", 1, 1), ("good", 1, 0), ("mixed", 1, 1), ("bad", 0, 1)):
        load_deliveries(spark, [folders[name]], *out)
        for path, count in zip(out, (loaded, quarantined)):
            assert rows_by_date(path) == {"2025-09-02": 1} | ({"2025-09-01": count} if count else {})


def test_files_in_a_folder_without_a_date(spark, tmp_path):
    folder = tmp_path / "in" / "undated"
    folder.mkdir(parents=True)
    (folder / "events_1.csv").write_text("\n".join([HEADER, BAD]) + "\n")
    dated = tmp_path / "in" / "2025-09-01"
    dated.mkdir()
    (dated / "events_1.csv").write_text("\n".join([HEADER, GOOD]) + "\n")
    out = [str(tmp_path / name) for name in ("landing", "quarantine", "counts")]
    load_deliveries(spark, [str(folder / "events_1.csv"), str(dated / "events_1.csv")], *out)
    landing, quarantine = (spark.read.parquet(path) for path in out[:2])
    assert landing.schema["delivery_date"].dataType.simpleString() == "date"
    assert [r.delivery_date for r in landing.collect()] == [dt.date(2025, 9, 1)]
    assert [r.delivery_date for r in quarantine.collect()] == [None]
