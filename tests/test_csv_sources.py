"""CSV readers, the delivery manifest, line validation and the landing load on test-written files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickscrub.plans.landing import load_deliveries
from clickscrub.schemas import EVENT_CSV_HEADER
from clickscrub.sources.csv_files import (
    all_dates_glob,
    read_daily_batch,
    read_events_csv,
    read_events_csv_permissive,
    validate_event_lines,
)
from clickscrub.sources.manifest import delivery_manifest

GOOD = '1,u1,1,s1,2025-09-03 04:03:14,10.0.0.1,"Tide, North",st,007,Chrome,Email,/cart,cart'
# Made-up malformed lines: bad id, short line, extra field, bad timestamp, leading space in id.
BAD_ID = "2x,u1,2,s1,2025-09-03 04:03:15,10.0.0.1,c,st,007,Chrome,Email,/cart,cart"
SHORT = "3,u1,3,s1"
EXTRA = "4,u1,4,s1,2025-09-03 04:03:16,10.0.0.1,c,st,007,Chrome,Email,/cart,cart,extra"
BAD_TIME = "5,,5,s2,2025/09/31 25:61:00,10.0.0.2,c,st,007,Safari,email,/home,Home"
SPACE_ID = " 6,u2,6,s3,2025-09-03 04:03:17,10.0.0.3,c,st,007,Edge,Organic,/home,home"
LINES = [GOOD, BAD_ID, SHORT, EXTRA, BAD_TIME, SPACE_ID]


@pytest.fixture()
def deliveries(tmp_path):
    root = tmp_path / "in"
    (root / "2025-09-03").mkdir(parents=True)
    (root / "2025-09-04").mkdir(parents=True)
    (root / "2025-09-03" / "events_1.csv").write_text("\n".join([EVENT_CSV_HEADER, *LINES]) + "\n")
    (root / "2025-09-04" / "events_1.csv").write_text("\n".join([EVENT_CSV_HEADER, GOOD]) + "\n")
    (root / "2025-09-04" / "notes.txt").write_text("not an event file\n")
    return str(root)


def test_typed_scan_nulls_bad_values_and_keeps_rows(spark, deliveries):
    rows = read_events_csv(spark, f"{deliveries}/2025-09-03/events_*.csv").collect()
    assert len(rows) == len(LINES)
    by_seq = {r["sequence_number"]: r for r in rows}
    assert by_seq[1]["city"] == "Tide, North" and by_seq[1]["postal_code"] == "007"
    assert by_seq[2]["id"] is None
    assert by_seq[3]["created_at"] is None and by_seq[3]["event_type"] is None
    assert by_seq[5]["created_at"] is None and by_seq[5]["traffic_source"] == "email"


def test_permissive_scan_flags_counts_and_values(spark, deliveries):
    out = read_events_csv_permissive(spark, f"{deliveries}/2025-09-03/events_*.csv").collect()
    bad = sorted(r["bad_record"] for r in out if r["bad_record"] is not None)
    assert bad == sorted([BAD_ID, SHORT, EXTRA, BAD_TIME, SPACE_ID])
    assert len(out) == len(LINES)


def test_blank_lines_are_rows(spark, tmp_path):
    day = tmp_path / "in" / "2025-09-03"
    day.mkdir(parents=True)
    (day / "events_1.csv").write_text("\n".join([EVENT_CSV_HEADER, GOOD, "", GOOD, "  "]) + "\n")
    path = f"{day}/events_*.csv"
    assert sorted(r["id"] or 0 for r in read_events_csv(spark, path).collect()) == [0, 0, 1, 1]
    bad = [r["bad_record"] for r in read_events_csv_permissive(spark, path).collect()]
    assert sorted(b for b in bad if b is not None) == ["", "  "] and len(bad) == 4
    load = load_deliveries(spark, path, *[f"{tmp_path}/{name}" for name in ("landing", "quarantine", "counts")])
    assert sorted(r["line"] for r in spark.read.parquet(load.quarantine_path).collect()) == ["", "  "]


def test_daily_batch_fails_without_files(spark, deliveries):
    assert read_daily_batch(spark, deliveries, dt.date(2025, 9, 4)).count() == 1
    with pytest.raises(Exception):
        read_daily_batch(spark, deliveries, dt.date(2025, 9, 5)).count()


def test_manifest_counts_event_files_and_bytes(spark, deliveries):
    got = {r["delivery_date"]: (r["files"], r["total_bytes"]) for r in delivery_manifest(spark, deliveries).collect()}
    size3 = sum(len(x.encode()) + 1 for x in [EVENT_CSV_HEADER, *LINES])
    size4 = sum(len(x.encode()) + 1 for x in [EVENT_CSV_HEADER, GOOD])
    assert got == {dt.date(2025, 9, 3): (1, size3), dt.date(2025, 9, 4): (1, size4)}


def test_landing_load_quarantines_and_reload_replaces_one_date(spark, deliveries, tmp_path):
    out = tmp_path / "out"
    load = load_deliveries(spark, all_dates_glob(deliveries), f"{out}/landing", f"{out}/quarantine", f"{out}/counts")
    landing = spark.read.parquet(load.landing_path)
    assert landing.count() == 2
    reasons = sorted(r["reason"] for r in spark.read.parquet(load.quarantine_path).collect())
    assert reasons == ["bad_created_at", "bad_id", "bad_id", "field_count", "field_count"]
    counts = {(str(r["delivery_date"]), r["source_file"]): (r["loaded_lines"], r["quarantined_lines"]) for r in load.file_counts.collect()}
    assert counts == {("2025-09-03", "events_1.csv"): (1, 5), ("2025-09-04", "events_1.csv"): (1, 0)}
    load_deliveries(spark, f"{deliveries}/2025-09-04/events_*.csv", f"{out}/landing", f"{out}/quarantine", f"{out}/counts")
    again = spark.read.parquet(f"{out}/landing")
    assert again.count() == 2 and again.where(F.col("delivery_date") == "2025-09-03").count() == 1


def test_line_validation_counts(spark):
    rows = [(dt.date(2025, 9, 3), "events_1.csv", i + 1, line) for i, line in enumerate([EVENT_CSV_HEADER, *LINES])]
    rows += [(dt.date(2025, 9, 3), "events_2.csv", 1, "id,user_id"), (dt.date(2025, 9, 3), "events_2.csv", 2, GOOD)]
    df = spark.createDataFrame(rows, "delivery_date date, source_file string, line_no int, line string")
    got = {r["source_file"]: tuple(r)[2:] for r in validate_event_lines(df).collect()}
    assert got["events_1.csv"] == (True, 6, 2, 3, 1)
    assert got["events_2.csv"] == (False, 1, 0, 0, 0)
