"""Late-delivery alarms over several increments and restarts.  All arrivals are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from clickscrub.streaming import late_deliveries

DAY = dt.date(2025, 9, 1)
SCHEMA = "feed string, batch_date date, arrived_at timestamp"


def arrival(day, hours, feed="shop"):
    """A file of the given day (None: a mere check), some hours after that first day began."""
    date = None if day is None else DAY + dt.timedelta(days=day)
    return (feed, date, dt.datetime.combine(DAY, dt.time(), dt.timezone.utc) + dt.timedelta(hours=hours))


@pytest.fixture
def watch(spark, tmp_path):
    def run(rows):
        """Let files arrive, start the watch twice, and return feed, day number and hour of the first file of each alarm."""
        landing = str(tmp_path / "arrivals")
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):  # the second start finds nothing new
            stream = spark.readStream.schema(SCHEMA).parquet(landing)
            query = late_deliveries.start(stream, str(tmp_path / "alarms"), str(tmp_path / "checkpoint"))
            query.awaitTermination()
            assert query.exception() is None
        found = late_deliveries.read_alarms(spark, str(tmp_path / "alarms")).selectExpr(
            "feed", f"datediff(batch_date, date'{DAY}')", f"(unix_seconds(first_arrival_at) - unix_seconds(timestamp'{DAY} 00:00:00Z')) / 3600"
        )
        return sorted(map(tuple, found.collect()), key=str)

    return run


def test_alarms_over_increments(watch):
    assert watch([arrival(0, 24), arrival(0, 26), arrival(1, 50)]) == [("shop", 1, 50.0)]  # 01:52 is 49.87 hours on
    # Day 2 gets no file at all, and those of day 3 are in time.
    assert watch([arrival(3, 96)]) == [("shop", 1, 50.0), ("shop", 2, None)]
    # A file for day 2 comes after all; the alarm stays, with its time.
    assert watch([arrival(2, 97)]) == [("shop", 1, 50.0), ("shop", 2, 97.0)]


def test_silent_feed_and_check_without_file(watch):
    assert watch([arrival(0, 24), arrival(0, 24, "club")]) == []
    assert watch([arrival(1, 48)]) == []
    found = watch([arrival(None, 80)])  # the check moves the clock past the deadline of day 2, and day 1 of the club's files
    assert ("shop", 2, None) in watch([arrival(None, 90)]) and ("club", 1, None) in found


def test_late_days():
    hour = 3_600_000_000
    assert late_deliveries.late_days({}, 100 * hour, 26 * hour) == {}
    assert late_deliveries.late_days({0: 26 * hour, 2: 75 * hour}, 75 * hour, 26 * hour) == {1: None, 2: 75 * hour}
    assert late_deliveries.late_days({0: 24 * hour}, 50 * hour, 26 * hour) == {}  # a deadline just reached has not passed
