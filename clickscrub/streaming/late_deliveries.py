"""Alarms for dates whose event files have not come by a deadline.

The arrivals are a stream: one row a file, with its feed, date and time of
arrival.  A feed's clock is the latest time seen in the stream.  Each feed keeps
a small state, the first arrival of each date, and a timer for the deadline of
the next date, so that the alarm for a date is raised even if no file ever comes
and the feed has gone silent while others go on.  Where nothing else arrives, a
scheduled check can send a row without a date, which only moves the clock.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickscrub.streaming.running import EPOCH, read_partial, start_partial_counts

# The daily job looks for a date's files for the last time at 01:52 UTC on the next day.
DEADLINE = dt.timedelta(days=1, hours=1, minutes=52)
# How far out of order arrivals may be recorded.
PATIENCE = "1 hour"

_DAY = 86_400_000_000
_CHANGES = "feed string, day int, deadline bigint, arrived bigint, withdrawn boolean"
ALARMS = "feed string, batch_date date, deadline timestamp, first_arrival_at timestamp"


def late_days(arrivals: dict[int, int], clock: int, allowed: int) -> dict[int, int | None]:
    """Days from the first delivered one on whose deadline has passed without a file, and when one came after all.

    Days count from 1970; times are microseconds, and ``allowed`` those from a day's start to its deadline.
    """
    late, day = {}, min(arrivals, default=None)
    while day is not None and day * _DAY + allowed < clock:
        if (came := arrivals.get(day)) is None or came > day * _DAY + allowed:
            late[day] = came
        day += 1
    return late


def _watch(allowed: int):
    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        stored, clock = state.get if state.exists else ("{}", 0)
        arrivals = {int(day): came for day, came in json.loads(stored).items()}
        before = late_days(arrivals, clock, allowed)
        clock = max(clock, state.getCurrentWatermarkMs() * 1000)
        for batch in batches:
            if batch.empty:  # the timer has run out
                continue
            clock = max(clock, int(batch["came"].max()))
            for day, came in batch.dropna(subset=["day"]).groupby("day")["came"].min().items():
                arrivals[int(day)] = min(int(came), arrivals.get(int(day), int(came)))
        after = late_days(arrivals, clock, allowed)
        state.update((json.dumps(arrivals), clock))
        if arrivals:
            first = min(arrivals)
            following = max(first, (clock - allowed) // _DAY + 1)  # the first day whose deadline is still to come
            state.setTimeoutTimestamp((following * _DAY + allowed) // 1000 + 1)
        changed = [(day, came, False) for day, came in after.items() if day not in before or before[day] != came]
        changed += [(day, None, True) for day in before if day not in after]
        yield pd.DataFrame(
            {
                "feed": [key[0]] * len(changed),
                "day": pd.array([day for day, _, _ in changed], "Int32"),
                "deadline": pd.array([day * _DAY + allowed for day, _, _ in changed], "Int64"),
                "arrived": pd.array([came for _, came, _ in changed], "Int64"),
                "withdrawn": pd.array([gone for _, _, gone in changed], "boolean"),
            }
        )

    return watch


def start(
    arrivals: DataFrame,
    path: str,
    checkpoint: str,
    deadline: dt.timedelta = DEADLINE,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Watch a stream of ``arrivals`` (``feed``, ``batch_date``, ``arrived_at``) and store alarms under ``path``.

    ``deadline`` counts from the beginning of a date, in UTC.  Rows without a time
    are left out.  Progress and state are kept in ``checkpoint``: a restart goes on
    from there, and a retried step replaces the alarms that it stored before.
    """
    rows = arrivals.where(F.col("arrived_at").isNotNull()).withWatermark("arrived_at", PATIENCE)
    changes = (
        rows.select("feed", F.unix_date("batch_date").alias("day"), F.unix_micros("arrived_at").alias("came"), "arrived_at")
        .groupBy("feed")
        .applyInPandasWithState(
            _watch(deadline // dt.timedelta(microseconds=1)),
            _CHANGES,
            "arrivals string, clock bigint",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return start_partial_counts(changes, lambda batch: batch, path, checkpoint, available_now=available_now)


def read_alarms(spark: SparkSession, path: str) -> DataFrame:
    """One row per date and feed whose files missed the deadline, with the time at which the first one came after all."""
    stored = read_partial(spark, path)
    if stored is None:
        return spark.createDataFrame([], ALARMS)
    latest = stored.groupBy("feed", "day").agg(F.max_by(F.struct("deadline", "arrived", "withdrawn"), EPOCH).alias("now"))
    return latest.where(~F.col("now.withdrawn")).select(
        "feed",
        F.date_from_unix_date("day").alias("batch_date"),
        F.timestamp_micros("now.deadline").alias("deadline"),
        F.timestamp_micros("now.arrived").alias("first_arrival_at"),
    )
