"""Looking at rows: one session's click trace and a repeatable preview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscrub.operators.ranking import row_number_in_order


def busiest_session(events: DataFrame) -> DataFrame:
    """The non-NULL session with the most rows (ties to the smallest id), as a one-row frame.

    Counts are aggregated per session first; picking the top one is a
    distributed top-1 (each partition keeps its best, then they are merged).
    """
    return (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("session_id").asc())
        .limit(1)
        .select("session_id")
    )


def trace_order(columns: Sequence[str]) -> list[Column]:
    """Sequence number (NULL last), id, created_at (NULL last), then every other column."""
    lead = [
        F.col("sequence_number").asc_nulls_last(),
        F.col("id").asc_nulls_first(),
        F.col("created_at").asc_nulls_last(),
    ]
    rest = [
        F.col(c).asc_nulls_first()
        for c in columns
        if c not in ("sequence_number", "id", "created_at")
    ]
    return lead + rest


def session_trace(events: DataFrame, session_id: str | None = None) -> DataFrame:
    """All rows of one session numbered 1..m (``trace_position``) in click order.

    Without ``session_id`` the busiest session is traced.  Numbering uses the
    range-partitioned row numbering, so even a session holding a large share
    of all rows is numbered by many tasks.
    """
    if session_id is None:
        picked = busiest_session(events).first()
        if picked is None:
            return _empty_trace(events)
        session_id = picked["session_id"]
    rows = events.where(F.col("session_id") == F.lit(session_id))
    numbered = row_number_in_order(
        rows, trace_order(events.columns), name="trace_position", spread_ties=True
    )
    return numbered.select(F.col("trace_position").cast("int").alias("trace_position"), *events.columns)


def _empty_trace(events: DataFrame) -> DataFrame:
    return events.limit(0).select(F.lit(None).cast("int").alias("trace_position"), *events.columns)


def preview(df: DataFrame, n: int = 20, order: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order, numbered ``preview_position`` 1..n.

    The default order is every column ascending with NULLs first, in table
    order.  ``orderBy().limit(n)`` runs as a distributed top-n; only the ``n``
    chosen rows are numbered, in one small task.
    """
    order = list(order) if order else [F.col(c).asc_nulls_first() for c in df.columns]
    exprs = [F.col(o).asc_nulls_first() if isinstance(o, str) else o for o in order]
    top = df.orderBy(*exprs).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*exprs)).cast("int").alias("preview_position"), *df.columns
    )
