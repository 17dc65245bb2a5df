"""Reusable column expressions.

All helpers compose Spark SQL built-ins, so they stay inside whole-stage code
generation and never call back into Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickscrub.schemas import SYNTHETIC_ID_PREFIX


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_nulls(c: str | Column) -> Column:
    """Number of rows whose value is NULL (empty strings are values)."""
    return F.count_if(col_of(c).isNull())


def allowed(c: str | Column, values: Iterable[str]) -> Column:
    """True when the value is exactly one of ``values``; NULL counts as not allowed."""
    return F.coalesce(col_of(c).isin(list(values)), F.lit(False))


def half_even_k(avg_sessions: str | Column) -> Column:
    """Round a mean to the nearest integer, halves to even (2.5 -> 2, 3.5 -> 4).

    A missing mean (no known user) or a mean that rounds to 0 gives 1, so the
    result can always size groups of sessions.
    """
    avg = col_of(avg_sessions)
    rounded = F.bround(avg, 0).cast("int")
    return F.when(avg.isNull() | (rounded < 1), F.lit(1)).otherwise(rounded)


def synthetic_user_id(slot: str | Column, id_date: str | Column) -> Column:
    """Text of a synthetic user id: ``fake_id_<slot + 1>_<YYYY-MM-DD>``."""
    return F.concat(
        F.lit(SYNTHETIC_ID_PREFIX),
        (col_of(slot) + F.lit(1)).cast("string"),
        F.lit("_"),
        F.date_format(col_of(id_date), "yyyy-MM-dd"),
    )


# Plain decimal integer text with an optional sign; range is checked by try_cast.
_PLAIN_INT = r"^[+-]?[0-9]+$"


def is_plain_int32(text: str | Column) -> Column:
    """True when ``text`` is a plain decimal integer that fits in 32 bits."""
    t = col_of(text)
    return F.coalesce(t.rlike(_PLAIN_INT) & t.try_cast("int").isNotNull(), F.lit(False))


def as_date(value) -> Column:
    """A literal date column from a ``datetime.date`` or ``YYYY-MM-DD`` text, or a column as is."""
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(col_of(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
