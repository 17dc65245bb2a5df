"""Synthetic user ids for anonymous sessions.

Vocabulary: an *anonymous* session is a non-NULL ``session_id`` with at least
one row whose ``user_id`` is NULL; a *mixed* session also has rows with a
``user_id``.  ``k`` is the mean number of distinct sessions per known user,
rounded half to even; every run of ``k`` anonymous sessions (in byte order of
``session_id``) becomes one synthetic user, so synthetic users look like
average real users.

Every function takes an optional ``by``: group columns (for example
``delivery_date``) so that many batches are handled in one distributed plan,
each with its own ``k``, ranks and ids.  Without ``by`` the whole input is one
batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscrub.functions.columns import as_date, half_even_k, synthetic_user_id
from clickscrub.operators.ranking import row_number_in_order
from clickscrub.session import broadcast_if_small

# Internal constant group key used when the caller gives no ``by`` columns.
_BATCH = "__batch"

# Largest per-group figures table that is broadcast into the id map.
FIGURES_BROADCAST_ROWS = 100_000


def _keyed(events: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return events, list(by)
    return events.withColumn(_BATCH, F.lit(0)), [_BATCH]


def _unkeyed(df: DataFrame) -> DataFrame:
    return df.drop(_BATCH) if _BATCH in df.columns else df


def _needs_id() -> Column:
    return F.col("user_id").isNull() & F.col("session_id").isNotNull()


def anonymous_sessions(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL ``session_id`` values that have a row without ``user_id``."""
    return events.where(_needs_id()).select(*by, "session_id").distinct()


def sessions_per_user(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL sessions of every known ``user_id`` (0 when all are NULL).

    Planned as a two-level aggregate (user, session) then user, each with a
    map-side partial step, so a very active user does not overload one task.
    """
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy(*by, "user_id")
        .agg(F.count_distinct("session_id").alias("sessions"))
    )


def batch_figures(events: DataFrame, by: Sequence[str] = (), k: int | None = None) -> DataFrame:
    """Per group: known users, mean sessions per user, k, anonymous sessions, id counts.

    ``synthetic_ids`` is ceil(n / k) (every session mapped) and ``ids_floor``
    floor(n / k).  A fixed ``k`` overrides the computed one.
    """
    keyed, keys = _keyed(events, by)
    return _unkeyed(_figures(keyed, keys, k))


def _figures(keyed: DataFrame, keys: list[str], k: int | None) -> DataFrame:
    """Per-group figures from one grouped aggregate at (group, user) grain.

    Grouping by ``user_id`` with NULLs as their own group gives, in one pass,
    each known user's distinct sessions and — in the NULL-user group — the
    number of anonymous sessions.  Every group of the input appears, with or
    without known users, and no join is needed.
    """
    per_user = keyed.groupBy(*keys, "user_id").agg(
        F.count_distinct("session_id").alias("sessions")
    )
    known = F.col("user_id").isNotNull()
    figures = per_user.groupBy(*keys).agg(
        F.count_if(known).alias("known_users"),
        F.avg(F.when(known, F.col("sessions"))).alias("avg_sessions"),
        F.coalesce(F.max(F.when(~known, F.col("sessions"))), F.lit(0)).alias("anonymous_sessions"),
    )
    k_col = F.lit(int(k)) if k is not None else half_even_k("avg_sessions")
    return (
        figures.select(*keys, "known_users", "avg_sessions", k_col.alias("k"), "anonymous_sessions")
        .withColumn("synthetic_ids", F.expr("(anonymous_sessions + k - 1) div k"))
        .withColumn("ids_floor", F.expr("anonymous_sessions div k"))
    )


def mean_sessions_per_user(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``avg_sessions`` (NULL without known users) and ``k`` per group.

    Without ``by`` the result is always exactly one row, even for an empty batch.
    """
    if by:
        return batch_figures(events, by).select(*by, "avg_sessions", "k")
    mean = sessions_per_user(events).agg(F.avg("sessions").alias("avg_sessions"))
    return mean.select("avg_sessions", half_even_k("avg_sessions").alias("k"))


def rank_anonymous_sessions(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number the anonymous sessions of each group 1..n in byte order of ``session_id``."""
    keyed, keys = _keyed(events, by)
    ranked = row_number_in_order(
        anonymous_sessions(keyed, keys), ["session_id"], by=keys, name="session_rank"
    )
    return _unkeyed(ranked)


def synthetic_id_map(
    events: DataFrame,
    id_date,
    *,
    by: Sequence[str] = (),
    k: int | None = None,
    remainder: str = "assign",
) -> DataFrame:
    """One row per anonymous session: ``session_rank``, ``slot`` and ``synthetic_user_id``.

    ``slot = (rank - 1) div k``; the id text is ``fake_id_<slot + 1>_<id_date>``.
    ``id_date`` is a date (or ``YYYY-MM-DD`` text) or a column over the ``by``
    columns, e.g. ``date_add(delivery_date, 1)``.  With ``remainder="assign"``
    every session gets an id, the last one possibly holding fewer than k
    sessions; with ``remainder="null"`` only floor(n / k) ids exist and the
    last n mod k sessions get NULL.

    Sessions are numbered range by range, so no task ever holds a whole batch.
    """
    if remainder not in ("assign", "null"):
        raise ValueError("remainder must be 'assign' or 'null'")
    keyed, keys = _keyed(events, by)
    return _unkeyed(_id_map(keyed, keys, id_date, k, remainder))


def _id_map(keyed: DataFrame, keys: list[str], id_date, k: int | None, remainder: str) -> DataFrame:
    figures = broadcast_if_small(_figures(keyed, keys, k).select(*keys, "k", "ids_floor"), FIGURES_BROADCAST_ROWS)
    ranked = row_number_in_order(anonymous_sessions(keyed, keys), ["session_id"], by=keys, name="session_rank")
    slot = F.expr("(session_rank - 1) div k")
    mapped = ranked.join(figures, on=keys, how="inner").withColumn("slot", slot)
    text = synthetic_user_id(F.col("slot"), as_date(id_date))
    if remainder == "null":
        text = F.when(F.col("slot") < F.col("ids_floor"), text)
    return mapped.select(
        *keys, "session_id", "session_rank", "slot", text.alias("synthetic_user_id")
    )


def impute_user_ids(
    events: DataFrame,
    id_date,
    *,
    by: Sequence[str] = (),
    k: int | None = None,
    remainder: str = "assign",
) -> DataFrame:
    """Fill NULL ``user_id`` with the synthetic id of the row's session; keep every row.

    Rows that already have a ``user_id`` and rows without a session are passed
    through without a shuffle; only rows that need an id are joined to the
    session map (one row per session, so the join never multiplies rows).
    """
    keyed, keys = _keyed(events, by)
    if remainder not in ("assign", "null"):
        raise ValueError("remainder must be 'assign' or 'null'")
    id_map = _id_map(keyed, keys, id_date, k, remainder).select(
        *keys, "session_id", F.col("synthetic_user_id").alias("__synthetic")
    )
    keep = keyed.where(~_needs_id())
    filled = (
        keyed.where(_needs_id())
        .join(id_map, on=[*keys, "session_id"], how="left")
        .withColumn("user_id", F.col("__synthetic"))
        .select(*keyed.columns)
    )
    return _unkeyed(keep.unionByName(filled))


def mixed_sessions(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sessions with both NULL and non-NULL ``user_id`` rows, with row and user counts."""
    return (
        events.where(F.col("session_id").isNotNull())
        .groupBy(*by, "session_id")
        .agg(
            F.count_if(F.col("user_id").isNull()).alias("anonymous_rows"),
            F.count_if(F.col("user_id").isNotNull()).alias("known_rows"),
            F.count_distinct("user_id").alias("known_users"),
        )
        .where((F.col("anonymous_rows") > 0) & (F.col("known_rows") > 0))
    )


def drop_mixed_sessions(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Remove every row of the mixed sessions; rows without a session stay."""
    mixed = mixed_sessions(events, by).select(*by, "session_id")
    has_session = F.col("session_id").isNotNull()
    kept = events.where(has_session).join(mixed, on=[*by, "session_id"], how="left_anti")
    return events.where(~has_session).unionByName(kept.select(*events.columns))


def fill_from_single_known_user(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Give NULL ``user_id`` rows the user of their session when it has exactly one.

    Sessions with two or more known users, fully anonymous sessions and rows
    without a session keep their NULLs.
    """
    known = (
        events.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
        .groupBy(*by, "session_id")
        .agg(F.min("user_id").alias("__lo"), F.max("user_id").alias("__hi"))
        .where(F.col("__lo") == F.col("__hi"))
        .select(*by, "session_id", F.col("__lo").alias("__known"))
    )
    keep = events.where(~_needs_id())
    filled = (
        events.where(_needs_id())
        .join(known, on=[*by, "session_id"], how="left")
        .withColumn("user_id", F.col("__known"))
        .select(*events.columns)
    )
    return keep.unionByName(filled)
