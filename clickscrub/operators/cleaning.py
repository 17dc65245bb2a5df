"""The event cleaning pipeline: impute ids, remove re-sent copies, enforce allow-lists.

Order matters and follows the daily job: ``k`` and the session ranks are
computed on the raw batch, NULL user ids are filled, then one row is kept per
``(id, user_id)`` — the earliest ``created_at`` (NULL last), ties going to the
smallest row by the remaining columns — and only then are the traffic-source
and event-type allow-lists applied.  Filtering earlier would change ``k``, the
ranks and therefore the ids.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscrub.functions.columns import allowed
from clickscrub.operators.dedupe import keep_first, survivor_order
from clickscrub.operators.filters import keep_allowed
from clickscrub.operators.identity import anonymous_sessions, drop_mixed_sessions, impute_user_ids
from clickscrub.schemas import ALLOWED_EVENT_TYPES, ALLOWED_TRAFFIC_SOURCES

# Reasons a row is removed, in the order the cleaning steps apply.
REASON_DUPLICATE = "duplicate"
REASON_TRAFFIC_SOURCE = "traffic_source"
REASON_EVENT_TYPE = "event_type"


def dedupe_events(events: DataFrame, keys: Sequence[str] = ("id", "user_id")) -> DataFrame:
    """One row per ``keys``: earliest ``created_at`` (NULL last), then smallest other columns."""
    return keep_first(events, keys, order=["created_at"], nulls_last=["created_at"])


def clean_events(
    events: DataFrame,
    id_date,
    *,
    by: Sequence[str] = (),
    k: int | None = None,
    remainder: str = "assign",
    mixed: str = "keep",
    validate: str = "always",
    traffic_sources: Iterable[str] = ALLOWED_TRAFFIC_SOURCES,
    event_types: Iterable[str] = ALLOWED_EVENT_TYPES,
) -> DataFrame:
    """Clean one batch (or one batch per ``by`` group).

    ``mixed="drop"`` first removes every row of sessions mixing known and
    missing user ids.  ``validate="if_anonymous"`` returns a batch (or each
    ``by`` group) without any anonymous session exactly as read (no
    deduplication, no allow-lists); the default ``"always"`` cleans every batch.
    """
    if mixed not in ("keep", "drop"):
        raise ValueError("mixed must be 'keep' or 'drop'")
    if validate not in ("always", "if_anonymous"):
        raise ValueError("validate must be 'always' or 'if_anonymous'")
    if mixed == "drop":
        events = drop_mixed_sessions(events, by)
    if validate == "if_anonymous":
        if not by:
            if anonymous_sessions(events).isEmpty():
                return events
        else:
            with_anonymous = anonymous_sessions(events, by).select(*by).distinct()
            passed = events.join(with_anonymous, on=list(by), how="left_anti")
            to_clean = events.join(with_anonymous, on=list(by), how="left_semi")
            cleaned = clean_events(
                to_clean,
                id_date,
                by=by,
                k=k,
                remainder=remainder,
                traffic_sources=traffic_sources,
                event_types=event_types,
            )
            return passed.unionByName(cleaned.select(*events.columns))
    imputed = impute_user_ids(events, id_date, by=by, k=k, remainder=remainder)
    deduped = dedupe_events(imputed, keys=[*by, "id", "user_id"])
    return keep_allowed(
        deduped, {"traffic_source": traffic_sources, "event_type": event_types}
    )


def cleaning_outcomes(
    events: DataFrame,
    id_date,
    *,
    by: Sequence[str] = (),
    k: int | None = None,
    remainder: str = "assign",
    traffic_sources: Iterable[str] = ALLOWED_TRAFFIC_SOURCES,
    event_types: Iterable[str] = ALLOWED_EVENT_TYPES,
) -> DataFrame:
    """Every row of the batch after id imputation, with ``reason`` = why cleaning drops it.

    ``reason`` is NULL for the rows ``clean_events`` outputs, else the first
    step that removes the row: ``duplicate``, ``traffic_source`` or
    ``event_type``.  Only rows that share their ``(id, user_id)`` with others
    can be duplicates.  Exact copies among them are told apart by a row id
    assigned once and written to the checkpoint folder, so exactly one copy of
    a surviving row is kept and a lost executor cannot reshuffle which one.
    """
    imputed = impute_user_ids(events, id_date, by=by, k=k, remainder=remainder)
    keys = [*by, "id", "user_id"]
    content = list(imputed.columns)

    def join_on_keys(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
        same = [F.col(f"t.{c}").eqNullSafe(F.col(f"w.{c}")) for c in keys]
        return rows.alias("t").join(others.alias("w"), on=functools.reduce(operator.and_, same), how=how)

    def disallowed() -> Column:
        return F.when(~allowed("traffic_source", traffic_sources), F.lit(REASON_TRAFFIC_SOURCE)).when(
            ~allowed("event_type", event_types), F.lit(REASON_EVENT_TYPE)
        )

    shared_keys = imputed.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select(*keys)
    alone = join_on_keys(imputed, shared_keys, "left_anti")
    tagged = (
        join_on_keys(imputed, shared_keys, "left_semi")
        .withColumn("__rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    order_struct = survivor_order(tagged.select(*content, "__rid"), keys, ["created_at"], ["created_at"])
    winners = tagged.groupBy(*keys).agg(F.min(order_struct).alias("__w")).select(
        *keys, F.col("__w.__rid").alias("__winner")
    )
    compared = join_on_keys(tagged, winners, "inner").select("t.*", "w.__winner")
    copy = F.when(F.col("__rid") != F.col("__winner"), F.lit(REASON_DUPLICATE)).otherwise(disallowed())
    return alone.select(*content, disallowed().alias("reason")).unionByName(
        compared.select(*content, copy.alias("reason"))
    )
