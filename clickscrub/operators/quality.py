"""Data-quality findings on the click stream: late rows, sequence gaps, orphan and reused ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscrub.functions.columns import utc_date


def late_arrivals(events: DataFrame) -> DataFrame:
    """Rows delivered in a later date folder than their UTC event date, per date pair."""
    return (
        events.where(F.col("created_at").isNotNull())
        .withColumn("event_date", utc_date("created_at"))
        .where(F.col("event_date") < F.col("delivery_date"))
        .groupBy("delivery_date", "event_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "delivery_date",
            "event_date",
            F.datediff("delivery_date", "event_date").alias("days_late"),
            "rows",
        )
    )


def sequence_gaps(events: DataFrame) -> DataFrame:
    """Sessions whose sequence numbers are not exactly 1..m (m = distinct rows of the session).

    Exact repeated rows count once; a hash stands for the whole row, so long
    values are not shuffled.  A NULL sequence number always fails the
    session.  All figures come from aggregates with map-side partial steps, so
    a very long session does not have to fit in one task.
    """
    # NULL columns are left out of the JSON text, so it differs from that of an empty text.
    whole_row = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in events.columns]))
    rows = (
        events.where(F.col("session_id").isNotNull())
        .select("session_id", "sequence_number", F.sha2(whole_row, 256).alias("row_hash"))
        .distinct()
    )
    seq = F.col("sequence_number")
    stats = rows.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.min(seq).alias("min_seq"),
        F.max(seq).alias("max_seq"),
        F.count_distinct(seq).alias("distinct_seq"),
        F.count_if(seq.isNull()).alias("null_seq"),
    )
    fine = (
        (F.col("null_seq") == 0)
        & (F.col("min_seq") == 1)
        & (F.col("max_seq") == F.col("clicks"))
        & (F.col("distinct_seq") == F.col("clicks"))
    )
    return stats.where(~F.coalesce(fine, F.lit(False)))


def orphan_user_ids(events: DataFrame, users: DataFrame) -> DataFrame:
    """Event user ids that equal the plain decimal text of no account id.

    Events are reduced to one row per user id before the anti-join, so a
    very active account does not skew the join.
    """
    per_user = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("session_id").alias("sessions"))
    )
    accounts = users.where(F.col("id").isNotNull()).select(F.col("id").cast("string").alias("user_id"))
    return per_user.join(accounts, on="user_id", how="left_anti")


def id_reuse(events: DataFrame) -> DataFrame:
    """Event ids seen under two or more user ids (NULL counts as one value)."""
    return (
        events.groupBy("id")
        .agg(
            (F.count_distinct("user_id") + F.max(F.col("user_id").isNull().cast("int"))).alias(
                "user_ids"
            ),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("user_ids") >= 2)
        .select("id", F.col("user_ids").cast("bigint").alias("user_ids"), "rows")
    )


def session_shape_by_kind(events: DataFrame, by: list[str] | tuple[str, ...] = ("delivery_date",)) -> DataFrame:
    """Per group and session kind, how many sessions there are, how many clicks they
    have and how long they last.

    A session is ``anonymous`` when any of its rows lacks a user id, else
    ``known``.  Duration is last minus first click time in minutes, over
    sessions with at least one click time.  Sessions are summarised first
    (map-side partial aggregates), so a very long session is never gathered
    in one task.
    """
    by = list(by)
    per_session = (
        events.where(F.col("session_id").isNotNull())
        .groupBy(*by, "session_id")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.count_if(F.col("user_id").isNull()).alias("anonymous_rows"),
            F.min("created_at").alias("first_click"),
            F.max("created_at").alias("last_click"),
        )
    )
    # Durations are summed as whole microseconds, so the mean does not depend
    # on the order in which partial sums are combined.
    micros = F.unix_micros("last_click") - F.unix_micros("first_click")
    per_minute = F.lit(60_000_000.0)
    return (
        per_session.withColumn(
            "session_kind", F.when(F.col("anonymous_rows") > 0, F.lit("anonymous")).otherwise(F.lit("known"))
        )
        .withColumn("duration_us", micros)
        .groupBy(*by, "session_kind")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.avg("clicks").alias("avg_clicks"),
            F.max("clicks").alias("max_clicks"),
            (F.avg("duration_us") / per_minute).alias("avg_minutes"),
            (F.max("duration_us") / per_minute).alias("max_minutes"),
        )
    )


# Width of the time buckets used to match clicks with orders, in microseconds (one hour).
HOUR_US = 3_600_000_000


def purchase_clicks_with_orders(events: DataFrame, orders: DataFrame, window_us: int = HOUR_US) -> DataFrame:
    """Purchase clicks of signed-in users, each flagged ``has_order`` when the same user
    placed an order within ``window_us`` microseconds of the click (either side).

    Orders are reduced to one row per (user, time bucket of width ``window_us``)
    holding their earliest and latest time.  A click matches any order in its
    own bucket, the previous bucket when that bucket's latest order is close
    enough, or the next bucket when its earliest order is.  Each lookup joins
    one row per key, so no click is paired with many orders and no user's
    orders are gathered in one task.
    """
    def bucket_of(t: str):
        # Exact floor division of whole microseconds, also for times before 1970.
        return (F.col(t) - F.pmod(F.col(t), F.lit(window_us))).cast("long") / F.lit(window_us)

    buckets = (
        orders.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .select(F.col("user_id").cast("string").alias("user_id"), F.unix_micros("created_at").alias("t"))
        .groupBy("user_id", bucket_of("t").cast("long").alias("bucket"))
        .agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"))
    )
    clicks = (
        events.where(
            (F.col("event_type") == "purchase") & F.col("user_id").isNotNull() & F.col("created_at").isNotNull()
        )
        .select("delivery_date", "user_id", F.unix_micros("created_at").alias("t"))
        .withColumn("bucket", bucket_of("t").cast("long"))
    )

    def lookup(offset: int, name: str):
        return buckets.select(
            "user_id",
            (F.col("bucket") - F.lit(offset)).alias("bucket"),
            F.col("first_t").alias(f"{name}_first"),
            F.col("last_t").alias(f"{name}_last"),
        )

    joined = (
        clicks.join(lookup(0, "same"), on=["user_id", "bucket"], how="left")
        .join(lookup(-1, "prev"), on=["user_id", "bucket"], how="left")
        .join(lookup(1, "next"), on=["user_id", "bucket"], how="left")
    )
    near = F.lit(window_us)
    has_order = (
        F.col("same_first").isNotNull()
        | F.coalesce(F.col("prev_last") >= F.col("t") - near, F.lit(False))
        | F.coalesce(F.col("next_first") <= F.col("t") + near, F.lit(False))
    )
    return joined.select("delivery_date", "user_id", "t", has_order.alias("has_order"))
