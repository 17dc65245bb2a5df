"""Reports around the event cleaning of one batch or of every delivery date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscrub.functions.columns import allowed, synthetic_user_id
from clickscrub.operators.cleaning import (
    clean_events as clean_events_op,
    cleaning_outcomes,
    dedupe_events as dedupe_events_op,
)
from clickscrub.operators.filters import keep_allowed
from clickscrub.operators import identity as identity_ops
from clickscrub.schemas import ALLOWED_EVENT_TYPES, ALLOWED_TRAFFIC_SOURCES, EVENT_COLUMNS, SYNTHETIC_ID_PREFIX
from clickscrub.session import broadcast_if_small, work_dir
from clickscrub.sinks.parquet import write_rejected_batch
from clickscrub.sources.tables import read_events_batch, read_table

# Batch date used when a report is run without one.
DEFAULT_BATCH_DATE = dt.date(2025, 9, 15)


def next_day(batch_date) -> dt.date:
    """Synthetic ids carry the day after the batch date, the day an on-time run happens."""
    d = batch_date if isinstance(batch_date, dt.date) else dt.date.fromisoformat(str(batch_date))
    return d + dt.timedelta(days=1)


def clean_events(spark: SparkSession, tables_dir: str, batch_date=DEFAULT_BATCH_DATE) -> DataFrame:
    """Cleaned rows of one delivery date: synthetic ids, one row per (id, user_id), allowed values."""
    batch = read_events_batch(spark, tables_dir, batch_date)
    return clean_events_op(batch, next_day(batch_date)).select(*EVENT_COLUMNS)


def drop_mixed_cleaning(spark: SparkSession, tables_dir: str, batch_date=DEFAULT_BATCH_DATE) -> DataFrame:
    """Cleaning variant that first removes every row of mixed sessions."""
    batch = read_events_batch(spark, tables_dir, batch_date)
    return clean_events_op(batch, next_day(batch_date), mixed="drop").select(*EVENT_COLUMNS)


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (id, user_id) over all deliveries, removing re-sent copies."""
    events = read_table(spark, tables_dir, "web_events")
    return dedupe_events_op(events)


def allowed_traffic_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All events whose traffic source is exactly on the allow-list."""
    events = read_table(spark, tables_dir, "web_events")
    return keep_allowed(events, {"traffic_source": ALLOWED_TRAFFIC_SOURCES})


def allowed_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All events whose event type is exactly on the allow-list."""
    events = read_table(spark, tables_dir, "web_events")
    return keep_allowed(events, {"event_type": ALLOWED_EVENT_TYPES})


def _all_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = read_table(spark, tables_dir, "web_events")
    return events.select("delivery_date", *EVENT_COLUMNS)


def _next_day_of(column: str):
    return F.date_add(F.col(column), 1)


def quarantine_rejected_events(
    spark: SparkSession, tables_dir: str, batch_date=DEFAULT_BATCH_DATE
) -> DataFrame:
    """Every row the cleaning of one batch removes, with the first step that removed it.

    The rows are written to the date's own quarantine folder (one sub-folder
    per reason) and returned as read back from it.
    """
    batch = read_events_batch(spark, tables_dir, batch_date)
    outcomes = cleaning_outcomes(batch, next_day(batch_date))
    rejected = outcomes.where(F.col("reason").isNotNull())
    path = write_rejected_batch(rejected, work_dir(spark, "quarantine"), batch_date)
    stored = spark.read.schema(rejected.schema).parquet(path)
    return stored.select(*rejected.columns)


def cleaning_drop_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery date: rows read, removed per reason, and kept by the cleaning.

    Only counts are needed, so no row is tracked individually: duplicates are
    the rows minus the surviving (id, user_id) groups, and the allow-list
    reasons are counted on the survivors in cleaning order.
    """
    events = _all_dates(spark, tables_dir)
    imputed = identity_ops.impute_user_ids(events, _next_day_of("delivery_date"), by=["delivery_date"])
    survivors = dedupe_events_op(imputed, keys=["delivery_date", "id", "user_id"])
    source_ok = allowed("traffic_source", ALLOWED_TRAFFIC_SOURCES)
    type_ok = allowed("event_type", ALLOWED_EVENT_TYPES)
    kept = survivors.groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("survivors"),
        F.count_if(~source_ok).alias("bad_source_rows"),
        F.count_if(source_ok & ~type_ok).alias("bad_type_rows"),
        F.count_if(source_ok & type_ok).alias("clean_rows"),
    )
    raw = events.groupBy("delivery_date").agg(F.count(F.lit(1)).alias("raw_rows"))
    return raw.join(kept, on="delivery_date", how="left").select(
        "delivery_date",
        "raw_rows",
        (F.col("raw_rows") - F.coalesce("survivors", F.lit(0))).alias("duplicate_rows"),
        F.coalesce("bad_source_rows", F.lit(0)).alias("bad_source_rows"),
        F.coalesce("bad_type_rows", F.lit(0)).alias("bad_type_rows"),
        F.coalesce("clean_rows", F.lit(0)).alias("clean_rows"),
    )


def clean_events_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows of every delivery date, each date cleaned on its own, with ``batch_date``."""
    events = _all_dates(spark, tables_dir)
    cleaned = clean_events_op(events, _next_day_of("delivery_date"), by=["delivery_date"])
    return cleaned.select(F.col("delivery_date").alias("batch_date"), *EVENT_COLUMNS)


def cleaned_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the daily cleaning writes per date and event type (output partition sizes)."""
    return (
        clean_events_by_date(spark, tables_dir)
        .groupBy("batch_date", "event_type")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def traffic_source_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and traffic source: cleaned sessions, and those that viewed a product, used the cart and purchased.

    A session counts under each of its traffic sources, with the clicks of that source only.
    """
    steps = ("product", "cart", "purchase")
    has_session = F.col("session_id").isNotNull()
    per_session = clean_events_by_date(spark, tables_dir).groupBy("batch_date", "traffic_source", "session_id").agg(
        *[F.max(F.col("event_type") == step).alias(step) for step in steps]
    )
    return (
        per_session.groupBy("batch_date", "traffic_source")
        .agg(
            F.count("session_id").alias("sessions"),
            *[F.count_if(has_session & F.col(step)).alias(f"{step}_sessions") for step in steps],
        )
        .withColumn("purchase_rate", F.try_divide("purchase_sessions", "sessions"))
    )


def cleaned_vs_raw_user_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: share of rows delivered without a user id, and of cleaned rows under synthetic and real ids.

    The synthetic ids of a date are numbered without gaps, so their count tells whether an id is one of them.
    """
    events = _all_dates(spark, tables_dir)
    raw = events.groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.avg(F.col("user_id").isNull().cast("int")).alias("raw_missing_share"),
    )
    made = identity_ops.batch_figures(events, ["delivery_date"]).select(
        F.col("delivery_date").alias("batch_date"), "synthetic_ids"
    )
    number = F.regexp_extract("user_id", f"^{SYNTHETIC_ID_PREFIX}([0-9]+)_", 1).try_cast("bigint")
    synthetic = F.coalesce(
        number.between(1, F.col("synthetic_ids"))
        & (F.col("user_id") == synthetic_user_id(number - 1, _next_day_of("batch_date"))),
        F.lit(False),
    )
    cleaned = (
        clean_events_by_date(spark, tables_dir)
        .join(broadcast_if_small(made, identity_ops.FIGURES_BROADCAST_ROWS), "batch_date")
        .groupBy("batch_date")
        .agg(
            F.count(F.lit(1)).alias("clean_rows"),
            F.count_if(synthetic).alias("synthetic_rows"),
            F.count_if(F.col("user_id").isNotNull() & ~synthetic).alias("real_rows"),
        )
    )
    counts = ("clean_rows", "synthetic_rows", "real_rows")
    return (
        raw.withColumnRenamed("delivery_date", "batch_date")
        .join(cleaned, "batch_date", "left")
        .select("batch_date", "raw_rows", "raw_missing_share", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
        .withColumn("synthetic_share", F.try_divide("synthetic_rows", "clean_rows"))
        .withColumn("real_share", F.try_divide("real_rows", "clean_rows"))
    )
