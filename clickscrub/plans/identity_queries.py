"""Reports on anonymous sessions and the synthetic user ids given to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscrub.operators import identity
from clickscrub.operators.graph import identity_groups
from clickscrub.operators.cleaning import clean_events as clean_events_op
from clickscrub.plans.cleaning_queries import DEFAULT_BATCH_DATE, next_day
from clickscrub.schemas import EVENT_COLUMNS
from clickscrub.session import broadcast_if_small
from clickscrub.sources.tables import read_events_batch, read_table


def anonymous_sessions(spark: SparkSession, tables_dir: str, batch_date=DEFAULT_BATCH_DATE) -> DataFrame:
    """Distinct sessions of one batch with at least one row lacking a user id."""
    return identity.anonymous_sessions(read_events_batch(spark, tables_dir, batch_date))


def sessions_per_user(spark: SparkSession, tables_dir: str, batch_date=DEFAULT_BATCH_DATE) -> DataFrame:
    """Distinct sessions of each known user in one batch."""
    return identity.sessions_per_user(read_events_batch(spark, tables_dir, batch_date))


def avg_sessions_per_user(spark: SparkSession, tables_dir: str, batch_date=DEFAULT_BATCH_DATE) -> DataFrame:
    """Mean sessions per known user of one batch and k, its half-to-even rounding."""
    return identity.mean_sessions_per_user(read_events_batch(spark, tables_dir, batch_date))


def session_dense_rank(spark: SparkSession, tables_dir: str, batch_date=DEFAULT_BATCH_DATE) -> DataFrame:
    """Anonymous sessions of one batch numbered 1..n in byte order of session id."""
    return identity.rank_anonymous_sessions(read_events_batch(spark, tables_dir, batch_date))


def synthetic_id_map(spark: SparkSession, tables_dir: str, batch_date=DEFAULT_BATCH_DATE) -> DataFrame:
    """Synthetic user id of every anonymous session of one batch (every session mapped)."""
    batch = read_events_batch(spark, tables_dir, batch_date)
    return identity.synthetic_id_map(batch, next_day(batch_date)).select(
        "session_id", "slot", "synthetic_user_id"
    )


def synthetic_id_map_floor(spark: SparkSession, tables_dir: str, batch_date=DEFAULT_BATCH_DATE) -> DataFrame:
    """Synthetic id map with only floor(n / k) ids; the last n mod k sessions get NULL."""
    batch = read_events_batch(spark, tables_dir, batch_date)
    return identity.synthetic_id_map(batch, next_day(batch_date), remainder="null").select(
        "session_id", "slot", "synthetic_user_id"
    )


def impute_user_ids(spark: SparkSession, tables_dir: str, batch_date=DEFAULT_BATCH_DATE) -> DataFrame:
    """Every row of one batch, NULL user ids filled with their session's synthetic id."""
    batch = read_events_batch(spark, tables_dir, batch_date)
    return identity.impute_user_ids(batch, next_day(batch_date)).select(*EVENT_COLUMNS)


def mixed_sessions(spark: SparkSession, tables_dir: str, batch_date=DEFAULT_BATCH_DATE) -> DataFrame:
    """Sessions of one batch with rows both with and without a user id."""
    return identity.mixed_sessions(read_events_batch(spark, tables_dir, batch_date))


def drop_mixed_sessions(spark: SparkSession, tables_dir: str, batch_date=DEFAULT_BATCH_DATE) -> DataFrame:
    """Rows of one batch outside mixed sessions."""
    return identity.drop_mixed_sessions(read_events_batch(spark, tables_dir, batch_date))


def mixed_session_fill_from_known_user(
    spark: SparkSession, tables_dir: str, batch_date=DEFAULT_BATCH_DATE
) -> DataFrame:
    """Rows of one batch, NULL user ids taken from the session's single known user."""
    return identity.fill_from_single_known_user(read_events_batch(spark, tables_dir, batch_date))


def daily_k_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery date: known users, mean sessions per user, k, anonymous sessions, ids made."""
    events = read_table(spark, tables_dir, "web_events").select("delivery_date", *EVENT_COLUMNS)
    return identity.batch_figures(events, by=["delivery_date"])


def synthetic_user_sizes(spark: SparkSession, tables_dir: str, batch_date=DEFAULT_BATCH_DATE) -> DataFrame:
    """Sessions, filled raw rows and cleaned rows of each synthetic user of one batch."""
    batch = read_events_batch(spark, tables_dir, batch_date)
    id_date = next_day(batch_date)
    id_map = identity.synthetic_id_map(batch, id_date).select("session_id", "synthetic_user_id")
    anon_rows = (
        batch.where(F.col("user_id").isNull() & F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    per_id = (
        id_map.join(anon_rows, on="session_id", how="left")
        .groupBy("synthetic_user_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        )
    )
    cleaned = (
        clean_events_op(batch, id_date)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("clean_rows"))
        .withColumnRenamed("user_id", "synthetic_user_id")
    )
    return per_id.join(cleaned, on="synthetic_user_id", how="left").select(
        "synthetic_user_id",
        "sessions",
        "raw_rows",
        F.coalesce("clean_rows", F.lit(0)).alias("clean_rows"),
    )


def identity_stitch_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity groups of sessions and user ids that co-occur on click rows, across all days."""
    return identity_groups(read_table(spark, tables_dir, "web_events"))


# Mean distinct sessions per known user of the view ``batch_events``, and k.
MEAN_SESSIONS_SQL = """
SELECT avg(sessions) AS avg_sessions,
       CASE WHEN avg(sessions) IS NULL OR bround(avg(sessions), 0) < 1 THEN 1
            ELSE CAST(bround(avg(sessions), 0) AS INT) END AS k
FROM (
    SELECT user_id, count(DISTINCT session_id) AS sessions
    FROM batch_events
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
"""


def avg_sessions_per_user_sql(spark: SparkSession, tables_dir: str, batch_date=DEFAULT_BATCH_DATE) -> DataFrame:
    """The batch's mean sessions per user and k, written as Spark SQL over a temporary view."""
    read_events_batch(spark, tables_dir, batch_date).createOrReplaceTempView("batch_events")
    return spark.sql(MEAN_SESSIONS_SQL)


def synthetic_user_balance_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery date, real users next to synthetic users: how many, and their sessions.

    Synthetic users are meant to look like average real users, so their mean
    session count should sit at k and never exceed it; this puts the two
    side by side for every date.
    """
    events = read_table(spark, tables_dir, "web_events").select("delivery_date", *EVENT_COLUMNS)
    figures = identity.batch_figures(events, by=["delivery_date"])
    id_map = identity.synthetic_id_map(events, F.date_add(F.col("delivery_date"), 1), by=["delivery_date"])
    per_id = id_map.groupBy("delivery_date", "synthetic_user_id").agg(F.count(F.lit(1)).alias("sessions"))
    synthetic = per_id.groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("synthetic_users"),
        F.avg("sessions").alias("avg_sessions_synthetic"),
        F.max("sessions").alias("max_sessions_synthetic"),
    )
    return figures.join(synthetic, on="delivery_date", how="left").select(
        "delivery_date",
        "known_users",
        F.col("avg_sessions").alias("avg_sessions_known"),
        "k",
        F.coalesce("synthetic_users", F.lit(0)).alias("synthetic_users"),
        "avg_sessions_synthetic",
        "max_sessions_synthetic",
    )


def late_session_renumbering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions whose synthetic id changed when the last file of their date arrived and the date was rebuilt.

    Ids are made twice per delivery date, without its last file (by name) and
    with all of its files, in one plan.
    """
    events = read_table(spark, tables_dir, "web_events").select("delivery_date", "source_file", "session_id", "user_id")
    last_files = events.groupBy("delivery_date").agg(F.max("source_file").alias("last_file"))
    is_late = F.col("source_file") == F.col("last_file")
    both = events.join(
        broadcast_if_small(last_files, identity.FIGURES_BROADCAST_ROWS), "delivery_date"
    ).withColumn("with_late", F.explode(F.when(is_late, F.array(F.lit(True))).otherwise(F.array(F.lit(False), F.lit(True)))))
    ids = identity.synthetic_id_map(both, F.date_add("delivery_date", 1), by=["delivery_date", "with_late"])
    return (
        ids.groupBy(F.col("delivery_date").alias("batch_date"), "session_id")
        .agg(
            F.max(F.when(~F.col("with_late"), F.col("synthetic_user_id"))).alias("old_synthetic_user_id"),
            F.max(F.when(F.col("with_late"), F.col("synthetic_user_id"))).alias("new_synthetic_user_id"),
        )
        .where("old_synthetic_user_id != new_synthetic_user_id")
    )
