"""Reports on visits: before orders, side by side, their pauses and paths, and what leads to purchases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscrub.functions.columns import allowed
from clickscrub.operators.approx import common_values, sketch_sets
from clickscrub.operators.dedupe import distinct_rows
from clickscrub.operators.journeys import journey_steps, removal_effects
from clickscrub.operators.paths import frequent_paths, longest_only
from clickscrub.operators.quantiles import exact_quantiles
from clickscrub.operators.timeline import add_running, count_overlaps, join_last_before
from clickscrub.schemas import ALLOWED_EVENT_TYPES, ALLOWED_TRAFFIC_SOURCES
from clickscrub.session import work_dir
from clickscrub.sources.tables import read_table

ORDER_TABLES = ("shop_orders", "club_orders")
PAUSE_PERCENTS = (50, 90, 99, 100)
MIN_PATH_PERCENT = 10


def order_last_click(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its customer's last click before it, to credit the order to a visit and a traffic source."""
    orders = reduce(
        DataFrame.unionByName,
        [
            read_table(spark, tables_dir, name).select(
                F.lit(name).alias("order_table"),
                "order_id",
                F.col("user_id").cast("string").alias("user_id"),
                F.col("created_at").alias("ordered_at"),
            )
            for name in ORDER_TABLES
        ],
    )
    ties = ["id", "session_id", "traffic_source", "event_type"]
    clicks = read_table(spark, tables_dir, "web_events").select("user_id", "created_at", *ties)
    return join_last_before(orders, clicks, "user_id", "ordered_at", "created_at", ties, name="click").select(
        "order_table",
        "order_id",
        "ordered_at",
        F.col("click.id").alias("click_id"),
        F.col("click.created_at").alias("click_at"),
        "click.session_id",
        "click.traffic_source",
        "click.event_type",
    )


def overlapping_sessions_by_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per IP address: its sessions, pairs of them that ran at the same time, and the most at one instant.

    Shared connections and bots show many sessions at once.
    """
    clicks = read_table(spark, tables_dir, "web_events").select("ip_address", "session_id", "created_at").dropna()
    sessions = clicks.groupBy("ip_address", "session_id").agg(
        F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at")
    )
    return count_overlaps(sessions, "ip_address", "started_at", "ended_at").withColumnRenamed("intervals", "sessions")


def click_gap_quantiles(spark: SparkSession, tables_dir: str, percents=PAUSE_PERCENTS) -> DataFrame:
    """Exact quantiles of the time between the clicks of a session, to choose the pause that ends one.

    Copies of a click count once.  The gaps are stored before they are counted.
    """
    clicks = read_table(spark, tables_dir, "web_events").where("session_id IS NOT NULL AND created_at IS NOT NULL")
    moments = distinct_rows(clicks, ["session_id", "created_at"]).select("session_id", F.unix_micros("created_at").alias("at"))
    since = add_running(moments, ["session_id"], [F.col("at").asc()], {"previous": ("last", F.col("at"))}, before=True)
    path = work_dir(spark, "click_gaps")
    since.select((F.col("at") - F.col("previous")).alias("gap")).dropna().write.parquet(path)
    found = exact_quantiles(spark.read.parquet(path), "gap", percents)
    return spark.createDataFrame(list(found.items()), "percent int, gap_micros bigint")


def traffic_source_removal_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per traffic source, the purchases that would be lost without it.

    Every visit on the way to a purchase counts, not only the last.  A visit has the
    source of its first click and converts if one of its clicks is a purchase.
    """
    clicks = read_table(spark, tables_dir, "web_events").where(
        F.col("user_id").isNotNull()
        & F.col("session_id").isNotNull()
        & F.col("created_at").isNotNull()
        & allowed("traffic_source", ALLOWED_TRAFFIC_SOURCES)
    )
    visits = clicks.groupBy("user_id", "session_id").agg(
        F.min(F.struct("created_at", "traffic_source")).alias("first"),
        F.max(F.coalesce(F.col("event_type") == "purchase", F.lit(False))).alias("bought"),
    )
    visits = visits.select("user_id", "session_id", "first.*", "bought")
    steps = journey_steps(visits, "user_id", [F.col("created_at").asc(), F.col("session_id").asc()], "traffic_source", "bought")
    # At most one row for each pair of allowed sources.
    counted = {(row.source, row.target): row.steps for row in steps.collect()}
    purchases = sum(count for (_, target), count in counted.items() if target is None)
    effects = removal_effects(counted, ALLOWED_TRAFFIC_SOURCES)
    return spark.createDataFrame(
        [(source, effect, effect * purchases) for source, effect in effects.items()],
        "traffic_source string, removal_effect double, lost_purchases double",
    )


def frequent_click_paths(spark: SparkSession, tables_dir: str, min_percent: int = MIN_PATH_PERCENT) -> DataFrame:
    """The longest sequences of page types that at least ``min_percent`` % of all sessions pass through.

    Copies of a click count once.  The steps of the sessions are stored before the search.
    """
    clicks = (
        read_table(spark, tables_dir, "web_events")
        .where(F.col("session_id").isNotNull() & allowed("event_type", ALLOWED_EVENT_TYPES))
        .select("session_id", "sequence_number", "id", "event_type")
        .distinct()
    )
    click = F.struct(F.col("sequence_number").isNull().alias("unnumbered"), "sequence_number", "id", "event_type")
    sessions = clicks.groupBy("session_id").agg(F.sort_array(F.collect_list(click)).alias("clicks"))
    path = work_dir(spark, "session_steps")
    sessions.select(F.col("clicks.event_type").alias("steps")).write.parquet(path)
    found = longest_only(frequent_paths(spark.read.parquet(path), "steps", min_percent))
    return found.select(
        F.array_join("path", " > ").alias("path"), F.size("path").alias("length"), F.col("visits").alias("sessions")
    )


def returning_users_between_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two delivery dates, the estimated number of known users who came on both.

    One small summary per date is stored; the pairs are answered from those alone.
    """
    path = work_dir(spark, "users_by_date")
    sketch_sets(read_table(spark, tables_dir, "web_events"), "delivery_date", "user_id").write.parquet(path)
    return common_values(spark.read.parquet(path), "delivery_date").toDF("first_date", "second_date", "returning_users")
