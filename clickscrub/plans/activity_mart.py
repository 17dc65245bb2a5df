"""The customer activity table: clicks and purchases of every real and synthetic user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscrub.plans.cleaning_queries import clean_events_by_date
from clickscrub.session import work_dir
from clickscrub.sources.tables import read_table


def customer_activity(clicks: DataFrame, users: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per user id found in any input; counts are 0 and times NULL where nothing matches.

    ``clicks`` are cleaned rows, whose ids are text; the other ids are compared
    with them as plain decimal text.  Each input is reduced on its own and the
    parts are summed, so no join can multiply rows and busy users stay small.
    """
    per_session = clicks.where(F.col("user_id").isNotNull()).groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.max("created_at").alias("last_click_at")
    )
    parts = [
        per_session.withColumn("sessions", F.col("session_id").isNotNull().cast("bigint")).drop("session_id"),
        users.select(
            F.col("id").cast("string").alias("user_id"),
            F.lit(True).alias("has_account"),
            F.col("created_at").alias("signup_at"),
        ),
        orders.select(
            F.col("user_id").cast("string"), F.lit(1).alias("orders"), F.col("created_at").alias("last_order_at")
        ),
        lines.select(
            F.col("user_id").cast("string"), F.lit(1).alias("items"), F.col("sale_price").cast("double").alias("spent")
        ),
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)

    def count(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).alias(column)

    return together.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.coalesce(F.max("has_account"), F.lit(False)).alias("has_account"),
        F.max("signup_at").alias("signup_at"),
        count("clicks"),
        count("sessions"),
        F.max("last_click_at").alias("last_click_at"),
        count("orders"),
        F.max("last_order_at").alias("last_order_at"),
        count("items"),
        F.coalesce(F.sum("spent"), F.lit(0.0)).alias("spent"),
    )


def customer_activity_mart(spark: SparkSession, tables_dir: str, mart_path: str | None = None) -> DataFrame:
    """Write the activity table to ``mart_path`` (default: a fresh work folder), replacing it whole, and read it back."""
    mart_path = mart_path or work_dir(spark, "activity-mart")
    mart = customer_activity(
        clean_events_by_date(spark, tables_dir),
        *[read_table(spark, tables_dir, name) for name in ("site_users", "shop_orders", "order_lines")],
    )
    mart.write.mode("overwrite").parquet(mart_path)
    return spark.read.schema(mart.schema).parquet(mart_path)
