"""Churn risk: how likely a customer is not to buy again.

Snapshot design.  For a snapshot date ``t`` every customer gets features
computed only from data before ``t``:

* order history: orders, days since the last and the first order, items per
  order, spend on order lines, share of returned and of cancelled orders;
* account: age, gender, signup age, signup traffic source;
* click activity in the ``activity_days`` before ``t``: sessions, clicks and
  purchase clicks (zero when the click history does not reach back that far).

Training uses the snapshot ``cutoff = last order time - horizon_days``: a
customer with an order before the cutoff is *churned* when they place no
order in the ``horizon_days`` after it.  A logistic regression (Spark ML,
trained in parallel) is fit on 80% of those customers, chosen by a hash of
their id, and its area under the ROC curve is measured on the other 20%.
Every customer who ever bought is then scored with features as of the last
order time; the others have no risk, as they cannot stop buying.  All features are grouped
aggregates and joins keyed by user, so the job scales with the tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscrub.sources.tables import read_table

NUMERIC_FEATURES = (
    "orders",
    "days_since_last_order",
    "days_since_first_order",
    "items_per_order",
    "spend",
    "returned_share",
    "cancelled_share",
    "age",
    "is_female",
    "account_age_days",
    "sessions",
    "clicks",
    "purchase_clicks",
)


@dataclass
class ChurnModel:
    model: PipelineModel
    cutoff: dt.datetime
    scored_at: dt.datetime
    holdout_auc: float
    scores: DataFrame


def _days_between(later, earlier):
    return (F.unix_timestamp(later) - F.unix_timestamp(earlier)) / F.lit(86400.0)


def customer_features(
    users: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    events: DataFrame,
    as_of: dt.datetime,
    activity_days: int = 14,
) -> DataFrame:
    """One row per customer account with features computed from data before ``as_of``."""
    t = F.lit(as_of).cast("timestamp")
    past_orders = orders.where(F.col("created_at") < t)
    order_stats = past_orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.max("created_at").alias("last_order"),
        F.min("created_at").alias("first_order"),
        F.avg("num_of_item").alias("items_per_order"),
        F.avg(F.coalesce(F.trim(F.lower("status")) == "returned", F.lit(False)).cast("double")).alias(
            "returned_share"
        ),
        F.avg(F.coalesce(F.trim(F.lower("status")) == "cancelled", F.lit(False)).cast("double")).alias(
            "cancelled_share"
        ),
    )
    spend = (
        lines.where(F.col("created_at") < t)
        .groupBy("user_id")
        .agg(F.sum("sale_price").cast("double").alias("spend"))
    )
    since = F.lit(as_of - dt.timedelta(days=activity_days)).cast("timestamp")
    clicks = (
        events.where(
            F.col("user_id").isNotNull() & (F.col("created_at") < t) & (F.col("created_at") >= since)
        )
        .groupBy("user_id")
        .agg(
            F.count_distinct("session_id").alias("sessions"),
            F.count(F.lit(1)).alias("clicks"),
            F.count_if(F.col("event_type") == "purchase").alias("purchase_clicks"),
        )
    )
    accounts = users.select(
        F.col("id").alias("user_id"),
        F.col("age").cast("double").alias("age"),
        (F.col("gender") == "F").cast("double").alias("is_female"),
        _days_between(t, F.col("created_at")).alias("account_age_days"),
        F.coalesce(F.col("traffic_source"), F.lit("unknown")).alias("signup_source"),
    )
    joined = (
        accounts.join(order_stats, on="user_id", how="left")
        .join(spend, on="user_id", how="left")
        .join(clicks.withColumnRenamed("user_id", "click_user"), F.col("click_user") == F.col("user_id").cast("string"), "left")
        .drop("click_user")
    )
    return joined.select(
        "user_id",
        "signup_source",
        "last_order",
        *[
            F.coalesce(c, F.lit(0.0)).cast("double").alias(n)
            for n, c in (
                ("orders", F.col("orders")),
                ("days_since_last_order", _days_between(t, F.col("last_order"))),
                ("days_since_first_order", _days_between(t, F.col("first_order"))),
                ("items_per_order", F.col("items_per_order")),
                ("spend", F.col("spend")),
                ("returned_share", F.col("returned_share")),
                ("cancelled_share", F.col("cancelled_share")),
                ("age", F.col("age")),
                ("is_female", F.col("is_female")),
                ("account_age_days", F.col("account_age_days")),
                ("sessions", F.col("sessions")),
                ("clicks", F.col("clicks")),
                ("purchase_clicks", F.col("purchase_clicks")),
            )
        ],
    )


def churn_labels(orders: DataFrame, cutoff: dt.datetime, horizon_days: int) -> DataFrame:
    """``(user_id, churned)`` for customers with an order before ``cutoff``."""
    t = F.lit(cutoff).cast("timestamp")
    end = F.lit(cutoff + dt.timedelta(days=horizon_days)).cast("timestamp")
    return orders.groupBy("user_id").agg(
        F.count_if(F.col("created_at") < t).alias("before"),
        F.count_if((F.col("created_at") >= t) & (F.col("created_at") < end)).alias("after"),
    ).where(F.col("before") > 0).select("user_id", (F.col("after") == 0).cast("double").alias("churned"))


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="signup_source", outputCol="source_index", handleInvalid="keep"),
            OneHotEncoder(inputCols=["source_index"], outputCols=["source_vector"]),
            VectorAssembler(inputCols=[*NUMERIC_FEATURES, "source_vector"], outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="churned", maxIter=50, regParam=0.01),
        ]
    )


def train_churn_model(
    users: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    events: DataFrame,
    *,
    horizon_days: int = 14,
    activity_days: int = 14,
) -> ChurnModel:
    """Fit on the cutoff snapshot, report hold-out AUC, score every customer as of the last order.

    The click history must reach back ``horizon_days + activity_days`` for the
    model to learn from clicks; the defaults suit a history of one month.
    """
    last = orders.agg(F.max("created_at").alias("t")).first()["t"]
    cutoff = last - dt.timedelta(days=horizon_days)
    train_rows = customer_features(users, orders, lines, events, cutoff, activity_days).join(
        churn_labels(orders, cutoff, horizon_days), on="user_id"
    ).persist()
    held_out = F.pmod(F.xxhash64("user_id"), F.lit(5)) == 0
    try:
        model = _pipeline().fit(train_rows.where(~held_out))
        evaluator = BinaryClassificationEvaluator(labelCol="churned", metricName="areaUnderROC")
        auc = float(evaluator.evaluate(model.transform(train_rows.where(held_out))))
    finally:
        train_rows.unpersist()
    current = customer_features(users, orders, lines, events, last, activity_days)
    bought = F.col("orders") > 0
    scores = model.transform(current).select(
        "user_id",
        F.col("orders").cast("bigint").alias("orders"),
        F.when(bought, F.col("days_since_last_order")).alias("days_since_last_order"),
        F.when(bought, vector_to_array("probability")[1]).alias("churn_risk"),
    )
    return ChurnModel(model, cutoff, last, auc, scores)


def churn_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn risk of every customer account, with the model's hold-out AUC on each row."""
    result = train_churn_model(
        read_table(spark, tables_dir, "site_users"),
        read_table(spark, tables_dir, "shop_orders"),
        read_table(spark, tables_dir, "order_lines"),
        read_table(spark, tables_dir, "web_events"),
    )
    return result.scores.withColumn("holdout_auc", F.lit(result.holdout_auc))
