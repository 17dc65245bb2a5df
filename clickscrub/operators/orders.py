"""Checks of the orders and order-lines exports: lifecycle, domains and consistency."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscrub.functions.columns import allowed
from clickscrub.schemas import ORDER_GENDERS, ORDER_STAGES, ORDER_STATUSES


def _stage_name(column: str) -> str:
    return column[: -len("_at")] if column.endswith("_at") else column


def lifecycle_counts(orders: DataFrame, stages: Sequence[str] = ORDER_STAGES) -> DataFrame:
    """One row: ``orders`` and, per stage, how many rows reached it (non-NULL time)."""
    return orders.agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.count(F.col(s)).alias(_stage_name(s)) for s in stages],
    )


def lifecycle_violations(df: DataFrame, stages: Sequence[str] = ORDER_STAGES) -> DataFrame:
    """One row: rows that reached a stage without the stage just before it.

    Only presence is tested, not time order.  With the default stages this
    yields ``delivered_not_shipped`` and ``returned_not_delivered``; the first
    pair (created, shipped) is skipped because orders are always created.
    """
    pairs = list(zip(stages[1:], stages[2:]))
    return df.agg(
        *[
            F.count_if(F.col(later).isNotNull() & F.col(earlier).isNull()).alias(
                f"{_stage_name(later)}_not_{_stage_name(earlier)}"
            )
            for earlier, later in pairs
        ]
    )


def stage_time_order(
    orders: DataFrame, key: str = "order_id", stages: Sequence[str] = ORDER_STAGES
) -> DataFrame:
    """Orders whose recorded stage times run backwards.

    A stage is bad when its time is strictly earlier than the latest non-NULL
    time of the stages before it; the first bad stage is reported with that
    latest earlier time.  Equal times are fine; NULL stages are skipped.
    """
    checks = []
    for i in range(1, len(stages)):
        before = F.greatest(*[F.col(s) for s in stages[:i]]) if i > 1 else F.col(stages[0])
        bad = F.coalesce(F.col(stages[i]) < before, F.lit(False))
        checks.append((bad, _stage_name(stages[i]), F.col(stages[i]), before))
    bad_stage = F.lit(None).cast("string")
    stage_time = F.lit(None).cast("timestamp")
    previous = F.lit(None).cast("timestamp")
    for bad, name, time, before in reversed(checks):
        bad_stage = F.when(bad, F.lit(name)).otherwise(bad_stage)
        stage_time = F.when(bad, time).otherwise(stage_time)
        previous = F.when(bad, before).otherwise(previous)
    return (
        orders.select(
            key,
            bad_stage.alias("bad_stage"),
            stage_time.alias("stage_time"),
            previous.alias("previous_time"),
        )
        .where(F.col("bad_stage").isNotNull())
    )


def domain_checks(
    orders: DataFrame,
    statuses: Iterable[str] = ORDER_STATUSES,
    genders: Iterable[str] = ORDER_GENDERS,
) -> DataFrame:
    """``(rule, violations)`` for status, buyer gender and item count, in one scan."""
    counts = orders.agg(
        F.count_if(~allowed("status", statuses)).alias("status"),
        F.count_if(~allowed("gender", genders)).alias("gender"),
        F.count_if(F.coalesce(F.col("num_of_item") < 1, F.lit(True))).alias("num_of_item"),
    )
    rules = ["status", "gender", "num_of_item"]
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in rules])
        ).alias("__r")
    ).select("__r.rule", "__r.violations")


def item_count_mismatch(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose number of order lines differs from ``num_of_item`` (or it is NULL).

    Lines are counted per order first (map-side partial counts), so the join
    sees one row per order on both sides.
    """
    line_counts = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    return (
        orders.select("order_id", "num_of_item")
        .join(line_counts, on="order_id", how="left")
        .withColumn("line_count", F.coalesce("line_count", F.lit(0)))
        .where(
            F.col("num_of_item").isNull()
            | (F.col("num_of_item").cast("bigint") != F.col("line_count"))
        )
    )


def line_status_mismatch(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order lines whose status is not the status of their order (NULL-safe, exact text)."""
    o = orders.select("order_id", F.col("status").alias("order_status"))
    return (
        lines.select(F.col("id").alias("line_id"), "order_id", F.col("status").alias("line_status"))
        .join(o, on="order_id", how="inner")
        .where(~F.col("line_status").eqNullSafe(F.col("order_status")))
        .select("line_id", "order_id", "line_status", "order_status")
    )
