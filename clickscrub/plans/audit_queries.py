"""Audits and data-quality reports over the shop tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscrub.operators import approx, orders, profile, quality, trace
from clickscrub.operators.cleaning import clean_events as clean_events_op
from clickscrub.operators.filters import fill_missing, rows_missing
from clickscrub.plans.cleaning_queries import DEFAULT_BATCH_DATE, next_day
from clickscrub.schemas import EVENT_COLUMNS, ORDER_STAGES, PRODUCT_FILL_VALUE
from clickscrub.session import work_dir
from clickscrub.sources.csv_files import validate_event_lines
from clickscrub.sources.tables import SHOP_TABLES, read_events_batch, read_table
from clickscrub.functions.columns import as_date


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every shop table."""
    return profile.row_counts({t: read_table(spark, tables_dir, t) for t in SHOP_TABLES})


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every column of the click table, zeros included."""
    prof = profile.null_profile(read_table(spark, tables_dir, "web_events"))
    return prof.select(F.col("position").cast("int").alias("position"), "column_name", "null_count")


def null_profile_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery date, row count and NULL count of each of the 13 event columns."""
    events = read_table(spark, tables_dir, "web_events")
    prof = profile.null_profile_by(events, ["delivery_date"], EVENT_COLUMNS)
    return prof.select("delivery_date", "column_name", "row_count", "null_count")


def run_audit(spark: SparkSession, tables_dir: str, batch_date=DEFAULT_BATCH_DATE) -> DataFrame:
    """Row and NULL counts of one batch as read ('raw') and as cleaned ('cleaned')."""
    batch = read_events_batch(spark, tables_dir, batch_date)
    cleaned = clean_events_op(batch, next_day(batch_date)).select(*EVENT_COLUMNS)
    stages = []
    for stage, df in (("raw", batch), ("cleaned", cleaned)):
        stages.append(
            profile.null_profile(df, EVENT_COLUMNS).select(
                as_date(batch_date).alias("batch_date"),
                F.lit(stage).alias("stage"),
                "column_name",
                "row_count",
                "null_count",
            )
        )
    return stages[0].unionByName(stages[1])


@dataclass
class CatalogFill:
    """Products with missing text filled, and NULLs per column before ('raw') and after ('filled')."""

    filled: DataFrame
    audit: DataFrame


def fill_catalog(products: DataFrame, value: str = PRODUCT_FILL_VALUE) -> CatalogFill:
    filled = fill_missing(products, value)
    before = profile.null_profile(products).withColumn("stage", F.lit("raw"))
    after = profile.null_profile(filled).withColumn("stage", F.lit("filled"))
    return CatalogFill(filled, before.unionByName(after))


def product_brand_fill(spark: SparkSession, tables_dir: str, audit_path: str | None = None) -> DataFrame:
    """Product catalog with every NULL text value replaced by the placeholder brand.

    The NULL profiles before and after the fill are written to ``audit_path``
    (default: a fresh work folder); no string column may keep a NULL.
    """
    products = read_table(spark, tables_dir, "catalog_products")
    result = fill_catalog(products)
    text_columns = [f.name for f in products.schema.fields if isinstance(f.dataType, T.StringType)]
    audit_path = audit_path or work_dir(spark, "catalog-audit")
    result.audit.write.parquet(audit_path)
    filled = spark.read.parquet(audit_path).where("stage = 'filled'")
    left = filled.where(F.col("column_name").isin(text_columns) & (F.col("null_count") > 0))
    if not left.isEmpty():
        raise AssertionError("text NULLs remain after the catalog fill")
    return result.filled


def fill_missing_strings(spark: SparkSession, tables_dir: str, value: str = "unknown", subset=None) -> DataFrame:
    """Customer accounts with NULL text replaced by ``value`` (other types untouched)."""
    return fill_missing(read_table(spark, tables_dir, "site_users"), value, subset)


def rows_missing_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products without a brand."""
    return rows_missing(read_table(spark, tables_dir, "catalog_products"), "brand")


def business_table_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and NULLs of the users, orders and products exports, order lifecycle gaps,
    and the products profile after filling missing text."""
    users = read_table(spark, tables_dir, "site_users")
    order_rows = read_table(spark, tables_dir, "shop_orders")
    products = read_table(spark, tables_dir, "catalog_products")
    gaps = orders.lifecycle_violations(order_rows, ORDER_STAGES)
    gap_rows = gaps.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("measure"), F.col(c).alias("value"))
                    for c in gaps.columns
                ]
            )
        ).alias("__g")
    ).select(
        F.lit("shop_orders").alias("table_name"),
        F.lit("raw").alias("stage"),
        "__g.measure",
        F.lit(None).cast("string").alias("column_name"),
        "__g.value",
    )
    parts = [
        profile.profile_measures(users, "site_users", "raw"),
        profile.profile_measures(order_rows, "shop_orders", "raw"),
        gap_rows,
        profile.profile_measures(products, "catalog_products", "raw"),
        profile.profile_measures(fill_catalog(products).filled, "catalog_products", "filled"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_lifecycle_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders delivered without shipping and returned without delivery."""
    return orders.lifecycle_violations(read_table(spark, tables_dir, "shop_orders"))


def order_line_lifecycle_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines delivered without shipping and returned without delivery."""
    return orders.lifecycle_violations(read_table(spark, tables_dir, "order_lines"))


def order_lifecycle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders reaching each lifecycle stage."""
    return orders.lifecycle_counts(read_table(spark, tables_dir, "shop_orders"))


def order_stage_time_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose recorded lifecycle times run backwards."""
    return orders.stage_time_order(read_table(spark, tables_dir, "shop_orders"))


def order_domain_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with a status, buyer gender or item count outside the allowed values."""
    return orders.domain_checks(read_table(spark, tables_dir, "shop_orders"))


def order_item_count_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose number of order lines differs from their item count."""
    return orders.item_count_mismatch(
        read_table(spark, tables_dir, "shop_orders"), read_table(spark, tables_dir, "order_lines")
    )


def order_line_status_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose status differs from their order's status."""
    return orders.line_status_mismatch(
        read_table(spark, tables_dir, "shop_orders"), read_table(spark, tables_dir, "order_lines")
    )


def late_arrivals_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events delivered after the day they happened, per delivery and event date."""
    return quality.late_arrivals(read_table(spark, tables_dir, "web_events"))


def session_sequence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions whose sequence numbers are not exactly 1..m."""
    return quality.sequence_gaps(read_table(spark, tables_dir, "web_events"))


def events_orphan_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click user ids that match no customer account."""
    return quality.orphan_user_ids(
        read_table(spark, tables_dir, "web_events"), read_table(spark, tables_dir, "site_users")
    )


def event_id_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids that occur under more than one user id."""
    return quality.id_reuse(read_table(spark, tables_dir, "web_events"))


def session_trace(spark: SparkSession, tables_dir: str, session_id: str | None = None) -> DataFrame:
    """All clicks of one session (default: the busiest) in click order."""
    return trace.session_trace(read_table(spark, tables_dir, "web_events"), session_id)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` click rows by id, then the other columns, NULLs first."""
    return trace.preview(read_table(spark, tables_dir, "web_events"), n)


def approx_column_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct values of every click column."""
    return approx.approx_distinct_profile(read_table(spark, tables_dir, "web_events"))


def approx_sessions_per_user_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of distinct sessions per known user over all deliveries."""
    return approx.sessions_per_user_quantiles(read_table(spark, tables_dir, "web_events"))


def approx_distinct_sessions_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct sessions and users per delivery date."""
    return approx.approx_distinct_by(
        read_table(spark, tables_dir, "web_events"),
        ["delivery_date"],
        {"sessions": "session_id", "users": "user_id"},
    )


def delivery_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered events file: header check and counts of malformed and disallowed lines."""
    return validate_event_lines(read_table(spark, tables_dir, "event_lines"))


def session_shape_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery date: anonymous versus signed-in sessions, their clicks and duration."""
    return quality.session_shape_by_kind(read_table(spark, tables_dir, "web_events"))


def purchase_clicks_without_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery date: purchase clicks of signed-in users, and how many have no order
    by the same user within an hour, a cross-check of the clicks against the orders export."""
    flagged = quality.purchase_clicks_with_orders(
        read_table(spark, tables_dir, "web_events"), read_table(spark, tables_dir, "shop_orders")
    )
    return flagged.groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("purchase_clicks"),
        F.count_if("has_order").alias("with_order"),
        F.count_if(~F.col("has_order")).alias("without_order"),
    )
