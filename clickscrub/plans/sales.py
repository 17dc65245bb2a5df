"""Sales reports over the order lines and the product catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscrub.functions.columns import utc_date
from clickscrub.operators.filters import fill_missing
from clickscrub.plans.audit_queries import PRODUCT_FILL_VALUE
from clickscrub.sources.tables import read_table

PRODUCT_GROUP = ("department", "category", "brand")


def monthly_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines sold, their price and cost, and returns, per UTC month, department, category and brand.

    Cancelled lines are left out.  Lines without a known product count under
    a NULL department, category and brand.  Lines are summed per product
    before they meet the catalog, so a best-selling product is one row per month.
    """
    sold = lines.where(F.coalesce(F.lower(F.trim("status")) != "cancelled", F.lit(True)))
    price, returned = F.col("sale_price").cast("double"), F.col("returned_at").isNotNull()
    per_product = sold.groupBy(F.trunc(utc_date("created_at"), "month").alias("month"), "product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(price).alias("sales"),
        F.count_if(returned).alias("returned_lines"),
        F.sum(F.when(returned, price)).alias("returned_sales"),
    )
    catalog = products.select(F.col("id").alias("product_id"), *PRODUCT_GROUP, F.col("cost").alias("unit_cost"))

    def total(value: str | Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0.0))

    return (
        per_product.join(catalog, "product_id", "left")
        .groupBy("month", *PRODUCT_GROUP)
        .agg(
            F.sum("lines").alias("lines"),
            total("sales").alias("sales"),
            total(F.col("unit_cost") * F.col("lines")).alias("cost"),
            F.sum("returned_lines").alias("returned_lines"),
            total("returned_sales").alias("returned_sales"),
        )
    )


def brand_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per department, category and brand, missing catalog text filled so that no sale drops out."""
    products = fill_missing(read_table(spark, tables_dir, "catalog_products"), PRODUCT_FILL_VALUE)
    return monthly_sales(read_table(spark, tables_dir, "order_lines"), products)
