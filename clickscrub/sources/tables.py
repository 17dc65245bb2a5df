"""Read the shop's Parquet tables from a folder holding ``<name>.parquet`` files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscrub.functions.columns import as_date
from clickscrub.schemas import EVENT_COLUMNS

# Tables of the shop: the click landing table, raw CSV lines, and business exports.
SHOP_TABLES: tuple[str, ...] = (
    "web_events",
    "event_lines",
    "site_users",
    "shop_orders",
    "order_lines",
    "catalog_products",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def events_batch(events: DataFrame, batch_date: dt.date | str) -> DataFrame:
    """The 13 event columns of the rows delivered on ``batch_date``.

    The date predicate is pushed to the Parquet scan (row-group statistics, or
    folder pruning when the landing table is partitioned by ``delivery_date``).
    """
    return events.where(F.col("delivery_date") == as_date(batch_date)).select(*EVENT_COLUMNS)


def read_events_batch(spark: SparkSession, tables_dir: str, batch_date: dt.date | str) -> DataFrame:
    return events_batch(read_table(spark, tables_dir, "web_events"), batch_date)
