"""Reports that run the writing jobs and return what they wrote, read back from storage.

Each run writes into a fresh folder under the shared checkpoint folder
(``spark.checkpoint.dir``), so the reports can run side by side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscrub.plans.cleaning_queries import DEFAULT_BATCH_DATE
from clickscrub.plans.daily import read_cleaned_batch, read_cleaned_dates, rebuild_dates, run_backfill, run_daily
from clickscrub.schemas import EVENT_SCHEMA
from clickscrub.session import work_dir
from clickscrub.sinks.parquet import batch_files, read_partitioned_batch, write_partitioned_batch
from clickscrub.sources.tables import read_events_batch, read_table

# Default backfill range: the whole delivery period including late folders.
DEFAULT_BACKFILL_FIRST = dt.date(2025, 9, 1)
DEFAULT_BACKFILL_LAST = dt.date(2025, 10, 5)


def daily_events_cleaning(spark: SparkSession, tables_dir: str, batch_date=DEFAULT_BATCH_DATE) -> DataFrame:
    """Run the daily job for one date and return its output folder read back."""
    out_root = work_dir(spark, "daily-events")
    batch = read_events_batch(spark, tables_dir, batch_date)
    run_daily(spark, batch, out_root, batch_date, audit_root=f"{out_root}/audit")
    return read_cleaned_batch(spark, out_root, batch_date)


def events_backfill(
    spark: SparkSession,
    tables_dir: str,
    first_date=DEFAULT_BACKFILL_FIRST,
    last_date=DEFAULT_BACKFILL_LAST,
) -> DataFrame:
    """Rerun the daily cleaning for every date of a range; rows of all rewritten folders."""
    out_root = work_dir(spark, "backfill")
    events = read_table(spark, tables_dir, "web_events")
    run = run_backfill(spark, events, out_root, first_date, last_date, audit_root=f"{out_root}/audit")
    return read_cleaned_dates(spark, out_root, run.dates)


def partitioned_parquet_sink(spark: SparkSession, tables_dir: str, batch_date=DEFAULT_BATCH_DATE) -> DataFrame:
    """Write one raw batch split by event type, replacing earlier output, and read it back."""
    out_root = work_dir(spark, "parquet-sink")
    batch = read_events_batch(spark, tables_dir, batch_date)
    path = write_partitioned_batch(batch, out_root, batch_date)
    return read_partitioned_batch(spark, path, EVENT_SCHEMA)


def cleaned_output_files(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Clean every delivery date, then list the Parquet files written: number, bytes and rows per date and event type."""
    events = read_table(spark, tables_dir, "web_events")
    dates = [row[0] for row in events.select("delivery_date").distinct().collect()]
    run = rebuild_dates(spark, events, dates, out_root or work_dir(spark, "output-files"))
    if not run.dates:
        return spark.createDataFrame([], "batch_date date, event_type string, files bigint, bytes bigint, rows bigint")
    return batch_files(spark, run.output_paths).groupBy("batch_date", "event_type").agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")
    )
