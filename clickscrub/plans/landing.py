"""Load delivered event CSV files into the typed Parquet landing table.

Well-formed lines become typed rows with their delivery date and file name;
every other data line is set aside in a quarantine table with its file, text
and the reason it was rejected.  The landing table is partitioned by
``delivery_date`` and reloading a date replaces that date only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscrub.schemas import EVENT_COLUMNS
from clickscrub.sinks.parquet import write_date_partitions
from clickscrub.sources.csv_files import (
    DELIVERY_TIMESTAMP_FORMAT,
    delivery_of,
    parse_event_lines,
    read_raw_lines,
)


@dataclass
class LandingLoad:
    landing_path: str
    quarantine_path: str
    file_counts: DataFrame


# Where Spark keeps the rows of files whose folder names no date, and from where it reads them back as NULL.
NO_DATE_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def parse_deliveries(spark: SparkSession, paths, timestamp_format: str = DELIVERY_TIMESTAMP_FORMAT) -> DataFrame:
    """Every data line of the files: typed columns, delivery columns, ``line`` and ``problem``."""
    lines = read_raw_lines(spark, paths)
    date, name = delivery_of("file_path")
    return parse_event_lines(lines.select("line", date, name), "line", timestamp_format)


def _empty_date(rows: DataFrame, path: str, date) -> None:
    """Replace one date's earlier rows by none; writing by partitions leaves a date without rows as it was."""
    folder = NO_DATE_FOLDER if date is None else date
    rows.drop("delivery_date").limit(0).write.mode("overwrite").parquet(f"{path}/delivery_date={folder}")


def load_deliveries(
    spark: SparkSession,
    paths,
    landing_path: str,
    quarantine_path: str,
    counts_path: str,
    timestamp_format: str = DELIVERY_TIMESTAMP_FORMAT,
) -> LandingLoad:
    """Parse the files once (cached for the three writes); write good rows, the
    quarantine and per-file counts of loaded and quarantined lines, each
    replacing only the delivery dates present in this load."""
    parsed = parse_deliveries(spark, paths, timestamp_format).persist()
    try:
        good = parsed.where(F.col("problem").isNull()).select(
            *EVENT_COLUMNS, "source_file", "delivery_date"
        )
        bad = parsed.where(F.col("problem").isNotNull()).select(
            "source_file", "line", F.col("problem").alias("reason"), "delivery_date"
        )
        counts = parsed.groupBy("delivery_date", "source_file").agg(
            F.count_if(F.col("problem").isNull()).alias("loaded_lines"),
            F.count_if(F.col("problem").isNotNull()).alias("quarantined_lines"),
        )
        write_date_partitions(good, landing_path, "delivery_date")
        write_date_partitions(bad, quarantine_path, "delivery_date")
        write_date_partitions(counts, counts_path, "delivery_date")
        dates = counts.groupBy("delivery_date").agg(F.sum("loaded_lines"), F.sum("quarantined_lines")).collect()
        for date, loaded, quarantined in dates:
            if not loaded:
                _empty_date(good, landing_path, date)
            if not quarantined:
                _empty_date(bad, quarantine_path, date)
    finally:
        parsed.unpersist()
    return LandingLoad(landing_path, quarantine_path, spark.read.parquet(counts_path))
