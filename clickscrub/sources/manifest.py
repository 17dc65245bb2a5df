"""Arrival check before ingest: which date folders hold event files, how many and how big."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscrub.sources.csv_files import EVENT_FILE_GLOB, delivery_of


def delivery_manifest(spark: SparkSession, root: str, pattern: str = EVENT_FILE_GLOB) -> DataFrame:
    """``(delivery_date, files, total_bytes)`` per date folder holding matching files.

    Files are listed with the ``binaryFile`` source selecting only ``path``
    and ``length``, so no file content is read; the listing itself runs as a
    distributed job when the folders are many.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(f"{root.rstrip('/')}/*")
        .select("path", "length")
    )
    date, _ = delivery_of("path")
    return (
        listing.select(date, "length")
        .where(F.col("delivery_date").isNotNull())
        .groupBy("delivery_date")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("total_bytes"))
    )
