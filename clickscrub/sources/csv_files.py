"""Delivered CSV files: typed, permissive and inferred scans, and line-level checks.

Deliveries land as ``<root>/<YYYY-MM-DD>/events_*.csv``, each file starting
with a header line.  Fields are comma-separated; a field holding commas is
double-quoted; an empty field means NULL.  Every reader here is a plain Spark
CSV scan, so files are split across tasks and read in parallel.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscrub.functions.columns import allowed, is_plain_int32
from clickscrub.schemas import (
    ALLOWED_EVENT_TYPES,
    ALLOWED_TRAFFIC_SOURCES,
    EVENT_COLUMNS,
    EVENT_CSV_HEADER,
    EVENT_CSV_SCHEMA,
)

# Text layout of created_at in delivered files.
DELIVERY_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Same layout with an optional fraction of a second (1 to 9 digits).
DELIVERY_TIMESTAMP_FORMAT_WITH_FRACTION = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"

# File-name pattern of event deliveries inside a date folder.
EVENT_FILE_GLOB = "events_*.csv"

# Separator that never splits a delivered line, used to read each line whole.
_WHOLE_LINE_SEP = "\u001e\u001f"


def _csv_options(timestamp_format: str) -> dict[str, str]:
    return {
        "header": "true",
        "mode": "PERMISSIVE",
        "timestampFormat": timestamp_format,
        "escape": '"',
        "enforceSchema": "true",
        "timeZone": "UTC",
    }


def _blank_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines without any visible character, which Spark's CSV reader passes over."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.text(paths).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"))
    return lines.where(F.col("line").rlike(r"\A[\x00-\x20]*\z"))


def batch_glob(root: str, batch_date: dt.date | str, pattern: str = EVENT_FILE_GLOB) -> str:
    """Path glob of one date folder's event files."""
    return f"{root.rstrip('/')}/{batch_date}/{pattern}"


def all_dates_glob(root: str, pattern: str = EVENT_FILE_GLOB) -> str:
    """Path glob of the event files of every date folder."""
    return f"{root.rstrip('/')}/*/{pattern}"


def read_events_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType = EVENT_CSV_SCHEMA,
    timestamp_format: str = DELIVERY_TIMESTAMP_FORMAT,
    file_path: str | None = None,
) -> DataFrame:
    """Typed scan with the declared schema; header names are ignored and fields bind by position.

    A value that does not parse as its type becomes NULL and the row stays;
    missing trailing fields are NULL and extra fields are ignored.  A blank
    line gives a row of NULLs.  ``file_path`` names a column for the path of
    each row's file.
    """
    path = [F.col("_metadata.file_path").alias(file_path)] if file_path else []
    rows = spark.read.options(**_csv_options(timestamp_format)).schema(schema).csv(paths).select("*", *path)
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    blank = _blank_lines(spark, paths).select(*nulls, *[F.col("file_path").alias(file_path) for _ in path])
    return rows.unionByName(blank)


def read_daily_batch(
    spark: SparkSession,
    root: str,
    batch_date: dt.date | str,
    schema: T.StructType = EVENT_CSV_SCHEMA,
    timestamp_format: str = DELIVERY_TIMESTAMP_FORMAT,
) -> DataFrame:
    """All ``events_*.csv`` files of one date folder as that day's batch.

    Raises (Spark's ``PATH_NOT_FOUND``) when the folder holds no matching file,
    so a daily job stops before it writes anything.
    """
    return read_events_csv(spark, batch_glob(root, batch_date), schema, timestamp_format)


def read_deliveries(
    spark: SparkSession,
    root: str,
    dates: Sequence[dt.date] | None = None,
    timestamp_format: str = DELIVERY_TIMESTAMP_FORMAT,
) -> DataFrame:
    """Clicks of several date folders (default: all) with their ``delivery_date`` and 64-bit ids."""
    paths = all_dates_glob(root) if dates is None else [batch_glob(root, d) for d in dates]
    files = read_events_csv(spark, paths, timestamp_format=timestamp_format, file_path="file_path")
    return files.select(delivery_of("file_path")[0], F.col("id").cast("bigint").alias("id"), *EVENT_COLUMNS[1:])


def default_batch_date(run_date: dt.date | None = None) -> dt.date:
    """The batch a scheduled run processes: the day before the run date."""
    return (run_date or dt.date.today()) - dt.timedelta(days=1)


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """CSV export with a header and column types inferred from the data.

    Inference costs an extra pass over the files; declared schemas are
    preferable for large, recurring inputs.
    """
    return spark.read.options(header="true", inferSchema="true", escape='"').csv(paths)


def read_raw_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every data line of the files, verbatim, with the file it came from.

    The CSV reader drops each file's header line (also when a large file is
    split across tasks); quoting is switched off and the separator never
    occurs, so each line arrives whole as ``line``.  Blank lines are added from
    a second scan.
    """
    lines = (
        spark.read.options(header="true", sep=_WHOLE_LINE_SEP, quote="", escape="")
        .schema("line string")
        .csv(paths)
        .select(F.coalesce("line", F.lit("")).alias("line"), F.col("_metadata.file_path").alias("file_path"))
    )
    return lines.unionByName(_blank_lines(spark, paths))


def field_count(line: str | Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes not splitting."""
    text = F.col(line) if isinstance(line, str) else line
    outside_quotes = F.regexp_replace(text, '"[^"]*("|$)', "")
    return F.size(F.split(outside_quotes, ",", -1))


def event_fields(line: str | Column) -> Column:
    """The 13 event fields of a line as text (quotes removed, empty fields NULL)."""
    text = F.col(line) if isinstance(line, str) else line
    schema = ", ".join(f"{c} string" for c in EVENT_COLUMNS)
    return F.from_csv(text, schema, {"escape": '"'})


def parse_utc_timestamp(text: Column, timestamp_format: str) -> Column:
    """Parse text written in UTC (no offset in the text); NULL when it does not match.

    An explicit ``+0000`` is appended before parsing, so the result does not
    depend on the session time zone.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{timestamp_format} Z"))


def _typed(fields: str, timestamp_format: str) -> list[Column]:
    out = []
    for c in EVENT_COLUMNS:
        raw = F.col(f"{fields}.{c}")
        if c in ("id", "sequence_number"):
            out.append(F.when(is_plain_int32(raw), raw.try_cast("int")).alias(c))
        elif c == "created_at":
            out.append(parse_utc_timestamp(raw, timestamp_format).alias(c))
        else:
            out.append(raw.alias(c))
    return out


def _line_problem(fields: str, count: Column, timestamp_format: str) -> Column:
    """Why a line is malformed, or NULL: field count first, then the first bad value."""
    def raw(c: str) -> Column:
        return F.col(f"{fields}.{c}")

    def bad_int(c: str) -> Column:
        return raw(c).isNotNull() & ~is_plain_int32(raw(c))

    bad_time = raw("created_at").isNotNull() & parse_utc_timestamp(
        raw("created_at"), timestamp_format
    ).isNull()
    return (
        F.when(count != len(EVENT_COLUMNS), F.lit("field_count"))
        .when(bad_int("id"), F.lit("bad_id"))
        .when(bad_int("sequence_number"), F.lit("bad_sequence_number"))
        .when(bad_time, F.lit("bad_created_at"))
    )


def parse_event_lines(
    lines: DataFrame, line_col: str = "line", timestamp_format: str = DELIVERY_TIMESTAMP_FORMAT
) -> DataFrame:
    """Typed event columns, ``problem`` (NULL when well-formed) and the line's other columns."""
    keep = list(lines.columns)
    parsed = lines.select(
        *keep,
        event_fields(line_col).alias("__f"),
        field_count(line_col).alias("__n"),
    )
    return parsed.select(
        *keep,
        *_typed("__f", timestamp_format),
        _line_problem("__f", F.col("__n"), timestamp_format).alias("problem"),
    )


def read_events_csv_permissive(
    spark: SparkSession,
    paths: str | Sequence[str],
    timestamp_format: str = DELIVERY_TIMESTAMP_FORMAT,
) -> DataFrame:
    """Typed scan that keeps every data line and exposes malformed ones.

    ``bad_record`` holds the line's exact text when it has a value that does
    not parse or a field count other than 13, else NULL.  Bad values become
    NULL; the read never fails on content.
    """
    parsed = parse_event_lines(read_raw_lines(spark, paths), "line", timestamp_format)
    return parsed.select(
        *EVENT_COLUMNS, F.when(F.col("problem").isNotNull(), F.col("line")).alias("bad_record")
    )


def delivery_of(file_path: str | Column) -> tuple[Column, Column]:
    """``(delivery_date, source_file)`` from a file path ``.../<YYYY-MM-DD>/<file>``."""
    path = F.col(file_path) if isinstance(file_path, str) else file_path
    folder = F.regexp_extract(path, r"/([^/]+)/[^/]+$", 1)
    name = F.regexp_extract(path, r"([^/]+)$", 1)
    date = F.when(folder.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(folder, "yyyy-MM-dd"))
    return date.alias("delivery_date"), name.alias("source_file")


def validate_event_lines(
    event_lines: DataFrame,
    traffic_sources: Sequence[str] = ALLOWED_TRAFFIC_SOURCES,
    event_types: Sequence[str] = ALLOWED_EVENT_TYPES,
) -> DataFrame:
    """Per delivered file: header check and counts of malformed and disallowed lines.

    Input rows are ``(delivery_date, source_file, line_no, line)``.  Line 1
    must equal the declared header.  Data lines are counted as having the
    wrong number of fields, a bad id / sequence number / timestamp (optional
    fraction allowed), or a traffic source or event type outside the lists.
    """
    fields = event_fields("line")
    count = field_count("line")

    def f(c: str) -> Column:
        return fields.getField(c)

    def bad_int(c: str) -> Column:
        return f(c).isNotNull() & ~is_plain_int32(f(c))

    bad_time = f("created_at").isNotNull() & parse_utc_timestamp(
        f("created_at"), DELIVERY_TIMESTAMP_FORMAT_WITH_FRACTION
    ).isNull()
    thirteen = count == len(EVENT_COLUMNS)
    disallowed = (f("traffic_source").isNotNull() & ~allowed(f("traffic_source"), traffic_sources)) | (
        f("event_type").isNotNull() & ~allowed(f("event_type"), event_types)
    )
    data = F.col("line_no") > 1
    return event_lines.groupBy("delivery_date", "source_file").agg(
        F.coalesce(
            F.max(F.when(F.col("line_no") == 1, F.col("line") == F.lit(EVENT_CSV_HEADER))),
            F.lit(False),
        ).alias("header_ok"),
        F.count_if(data).alias("data_lines"),
        F.count_if(data & ~thirteen).alias("wrong_field_count"),
        F.count_if(data & thirteen & (bad_int("id") | bad_int("sequence_number") | bad_time)).alias(
            "bad_values"
        ),
        F.count_if(data & thirteen & disallowed).alias("disallowed_values"),
    )
