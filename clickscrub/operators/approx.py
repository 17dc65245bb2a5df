"""Approximate profiles for very large tables: sketches instead of exact distinct counts.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``).
A sketch is a few kilobytes whatever the data size, partial sketches from
every task merge exactly, and small sets are kept as exact lists of hashed
values, so small counts come out exact while large ones have a relative
standard error of about 0.8% (``lg_k = 14``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscrub.operators.identity import sessions_per_user

# log2 of the number of sketch buckets: 2^14 buckets, about 0.8% relative error.
DEFAULT_LG_K = 14


def _sketchable(df: DataFrame, column: str) -> Column:
    """Sketch input for any column type: text and integers as they are, others hashed to 64 bits."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, (T.StringType, T.IntegerType, T.LongType, T.BinaryType)):
        return c
    return F.when(c.isNotNull(), F.xxhash64(c))


def sketch_distinct(df: DataFrame, column: str, lg_k: int = DEFAULT_LG_K) -> Column:
    """Aggregate column: estimated number of distinct non-NULL values of ``column``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(df, column), lg_k))


def approx_distinct_profile(df: DataFrame, columns: Sequence[str] | None = None, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """``(column_name, approx_distinct)`` for every column, all sketches in one scan."""
    columns = list(columns or df.columns)
    agg = df.agg(*[sketch_distinct(df, c, lg_k).alias(f"__d{i}") for i, c in enumerate(columns)])
    items = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"__d{i}").alias("approx_distinct"))
        for i, c in enumerate(columns)
    ]
    return agg.select(F.explode(F.array(*items)).alias("__x")).select(
        "__x.column_name", "__x.approx_distinct"
    )


def approx_distinct_by(df: DataFrame, by: Sequence[str], columns: dict[str, str], lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per ``by`` group, an approximate distinct count of each source column (``{alias: column}``)."""
    return df.groupBy(*by).agg(
        *[sketch_distinct(df, c, lg_k).alias(alias) for alias, c in columns.items()]
    )


def sessions_per_user_quantiles(
    events: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99, 1.0), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of distinct sessions per known user; q = 1.0 is the exact maximum.

    Per-user counts are exact (two-level aggregate); the quantiles come from
    a Greenwald-Khanna summary (``percentile_approx``), whose rank error is
    at most 1/accuracy of the number of users.
    """
    per_user = sessions_per_user(events)
    qs = [float(q) for q in quantiles]
    summary = per_user.agg(
        F.percentile_approx("sessions", qs, accuracy).alias("__qs"),
        F.max("sessions").alias("__max"),
    )
    items = [
        F.struct(
            F.lit(q).alias("q"),
            (F.col("__max") if q >= 1.0 else F.col("__qs")[i]).cast("bigint").alias("sessions"),
        )
        for i, q in enumerate(qs)
    ]
    return summary.select(F.explode(F.array(*items)).alias("__x")).select("__x.q", "__x.sessions")


# log2 of the sketch size for common values: up to 2^14 values are kept, and all of smaller sets.
COMMON_LG_K = 14


def sketch_sets(df: DataFrame, by: str, column: str, lg_k: int = COMMON_LG_K) -> DataFrame:
    """``by, sketch``: a small summary of the distinct non-NULL values of ``column`` per group, to store and compare."""
    # Hashed first, as sketches skip empty text.
    value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return df.groupBy(by).agg(F.theta_sketch_agg(value, lg_k).alias("sketch"))


def common_values(sketches: DataFrame, by: str) -> DataFrame:
    """``first, second, common``: estimated number of values that two groups of :func:`sketch_sets` share, for every pair.

    Exact while both groups have at most ``2 ** lg_k`` values, and 0 if they share none.
    Otherwise the standard error is about ``sqrt(c * e / 2 ** lg_k)``, for ``c`` common values of ``e`` in all.
    """
    one = sketches.select(F.col(by).alias("first"), F.col("sketch").alias("one"))
    other = sketches.select(F.col(by).alias("second"), F.col("sketch").alias("other"))
    common = F.theta_sketch_estimate(F.theta_intersection("one", "other"))
    return one.join(other, F.col("first") < F.col("second")).select("first", "second", common.alias("common"))
