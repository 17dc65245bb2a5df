"""Row filters and NULL fills."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscrub.functions.columns import allowed


def keep_allowed(df: DataFrame, allow_lists: Mapping[str, Iterable[str]]) -> DataFrame:
    """Keep rows whose value in each named column is exactly one of its allowed values.

    Comparison is exact text (case and spaces matter); NULL is never allowed.
    The predicate is a plain ``IN`` list, so Parquet scans can push it down.
    """
    out = df
    for column, values in allow_lists.items():
        out = out.where(F.col(column).isin(list(values)))
    return out


def allowed_flags(allow_lists: Mapping[str, Iterable[str]]) -> dict[str, object]:
    """NULL-safe boolean columns, one per allow-list, for counting instead of filtering."""
    return {column: allowed(column, values) for column, values in allow_lists.items()}


def rows_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (empty or blank text is a value, not missing)."""
    return df.where(F.col(column).isNull())


def fill_missing(df: DataFrame, value: str, subset: Sequence[str] | None = None) -> DataFrame:
    """Replace NULL with ``value`` in string columns (all of them, or those in ``subset``).

    Columns of other types are left alone even when named in ``subset``.
    """
    names = set(subset) if subset is not None else None
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType) and (names is None or field.name in names):
            c = F.coalesce(c, F.lit(value))
        out.append(c.alias(field.name))
    return df.select(*out)
