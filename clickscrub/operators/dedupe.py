"""Keep one row per key, choosing the survivor by a fixed order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FIRST = "__first"
_OTHERS = "__others"


def survivor_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], nulls_last: Sequence[str] = ()) -> Column:
    """A struct that sorts rows of one key: ``order`` columns first, then every
    remaining column in table order (ascending, NULLs first), so the smallest
    struct is a fully deterministic survivor."""
    fields: list[Column] = []
    for i, c in enumerate(order):
        if c in nulls_last:
            fields.append(F.col(c).isNull().alias(f"__null{i}"))
        fields.append(F.col(c).alias(f"__by{i}"))
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields.extend(F.col(c).alias(c) for c in rest)
    return F.struct(*fields)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    nulls_last: Sequence[str] = (),
) -> DataFrame:
    """One row per distinct ``keys`` (NULLs equal), the smallest by ``order``.

    Ties on ``order`` go to the smallest row by the remaining columns in table
    order.  Implemented as ``min(struct)`` in a grouped aggregate: every map
    task first reduces its own copies of a key, so even a key holding a large
    share of all rows (a flood of re-sent copies) never lands whole in one task.
    """
    keys = list(keys)
    packed = survivor_order(df, keys, order, nulls_last)
    winners = df.groupBy(*keys).agg(F.min(packed).alias(_FIRST))
    by_name = {c: F.col(c) for c in keys}
    for i, c in enumerate(order):
        by_name[c] = F.col(f"{_FIRST}.__by{i}")
    for c in df.columns:
        by_name.setdefault(c, F.col(f"{_FIRST}.{c}"))
    return winners.select(*[by_name[c].alias(c) for c in df.columns])


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of every distinct row of ``df``, NULLs equal; rows that differ elsewhere only each count.

    The other columns are compared by a SHA-256 digest, so tasks hold and exchange
    narrow rows however wide the table is.
    """
    others = [F.col(c).cast("string") for c in df.columns if c not in columns]
    marked = [F.coalesce(F.concat(F.length(c), F.lit(":"), c), F.lit("-")) for c in others]  # lengths keep columns apart
    digest = F.unhex(F.sha2(F.concat(F.lit(""), *marked), 256))
    return df.select(*columns, digest.alias(_OTHERS)).distinct().select(*columns)
