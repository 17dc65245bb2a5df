"""Exact row numbers over a global (or per-group) order, computed in parallel.

``Window.orderBy(...)`` without ``partitionBy`` moves every row into one task.
Here the rows are range-partitioned on the ordering instead: each range is
sorted on its own, and a small table of per-range counts turns positions
within a range into positions within the whole order.

The tagged ranges are written to the shared checkpoint folder before they are
counted, so the counting pass and the numbering pass read the very same
ranges even though range boundaries come from sampling; a lost executor only
re-reads checkpoint files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscrub.session import bounded_local_copy, ensure_checkpoint_dir

# Largest offsets table (one row per range and group) that is broadcast to the
# numbering join; bigger tables are joined with a shuffle instead.
OFFSETS_BROADCAST_ROWS = 200_000

_RANGE = "__range"
_MID = "__mid"
_COUNT = "__count"
_FIRST = "__first"
_OFFSET = "__offset"
_TIE = "__tie"


def _order_exprs(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o).asc() if isinstance(o, str) else o for o in order]


def sorted_ranges(df: DataFrame, sort_exprs: Sequence[Column], num_ranges: int | None = None) -> DataFrame:
    """``df`` in consecutive ranges, each sorted and in a task of its own, stored in the checkpoint folder.

    Adds ``__range``, the number of the range, and ``__mid``, which rises with the order over all ranges.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ranges = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartitionByRange(ranges, *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumn(_RANGE, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def row_number_in_order(
    df: DataFrame,
    order: Sequence[str | Column],
    *,
    by: Sequence[str] = (),
    name: str = "row_number",
    num_ranges: int | None = None,
    spread_ties: bool = False,
) -> DataFrame:
    """Add ``name`` = 1..n within each ``by`` group (or over all rows) in ``order``.

    Rows tied on the whole ordering receive consecutive numbers in arbitrary
    order, like ``row_number()``; order on distinct keys to get a dense rank.
    With ``spread_ties`` a random tie-breaker is added first, so even a flood
    of identical rows is split over many ranges instead of one task.
    Meant for few, large groups (a whole batch, one date, one session).  For
    many small groups a ``Window.partitionBy`` is the better tool.
    """
    by = list(by)
    sort_exprs = [F.col(g).asc_nulls_first() for g in by] + _order_exprs(order)
    source = df
    if spread_ties:
        source = df.withColumn(_TIE, F.rand(17))
        sort_exprs.append(F.col(_TIE).asc())
    tagged = sorted_ranges(source, sort_exprs, num_ranges)

    counts = tagged.groupBy(_RANGE, *by).agg(
        F.count(F.lit(1)).alias(_COUNT), F.min(_MID).alias(_FIRST)
    )
    before = Window.partitionBy(*by).orderBy(_RANGE).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = counts.withColumn(_OFFSET, F.sum(_COUNT).over(before) - F.col(_COUNT)).drop(
        _COUNT
    )
    local = bounded_local_copy(offsets, OFFSETS_BROADCAST_ROWS)
    offsets = F.broadcast(local) if local is not None else offsets

    t, o = tagged.alias("t"), offsets.alias("o")
    cond = F.col(f"t.{_RANGE}") == F.col(f"o.{_RANGE}")
    for g in by:
        cond = cond & F.col(f"t.{g}").eqNullSafe(F.col(f"o.{g}"))
    numbered = t.join(o, on=cond, how="inner").select(
        *[F.col(f"t.{c}") for c in df.columns],
        (F.col(f"o.{_OFFSET}") + (F.col(f"t.{_MID}") - F.col(f"o.{_FIRST}")) + F.lit(1)).alias(name),
    )
    return numbered
