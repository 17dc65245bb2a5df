"""Exact quantiles of whole numbers without sorting them: count, pick the interval that holds the place, look closer.

Each pass counts the values in equal parts of the intervals still in question, so
only those counts reach the driver, and values that tie cost nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parts into which each pass cuts an interval.
PARTS = 1024


def exact_quantiles(values: DataFrame, column: str, percents: Sequence[int]) -> dict[int, int | None]:
    """The value at place ``percent * N / 100``, rounded up, of the N values in ascending order; None without values.

    ``column`` holds whole numbers; NULLs are left out.  ``values`` is read once for
    every factor of 1024 between the smallest and the largest value, so store what is
    costly to compute.
    """
    numbers = values.select(F.col(column).cast("bigint").alias("value")).dropna()
    count, low, high = numbers.agg(F.count("value"), F.min("value"), F.max("value")).first()
    if not count:
        return dict.fromkeys(percents)
    # For each percent: bounds of the interval that holds its place, and the place within it, from 1.
    wanted = {p: (low, high, max(1, -(-p * count // 100))) for p in percents}
    while open_intervals := sorted({(lo, hi) for lo, hi, _ in wanted.values() if lo < hi}):
        part = F.lit(None)
        for lo, hi in open_intervals:
            step = -(-(hi - lo + 1) // PARTS)
            start = F.lit(lo) + F.expr(f"(value - ({lo})) div {step}") * step
            part = F.when(F.col("value").between(lo, hi), start).otherwise(part)
        rows = numbers.select(part.alias("part")).dropna().groupBy("part").count().collect()
        for percent, (lo, hi, place) in wanted.items():
            if lo == hi:
                continue
            for start, held in sorted(tuple(r) for r in rows if lo <= r["part"] <= hi):
                if place <= held:
                    wanted[percent] = (start, min(hi, start + -(-(hi - lo + 1) // PARTS) - 1), place)
                    break
                place -= held
    return {percent: lo for percent, (lo, _, _) in wanted.items()}
