"""Frequent paths: sequences of steps that many visits pass through, with other steps in between allowed."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Paths of any length are found; the search needs a number.
LONGEST_PATH = 2**31 - 1


def frequent_paths(visits: DataFrame, steps: str, min_percent: int) -> DataFrame:
    """``path, visits``: every path that at least ``min_percent`` % of ``visits`` contain, with their number.

    ``steps`` is an array of text: a visit's steps in order.  A visit contains a path
    if the path's steps occur in it in the same order.  ``visits`` is read several
    times, so store what is costly to compute.
    """
    total = visits.count()
    if not total:
        return visits.select(F.col(steps).alias("path"), F.lit(0).cast("bigint").alias("visits")).limit(0)
    needed = max(1, -(-min_percent * total // 100))
    # Half a visit less than needed, so that rounding cannot shift the border.
    search = PrefixSpan(minSupport=(needed - 0.5) / total, maxPatternLength=LONGEST_PATH, sequenceCol="steps")
    sets = visits.select(F.transform(steps, lambda step: F.array(step)).alias("steps"))
    return search.findFrequentSequentialPatterns(sets).select(
        F.flatten("sequence").alias("path"), F.col("freq").alias("visits")
    )


def _without(path: Column, place: Column) -> Column:
    """``path`` without its step at ``place``, from 1."""
    return F.concat(F.slice(path, 1, place - 1), F.slice(path, place + 1, F.size(path)))


def longest_only(paths: DataFrame) -> DataFrame:
    """The rows of ``paths`` whose path no longer one contains; ``paths`` must hold all frequent paths.

    Whatever a frequent path contains is frequent too.  So a path within a longer one
    is also within one that has a single step more.
    """
    places = F.sequence(F.lit(1), F.size("path"))
    shorter = paths.select(F.explode(F.transform(places, lambda place: _without(F.col("path"), place))).alias("path"))
    return paths.join(shorter.distinct(), "path", "left_anti")
