"""What each channel adds to conversions, from the steps that visitors take between channels.

Journeys are seen as a Markov chain: from the start over channels to a conversion
or to nothing.  Without a channel, every journey that would enter it ends there.
The fall in the chance of a conversion is the channel's removal effect.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscrub.operators.timeline import add_running


def journey_steps(
    visits: DataFrame, by: str, order: Sequence[Column], channel: str, converted: str, *, num_ranges: int | None = None
) -> DataFrame:
    """``source, target, steps``: how often visits of ``channel`` follow each other within a journey.

    The visits of a ``by`` group, in ``order``, form one journey after another; each
    ends with a ``converted`` visit or the group's last.  A ``source`` of NULL is the
    start of a journey, a ``target`` of NULL a conversion.  Journeys that end in nothing
    have no row for it: they are the visits of a channel that no step leaves.
    """
    here = F.struct(F.col(channel).alias("channel"), F.col(converted).alias("converted"))
    seen = add_running(visits, [by], order, {"previous": ("last", here)}, before=True, num_ranges=num_ranges)
    source = F.when(~F.col("previous.converted"), F.col("previous.channel"))
    steps = F.array(
        F.struct(source.alias("source"), F.col(channel).alias("target"), F.lit(1).alias("steps")),
        F.struct(F.col(channel).alias("source"), F.lit(None).alias("target"), F.col(converted).cast("int").alias("steps")),
    )
    return seen.select(F.inline(steps)).groupBy("source", "target").agg(F.sum("steps").alias("steps"))


def removal_effects(steps: Mapping[tuple[str | None, str | None], int], channels: Sequence[str]) -> dict[str, float]:
    """The share of conversions that would be lost without each channel; 0 for all if there are none.

    ``steps`` counts the steps by (source, target) as :func:`journey_steps` names them.
    """
    place = {None: 0, **{channel: i for i, channel in enumerate(channels, 1)}}
    between, converting = np.zeros((len(place), len(place))), np.zeros(len(place))
    for (source, target), count in steps.items():
        if target is None:
            converting[place[source]] += count
        else:
            between[place[source], place[target]] += count
    # Every visit to a channel is left once, if only for nothing.
    left = between.sum(axis=0)
    left[0] = between[0].sum()
    left = np.maximum(left, 1)
    between, converting = between / left[:, None], converting / left

    def chance(removed: int | None = None) -> float:
        kept = between.copy()
        if removed is not None:
            kept[:, removed] = 0
        return np.linalg.solve(np.eye(len(place)) - kept, converting)[0]

    whole = chance()
    return {channel: float(1 - chance(place[channel]) / whole) if whole > 0 else 0.0 for channel in channels}
