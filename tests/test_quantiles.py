"""Exact quantiles against a sort."""

from __future__ import annotations

import random

import pytest

from clickscrub.operators.quantiles import exact_quantiles

PERCENTS = [0, 1, 50, 90, 99, 100]


@pytest.mark.parametrize("spread", [0, 3, 5_000, 10**15])
def test_equals_a_sort(spark, spread):
    rng = random.Random(spread)
    values = [rng.randint(-spread, spread) for _ in range(701)] + [spread // 2] * 200
    table = spark.createDataFrame([(v,) for v in [*values, None]], "v bigint")
    ordered = sorted(values)
    expected = {p: ordered[max(1, -(-p * len(ordered) // 100)) - 1] for p in PERCENTS}
    assert exact_quantiles(table, "v", PERCENTS) == expected


def test_without_values(spark):
    assert exact_quantiles(spark.createDataFrame([(None,)], "v bigint"), "v", [50]) == {50: None}
