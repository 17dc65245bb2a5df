"""Samples keep their size however large the table is."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickscrub.llm.samples import highest_hash, sampled


@pytest.mark.parametrize("rows", [4_001, 10**6, 50 * 10**9, 10**13])
def test_share_of_hashes_gives_the_wanted_rows(rows):
    share = (highest_hash(4_000, rows) + 2**63 + 1) / 2**64
    assert share * rows == pytest.approx(4_000, rel=1e-3)


def test_small_tables_are_taken_whole(spark):
    assert highest_hash(10, 10) == highest_hash(10, 0) == 2**63 - 1
    assert spark.range(100).where(sampled(F.col("id"), 100, 100)).count() == 100


def test_sample_of_a_table(spark):
    assert spark.range(20_000).where(sampled(F.col("id"), 1_000, 20_000)).count() == pytest.approx(1_000, rel=0.15)
