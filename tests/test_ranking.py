"""Range-partitioned row numbering equals a brute-force sort, also with skew and ties."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from clickscrub.operators.ranking import row_number_in_order


def test_global_numbering_matches_sort(spark):
    rnd = random.Random(7)
    keys = [f"{rnd.randrange(16**6):06x}" for _ in range(3000)]
    keys += ["Zz", "a b", "é", "a", "A", ""]  # made-up keys: upper case, space, non-ASCII, empty
    df = spark.createDataFrame([(k,) for k in sorted(set(keys))], "k string").repartition(5)
    out = row_number_in_order(df, ["k"], name="r", num_ranges=7).toPandas()
    expected = sorted(set(keys), key=lambda s: s.encode("utf-8"))
    assert out.sort_values("r")["k"].tolist() == expected
    assert sorted(out["r"]) == list(range(1, len(expected) + 1))


def test_groups_with_one_hot_group_and_ties(spark):
    rnd = random.Random(11)
    rows = [("hot", rnd.randrange(50)) for _ in range(2000)]  # a third of rows in one group
    rows += [(f"g{rnd.randrange(20)}", rnd.randrange(50)) for _ in range(4000)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(6)
    out = row_number_in_order(df, ["v"], by=["g"], name="r", num_ranges=9).toPandas()
    for g, part in out.groupby("g"):
        part = part.sort_values("r")
        assert part["r"].tolist() == list(range(1, len(part) + 1))
        assert part["v"].tolist() == sorted(part["v"].tolist())
    assert len(out) == len(rows)


def test_numbering_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 1000).cast("string").alias("k")).distinct()
    a = row_number_in_order(df.repartition(3), ["k"], name="r", num_ranges=4).toPandas()
    b = row_number_in_order(df.repartition(11), ["k"], name="r", num_ranges=13).toPandas()
    merged = pd.merge(a, b, on="k")
    assert (merged["r_x"] == merged["r_y"]).all() and len(merged) == len(a)


def test_flood_of_identical_rows_is_numbered_over_many_ranges(spark):
    df = spark.range(0, 6000).select(F.lit("same").alias("k"), (F.col("id") % 3).alias("v")).repartition(4)
    out = row_number_in_order(df, ["v", "k"], name="r", num_ranges=6, spread_ties=True).toPandas()
    assert sorted(out["r"]) == list(range(1, 6001))
    assert out.sort_values("r")["v"].tolist() == sorted(out["v"].tolist())
