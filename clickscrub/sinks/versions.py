"""Stored versions of a table that can be compared without reading what they have in common.

A version is stored in leaves: within each value of a column such as the batch
date, rows are dealt by a hash of their key.  Beside them lies a tree of digests.
A leaf's digest sums up hashes of its rows, so it depends on neither their order
nor their files, and a node's digest is the sum of its children's.  Two versions
are compared from the roots down: only below digests that differ are further
digests looked at, and only leaves that differ are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscrub.session import broadcast_if_small

# Children of each node.
FANOUT = 8
# Differing leaves that are read as a list of folders; beyond that, they are picked out by a join.
LISTED_LEAVES = 10_000

# Hashes of differing rows that every task gets a copy of; more are joined with a shuffle.
BROADCAST_HASHES = 100_000

_LEAF, _NODE, _LEVEL = "leaf", "node", "level"
_HASHES = ["__hash", "__other_hash"]
_DIGEST = ["rows", "low", "high", "other_low", "other_high"]


def _hashes(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes of a row."""
    content = [c for name in columns for c in (F.col(name), F.col(name).isNull())]  # hashes skip NULL, so mark it
    return [F.xxhash64(*content), F.xxhash64(F.lit("other"), *content)]


def _row_hashes(columns: list[str]) -> list[Column]:
    """The hashes of a row in halves, whose sums cannot overflow."""
    halves = [half for h in _hashes(columns) for half in (h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftright(h, 32))]
    return [F.lit(1).cast("bigint"), *halves]


def _stored_schema(spark: SparkSession, path: str) -> T.StructType:
    return T.StructType([*spark.read.parquet(f"{path}/columns").schema.fields, T.StructField(_LEAF, T.IntegerType())])


def _digest_schema(by: T.StructField) -> T.StructType:
    numbers = [T.StructField(name, T.LongType()) for name in _DIGEST]
    return T.StructType([by, T.StructField(_NODE, T.IntegerType()), *numbers, T.StructField(_LEVEL, T.IntegerType())])


def store_version(rows: DataFrame, path: str, by: str, key: str, levels: int = 1) -> None:
    """Store ``rows`` as a new version under ``path``, which must not exist yet, dealt by ``key`` within each ``by`` value.

    Each value of ``by`` has 8 leaves, 64 with two ``levels``, and so on: choose so
    many that a leaf is a file of good size.  Versions to compare need the same.
    """
    leaf = F.pmod(F.xxhash64(key), F.lit(FANOUT**levels)).cast("int")
    rows.withColumn(_LEAF, leaf).repartition(by, _LEAF).write.partitionBy(by, _LEAF).parquet(f"{path}/rows")
    rows.limit(0).coalesce(1).write.parquet(f"{path}/columns")  # tells names and types even of an empty version
    spark = rows.sparkSession
    stored = spark.read.schema(_stored_schema(spark, path)).parquet(f"{path}/rows")
    hashed = stored.select(by, _LEAF, *[h.alias(name) for h, name in zip(_row_hashes(rows.columns), _DIGEST)])
    leaves = hashed.groupBy(by, _LEAF).agg(*[F.sum(name).alias(name) for name in _DIGEST])
    level = F.explode(F.sequence(F.lit(0), F.lit(levels))).alias(_LEVEL)
    node = F.col(_LEAF).cast("bigint") / F.pow(F.lit(FANOUT), F.lit(levels) - F.col(_LEVEL))
    nodes = leaves.select("*", level).withColumn(_NODE, F.floor(node).cast("int"))
    digests = nodes.groupBy(_LEVEL, by, _NODE).agg(*[F.sum(name).alias(name) for name in _DIGEST])
    digests.repartition(_LEVEL).write.partitionBy(_LEVEL).parquet(f"{path}/digests")


def differing_leaves(spark: SparkSession, old_path: str, new_path: str, by: str) -> DataFrame:
    """Leaves whose rows differ between two versions: ``by``, ``leaf``, and whether each version has such a leaf."""

    schema = _digest_schema(_stored_schema(spark, new_path)[by])
    tables = [spark.read.schema(schema).parquet(f"{path}/digests") for path in (old_path, new_path)]
    depths = {depth for table in tables for (depth,) in table.agg(F.max(_LEVEL)).collect() if depth is not None}
    if len(depths) > 1:
        raise ValueError(f"versions of different depths cannot be compared: {sorted(depths)}")

    suspects = None
    for level in range(max(depths, default=0) + 1):
        old, new = (t.where(F.col(_LEVEL) == level).select(by, _NODE, F.struct(*_DIGEST).alias("digest")) for t in tables)
        if suspects is not None:
            parents = suspects.select(by, F.col(_NODE).alias("parent"))
            below = F.floor(F.col(_NODE) / FANOUT).cast("int")
            old, new = (side.withColumn("parent", below).join(parents, [by, "parent"], "left_semi") for side in (old, new))
        both = old.alias("o").join(new.alias("n"), [by, _NODE], "full")
        suspects = both.where(~F.col("o.digest").eqNullSafe(F.col("n.digest"))).select(
            by, _NODE, F.col("o.digest").isNotNull().alias("in_old"), F.col("n.digest").isNotNull().alias("in_new")
        )
    return suspects.withColumnRenamed(_NODE, _LEAF)


def _read_leaves(spark: SparkSession, path: str, schema, by: str, leaves: DataFrame, side: str) -> DataFrame:
    reader = spark.read.schema(schema).option("basePath", f"{path}/rows")
    wanted = leaves.where(F.col(side)).select(by, _LEAF)
    listed = wanted.limit(LISTED_LEAVES + 1).collect()
    if not listed:
        return spark.createDataFrame([], schema)
    if len(listed) > LISTED_LEAVES:
        return reader.parquet(f"{path}/rows").join(wanted, [by, _LEAF], "left_semi").select(*schema.names)
    return reader.parquet(*[f"{path}/rows/{by}={value}/{_LEAF}={leaf}" for value, leaf in listed])


def compare_versions(spark: SparkSession, old_path: str, new_path: str, by: str) -> DataFrame:
    """Rows that only one of two stored versions holds, with ``change``: ``added`` or ``removed``.

    Rows are equal when all their columns are, NULL equal to NULL; of repeated rows,
    the surplus copies come back.  ``by`` must be a column of dates or numbers
    without NULL, the same for both versions.
    """
    leaves = differing_leaves(spark, old_path, new_path, by).persist()
    schema = _stored_schema(spark, new_path)
    columns = [name for name in schema.names if name != _LEAF]
    sides = [
        _read_leaves(spark, path, schema, by, leaves, side).select(*columns, F.lit(sign).alias("surplus"))
        for path, side, sign in ((old_path, "in_old", -1), (new_path, "in_new", 1))
    ]
    rows = reduce(DataFrame.unionByName, sides)
    hashes = [h.alias(name) for h, name in zip(_hashes(columns), _HASHES)]
    # Most rows of a leaf are in both versions: find the others by their hashes, and compare only those whole.
    hashed = rows.select(*hashes, "surplus").groupBy(*_HASHES).agg(F.sum("surplus").alias("surplus"))
    unequal = broadcast_if_small(hashed.where(F.col("surplus") != 0).select(*_HASHES), BROADCAST_HASHES)
    differing = rows.select("*", *hashes).join(unequal, _HASHES, "left_semi")
    counted = differing.groupBy(*columns).agg(F.sum("surplus").cast("int").alias("surplus"))
    return counted.where(F.col("surplus") != 0).select(
        F.when(F.col("surplus") > 0, "added").otherwise("removed").alias("change"),
        *columns,
        F.explode(F.array_repeat(F.lit(0), F.abs("surplus"))).alias("copy"),
    ).drop("copy")
