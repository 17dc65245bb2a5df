"""Identity stitching: connected components of the session / user graph.

Sessions and user ids that occur on the same event row are linked; linked
nodes form an identity group.  Components are found with the alternating
*large-star* / *small-star* rounds of Kiveris et al., "Connected Components
in MapReduce and Beyond" (SoCC 2014): every round is a few grouped
aggregates and joins, the number of rounds grows only with the logarithm of
the graph size, and no node's neighbourhood is ever collected into one
place, so a hub (one account seen on a huge number of sessions) stays
spread over many tasks.  Each round's edge list is checkpointed to cut the
lineage; the loop ends when the edges form stars around each component's
smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscrub.session import checkpoint_in_few_files, ensure_checkpoint_dir


def _normalized(edges: DataFrame) -> DataFrame:
    """Undirected edges as ``(hi, lo)`` with ``lo < hi``, no loops, no repeats."""
    return (
        edges.select(
            F.greatest("a", "b").alias("hi"),
            F.least("a", "b").alias("lo"),
        )
        .where(F.col("hi") != F.col("lo"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.select(F.col("hi").alias("src"), F.col("lo").alias("dst")).unionByName(
        edges.select(F.col("lo").alias("src"), F.col("hi").alias("dst"))
    )
    smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    out = both.join(smallest, on="src").where(F.col("dst") > F.col("src"))
    return _normalized(out.select(F.col("dst").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    leaves = edges.join(smallest, on="hi").where(F.col("lo") != F.col("m"))
    out = leaves.select(F.col("lo").alias("a"), F.col("m").alias("b")).unionByName(
        smallest.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    )
    return _normalized(out)


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every leaf has exactly one centre and no centre is itself a leaf."""
    ends = edges.select(F.col("hi").alias("node"), F.lit(1).alias("as_leaf"), F.lit(0).alias("as_centre")).unionByName(
        edges.select(F.col("lo").alias("node"), F.lit(0).alias("as_leaf"), F.lit(1).alias("as_centre"))
    )
    roles = ends.groupBy("node").agg(F.sum("as_leaf").alias("leaf"), F.max("as_centre").alias("centre"))
    return roles.where((F.col("leaf") > 1) | ((F.col("leaf") > 0) & (F.col("centre") > 0))).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on an edge; ``component`` is the
    smallest node of its component.  ``edges`` has columns ``a`` and ``b`` of one orderable type."""
    ensure_checkpoint_dir(edges.sparkSession)
    current = _normalized(edges)
    while True:
        current = checkpoint_in_few_files(_small_star(_large_star(current)))
        if _is_star_forest(current):
            break
    leaves = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    centers = current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return leaves.unionByName(centers)


def identity_groups(events: DataFrame) -> DataFrame:
    """One row per non-NULL session: its group's smallest user id, session and user counts.

    Only users who share a session can join groups, so the component search
    runs over those few; every other session belongs to its only user.  A
    session never seen with a user id forms its own group without a user.
    """
    ensure_checkpoint_dir(events.sparkSession)
    pairs = events.where(F.col("session_id").isNotNull()).select("session_id", "user_id").distinct().checkpoint(eager=True)
    sessions = pairs.groupBy("session_id").agg(F.min("user_id").alias("first_user"), F.max("user_id").alias("last_user"))
    shared = sessions.where(F.col("first_user") != F.col("last_user"))
    links = (
        pairs.join(shared, on="session_id")
        .where(F.col("user_id") != F.col("first_user"))
        .select(F.col("user_id").alias("a"), F.col("first_user").alias("b"))
    )
    merged = connected_components(links).checkpoint(eager=True)

    users = pairs.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("node")).distinct()
    group_users = (
        users.join(merged, on="node", how="left")
        .groupBy(F.coalesce("component", "node").alias("group_user"))
        .agg(F.count(F.lit(1)).alias("group_users"))
    )
    labelled = sessions.join(merged, on=F.col("first_user") == F.col("node"), how="left").select(
        "session_id", F.coalesce("component", "first_user").alias("group_user")
    )
    group_sessions = labelled.groupBy("group_user").agg(F.count(F.lit(1)).alias("group_sessions"))
    groups = group_users.join(group_sessions, on="group_user")
    return labelled.join(groups, on="group_user", how="left").select(
        "session_id",
        "group_user",
        F.coalesce("group_sessions", F.lit(1)).alias("group_sessions"),
        F.coalesce("group_users", F.lit(0)).alias("group_users"),
    )
