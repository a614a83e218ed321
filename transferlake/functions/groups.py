"""Groups of linked items: in Spark for tables of any size, and in memory for small sets."""

from __future__ import annotations

from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlake.session import checkpoint_root


def connected_groups(links: DataFrame) -> DataFrame:
    """(id, root): the smallest id that chains of links (a, b) reach, for every id linked with another.

    In each pass every node moves onto its neighbour of lowest rank, and ranks
    are dealt anew, so the links shrink by a constant share and long chains take
    few passes. No group is ever gathered in one task.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    placed = links.select(F.col("a").alias("id")).union(links.select("b")).distinct().select("id", F.col("id").alias("node"))
    turn = 0
    while not links.isEmpty():
        rank = lambda node: F.xxhash64(F.lit(turn), node)
        lowest = (links.union(links.select("b", "a")).groupBy(F.col("a").alias("node"))
                  .agg(F.min(F.struct(rank(F.col("b")).alias("rank"), F.col("b").alias("to"))).alias("best")))
        moved = lowest.select("node", F.when(F.col("best.rank") < rank(F.col("node")), F.col("best.to"))
                              .otherwise(F.col("node")).alias("to")).checkpoint()
        placed = placed.join(moved, "node", "left").select("id", F.coalesce("to", "node").alias("node")).checkpoint()
        links = (links.join(moved.toDF("a", "to_a"), "a").join(moved.toDF("b", "to_b"), "b")
                 .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a <> b").distinct().checkpoint())
        turn += 1
    return placed.join(placed.groupBy("node").agg(F.min("id").alias("root")), "node").select("id", "root")


def linked_groups(links: Iterable[tuple[Hashable, Hashable]]) -> list[list]:
    """The items that chains of links join, each group sorted."""
    parent: dict = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in links:
        parent[root(a)] = root(b)
    groups: dict = {}
    for x in parent:
        groups.setdefault(root(x), []).append(x)
    return [sorted(g) for g in groups.values()]
