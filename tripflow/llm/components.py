"""Connected components of an undirected graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), of any orderable type.

    Every node points to the neighbour (or itself) that a hash of the round
    ranks first; nodes that share a target are merged and the edges between
    merged nodes form the next, smaller graph.  A hash ranking shrinks long
    chains by a constant factor per round, whatever their ids.  The component
    is named by its smallest node.  Null ends and loops link nothing.

    Nodes with very many neighbours are safe: minima are combined before the
    shuffle, and joins on such a node are split by adaptive execution.
    """
    edges = stored(edges.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select("a", "b").distinct(), "edges")
    maps: list[DataFrame] = []
    while not edges.isEmpty():
        rank = F.xxhash64(F.lit(len(maps)), "other")
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        nearest = both.groupBy("node").agg(F.min(F.struct(rank.alias("rank"), "other")).alias("best"))
        own = F.struct(F.xxhash64(F.lit(len(maps)), "node").alias("rank"), F.col("node").alias("other"))
        target = stored(nearest.select("node", F.least("best", own)["other"].alias("target")), "targets")
        maps.append(target)
        merged = (
            edges.join(target.toDF("a", "ta"), "a")
            .join(target.toDF("b", "tb"), "b")
            .where("ta <> tb")
            .select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b"))
        )
        edges = stored(merged.distinct(), "edges")
    if not maps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))

    roots = maps[-1]
    for earlier in reversed(maps[:-1]):
        later = roots.toDF("target", "root")
        roots = earlier.join(later, "target", "left").select("node", F.coalesce("root", "target").alias("target"))
    roots = stored(roots, "roots")
    names = roots.groupBy("target").agg(F.min("node").alias("component"))
    return roots.join(names, "target").select("node", "component")
