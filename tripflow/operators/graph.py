"""The trip graph: zones as nodes, pickup-to-dropoff moves as weighted edges.

Edges are aggregated from trips first (one row per zone pair), so the
iterations below touch the edge list, never the raw trips.  Iterative plans
cut their lineage with ``checkpoint()`` into the session's shared checkpoint
folder, so a lost executor recomputes at most a few iterations.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.columns import col


def trip_edges(trips: DataFrame) -> DataFrame:
    """One row per (src, dst) zone pair with ``weight`` = trips on it (self-loops kept)."""
    return (
        trips.filter(col("PULocationID").isNotNull() & col("DOLocationID").isNotNull())
        .groupBy(col("PULocationID").cast("int").alias("src"), col("DOLocationID").cast("int").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


# Node id of the virtual sink that collects dangling rank; outside the int range of zone ids.
SINK = -(2**62)


def zone_flow_pagerank(
    trips: DataFrame,
    damping: float = 0.85,
    max_iterations: int = 400,
    tolerance: float = 1e-13,
    checkpoint_every: int = 10,
) -> DataFrame:
    """PageRank over the weighted trip graph; dangling nodes spread their rank evenly.

    rank(v) = (1 - d)/N + d * (sum_u rank(u) w(u,v)/W(u) + dangling/N), where
    ``dangling`` is the rank held by nodes without out-edges.

    The dangling mass travels through a virtual sink node: every dangling
    node has an edge to the sink, and the sink has an edge to every node
    with weight 1/N.  The sink passes on what it received one step later,
    undamped, so the fixed point is exactly the PageRank above, and each
    step is one join of the rank vector with the edge list plus one
    aggregate: no scalar is collected per step and the plan grows by one
    step at a time.  Lineage is cut with ``checkpoint()`` every
    ``checkpoint_every`` steps, where the total absolute change since the
    previous checkpoint is measured; iteration stops below ``tolerance``.
    """
    edges = trip_edges(trips).checkpoint()
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("__out"))
    real = edges.join(out_weight, "src").select(
        F.col("src").cast("bigint").alias("src"),
        F.col("dst").cast("bigint").alias("dst"),
        (F.col("weight") / F.col("__out")).alias("p"),
    )
    nodes = (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
        .select(F.col("node").cast("bigint").alias("node"))
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").cast("int").alias("location_id"), F.lit(None).cast("double").alias("rank"))
    dangling = nodes.join(out_weight, nodes["node"] == out_weight["src"], "left_anti")
    to_sink = dangling.select(F.col("node").alias("src"), F.lit(SINK).alias("dst"), F.lit(1.0).alias("p"))
    from_sink = nodes.select(F.lit(SINK).alias("src"), F.col("node").alias("dst"), F.lit(1.0 / n).alias("p"))
    transition = real.union(to_sink).union(from_sink).checkpoint()
    all_nodes = nodes.union(nodes.sparkSession.range(1).select(F.lit(SINK).alias("node"))).checkpoint()

    ranks = all_nodes.select("node", F.when(F.col("node") == SINK, 0.0).otherwise(1.0 / n).alias("rank"))
    done = 0
    while done < max_iterations:
        previous = ranks
        for _ in range(min(checkpoint_every, max_iterations - done)):
            ranks = _pagerank_step(ranks, transition, all_nodes, damping, n)
            done += 1
        ranks = ranks.checkpoint()
        change = (
            ranks.alias("a")
            .join(previous.alias("b"), "node")
            .filter(F.col("node") != SINK)
            .agg(F.sum(F.abs(F.col("a.rank") - F.col("b.rank"))))
            .first()[0]
        )
        if change is not None and change < tolerance:
            break
    else:
        raise RuntimeError(f"PageRank did not settle within {max_iterations} steps")
    return ranks.filter(F.col("node") != SINK).select(F.col("node").cast("int").alias("location_id"), "rank")


def _pagerank_step(ranks: DataFrame, transition: DataFrame, all_nodes: DataFrame, damping: float, n: int) -> DataFrame:
    inflow = (
        ranks.join(transition, ranks["node"] == transition["src"])
        .groupBy(F.col("dst").alias("node"))
        .agg(F.sum(F.col("rank") * F.col("p")).alias("__in"))
    )
    received = F.coalesce(F.col("__in"), F.lit(0.0))
    new_rank = F.when(F.col("node") == SINK, received).otherwise(
        F.lit((1.0 - damping) / n) + F.lit(damping) * received
    )
    return all_nodes.join(inflow, "node", "left").select("node", new_rank.alias("rank"))


def zone_hop_distance(trips: DataFrame, source: int = 142) -> DataFrame:
    """Fewest trip legs from ``source`` to every reachable zone (breadth-first search).

    Each round expands the newest frontier along the distinct edges and
    keeps only zones not reached before; it ends when a round adds none.
    """
    edges = trip_edges(trips).select("src", "dst").checkpoint()
    reached = edges.sparkSession.range(1).select(F.lit(source).cast("int").alias("location_id"), F.lit(0).alias("hops"))
    frontier = reached
    for hop in count(1):
        step = (
            frontier.join(edges, frontier["location_id"] == edges["src"])
            .select(F.col("dst").alias("location_id"))
            .distinct()
            .join(reached, "location_id", "left_anti")
            .select("location_id", F.lit(hop).alias("hops"))
        ).checkpoint()
        if step.isEmpty():
            break
        reached = reached.union(step).checkpoint()
        frontier = step
    return reached
