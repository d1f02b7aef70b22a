"""Near-duplicate embeddings, found by range search on a robust-pruned flat graph.

Equal vectors count as one, with the number of its copies, until the end.

1. A bounded sample gives cluster centres per label, so far apart that a group
   of near copies has one of them at most; every vector goes to the shards of
   its nearest centres, so shards overlap.  Large shards are split into blocks.
2. Each block is a flat graph: a vector keeps its closest neighbours, except
   those that a kept neighbour already leads to, plus a ring of all members
   so that no part is out of reach.
3. Every vector walks the graph of each block of its shards from the medoid
   towards itself, then widens the range until no linked vector is added.
   What it finds in overlapping shards is united, each pair counted once.
4. Every link is verified by its cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.components import connected_components
from tripflow.llm.tables import bounded_sample, read_table, small_parts, small_side, stored

MIN_COSINE = 0.98
SAMPLE_ROWS = 20_000
SHARD_ROWS, BLOCK_ROWS = 400, 1_000
SHARDS_EACH = 2
DEGREE, BEAM, SPREAD = 24, 12, 1.2


def unit_rows(vectors: list[list[float] | None]) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, and which rows have one.

    Null, empty and zero vectors, and those with null or non-finite parts,
    have none; so have vectors of another length than most.
    """
    lengths = [len(v) if v else 0 for v in vectors]
    width = max(set(lengths), key=lengths.count) if lengths else 0
    rows = np.array([v if len(v or ()) == width and width else [np.nan] * max(width, 1) for v in vectors], float)
    norms = np.sqrt((rows**2).sum(axis=1))
    usable = np.isfinite(norms) & (norms > 0)
    return np.where(usable[:, None], rows, 0) / np.where(usable, norms, 1)[:, None], usable


def nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Places of the ``SHARDS_EACH`` most similar centres of each vector, ascending."""
    each = min(SHARDS_EACH, len(centres))
    return np.sort(np.argpartition(-(vectors @ centres.T), each - 1, axis=1)[:, :each], axis=1)


def pruned_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Adjacency lists of one block: close neighbours, without those a kept one leads to."""
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -2)
    near = np.argsort(-cosines, axis=1, kind="stable")[:, : 3 * DEGREE]
    lists = []
    for i, candidates in enumerate(near):
        kept: list[int] = []
        open_ = candidates[candidates != i]
        while len(open_) and len(kept) < DEGREE:
            best, open_ = int(open_[0]), open_[1:]
            kept.append(best)
            open_ = open_[(1 - cosines[best, open_]) * SPREAD > 1 - cosines[i, open_]]
        lists.append(np.array([*kept, (i + 1) % len(vectors)]))
    both = [set(own.tolist()) for own in lists]
    for i, own in enumerate(lists):  # arcs lead both ways, so a group is left by none of its members
        for j in own.tolist():
            both[j].add(i)
    return [np.array(sorted(own - {i}), int) for i, own in enumerate(both)]


def range_search(graph: list[np.ndarray], vectors: np.ndarray, medoid: int, query: np.ndarray, min_cosine: float) -> np.ndarray:
    """Members of a block within ``min_cosine`` of ``query``, by greedy search and range expansion."""
    seen = np.zeros(len(vectors), bool)
    seen[medoid] = True
    beam, scores = np.array([medoid]), vectors[[medoid]] @ query
    fresh = beam
    while len(fresh):
        reached = np.unique(np.concatenate([graph[i] for i in fresh.tolist()])) if len(graph) > 1 else np.zeros(0, int)
        reached = reached[~seen[reached]]
        seen[reached] = True
        found = vectors[reached] @ query
        beam, scores = np.concatenate([beam, reached]), np.concatenate([scores, found])
        # The range widens to every linked vector; otherwise only the best few are kept.
        order = np.argsort(-scores, kind="stable")[: max(BEAM, int((scores >= min_cosine).sum()))]
        fresh = np.intersect1d(beam[order], reached)
        beam, scores = beam[order], scores[order]
    return beam[scores >= min_cosine]


def spread_out(vectors: np.ndarray, n: int, min_cosine: float) -> np.ndarray:
    """Up to ``n`` of the unit vectors, each two more than twice the angle of ``min_cosine`` apart.

    A vector linked to one of them is then nearer to it than to any other.
    """
    apart = np.cos(min(np.pi, 2 * np.arccos(np.clip(min_cosine, -1, 1))))
    left = vectors[np.random.default_rng(len(vectors)).permutation(len(vectors))]
    chosen = []
    while len(left) and len(chosen) < n:
        chosen.append(left[0])
        left = left[1:][left[1:] @ left[0] < apart]
    return np.array(chosen).reshape(-1, vectors.shape[1])


def _centres(usable: DataFrame, min_cosine: float) -> dict[int, np.ndarray]:
    """Cluster centres per label: spread-out members of a bounded sample."""
    counts = {r.label: r.n for r in usable.groupBy("label").agg(F.count("*").alias("n")).collect()}  # one row per label
    sample = bounded_sample(usable, "vec_id", SAMPLE_ROWS).toPandas()  # bounded by SAMPLE_ROWS
    found = {}
    for label, rows in sample.groupby("label"):
        vectors, good = unit_rows(rows.sort_values("vec_id")["embedding"].map(list).tolist())
        found[label] = spread_out(vectors[good], max(1, counts[label] // SHARD_ROWS), min_cosine)
    return found


def link_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label).

    Vectors are linked if their labels are equal and not null and their cosine
    is at least ``min_cosine``.  Null, zero and non-finite vectors have no
    links.  A vector is kept if it has the smallest id of its component.  A
    row that occurs twice counts as one vector and is returned twice.
    """
    usable = embeddings.select("vec_id", "embedding", "label").where("label IS NOT NULL AND embedding IS NOT NULL")
    centres = _centres(usable, min_cosine)
    width = next((c.shape[1] for c in centres.values() if len(c)), 1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(batches, 2_000):
            vectors, good = unit_rows(part["embedding"].to_pylist())
            rows = []
            for i, (vec, label) in enumerate(zip(part["vec_id"].to_pylist(), part["label"].to_pylist(), strict=True)):
                if good[i] and vectors.shape[1] == width:
                    own = centres.get(label, np.zeros((0, width)))
                    shards = nearest_centres(vectors[i : i + 1], own)[0].tolist() if len(own) else [0]
                    rows.append({"vec_id": vec, "label": label, "shards": shards, "unit": vectors[i].tobytes(), "mark": xxhash.xxh3_128_digest(vectors[i].tobytes())})
            yield pa.RecordBatch.from_pylist(rows, schema=_PLACED)

    placed = stored(usable.mapInArrow(assign, "vec_id long, label long, shards array<int>, unit binary, mark binary"), "placed-vectors")
    equal = _equal_vectors(placed)
    copies = stored(equal.groupBy("first").agg(F.count("*").alias("copies")), "numbers-of-copies")
    different = placed.join(small_side(equal.where("vec_id <> first").select("vec_id")), "vec_id", "left_anti")
    counted = different.join(small_side(copies), F.col("vec_id") == F.col("first"), "left").fillna({"copies": 1}).drop("first")
    members = counted.withColumn("shard", F.explode("shards"))
    blocks = members.groupBy("label", "shard").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    spread = members.join(F.broadcast(blocks), ["label", "shard"])  # one row per 400 vectors of a sample
    own_block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    asked = spread.withColumn("own", own_block).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def search(table: pa.Table) -> pa.Table:
        rows = zip(table["vec_id"].to_pylist(), table["mark"].to_pylist(), strict=True)
        table = table.take(list({row: i for i, row in enumerate(rows)}.values()))  # repeated rows
        copies = np.array(table["copies"])
        ids, block = np.array(table["vec_id"]), table["block"][0].as_py()
        shards = np.array(table["shards"].to_pylist())  # as many for each vector of a label
        vectors = np.frombuffer(b"".join(table["unit"].to_pylist())).reshape(len(ids), -1)
        index = np.flatnonzero(np.array(table["own"]) == block)
        rows = []
        if len(index):
            graph, inside = pruned_graph(vectors[index]), vectors[index]
            medoid = int((inside @ inside.mean(axis=0)).argmax())
            group = {}

            def top(i: int) -> int:
                while group.setdefault(i, i) != i:
                    i = group[i]
                return i

            for q in range(len(ids)):
                found = index[range_search(graph, inside, medoid, vectors[q], min_cosine)]
                found = found[found != q]
                # A pair that shares several shards may be found in each of them, so it is named and not just counted.
                again = (shards[found][:, :, None] == shards[q]).any(axis=2).sum(axis=1) > 1
                links = []
                for j in found.tolist():
                    a, b = top(q), top(j)
                    if a != b:
                        group[max(a, b)] = min(a, b)
                        links.append(int(ids[j]))
                if len(found):
                    named = [{"vec_id": int(ids[j]), "copies": int(copies[j])} for j in found[again]]
                    rows.append({"vec_id": int(ids[q]), "n": int(copies[found[~again]].sum()), "again": named, "links": links})
        return pa.Table.from_pylist(rows, schema=_FOUND)

    found = stored(asked.groupBy("label", "shard", "block").applyInArrow(search, "vec_id long, n long, again array<struct<vec_id:long,copies:long>>, links array<long>"), "vector-links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.explode("links").alias("b"))).toDF("vec_id", "component")
    named = F.aggregate(F.array_distinct(F.flatten(F.collect_list("again"))), F.lit(0).cast("long"), lambda n, v: n + v.copies)
    counts = found.groupBy("vec_id").agg((F.sum("n") + named).alias("n"))
    linked = counts.join(groups, "vec_id", "full").join(copies.toDF("vec_id", "copies"), "vec_id", "full")
    total = F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    linked = stored(linked.select(F.col("vec_id").alias("first"), total.alias("n_links"), "component"), "linked-vectors")
    component = F.coalesce("component", "first")
    return (
        embeddings.select("vec_id")
        .join(small_side(equal), "vec_id", "left")
        .withColumn("first", F.coalesce("first", "vec_id"))
        .join(small_side(linked), "first", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
    )


def _equal_vectors(placed: DataFrame) -> DataFrame:
    """(vec_id, first) for vectors that others of their label equal: the smallest id stands for all."""
    ids = placed.select("vec_id", "label", "mark").distinct()
    groups = stored(ids.groupBy("label", "mark").agg(F.min("vec_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "equal-groups")
    return stored(ids.join(small_side(groups), ["label", "mark"]).groupBy("vec_id").agg(F.min("first").alias("first")), "equal-vectors")


_PLACED = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("shards", pa.list_(pa.int32())), ("unit", pa.binary()), ("mark", pa.binary())])
_FOUND = pa.schema([("vec_id", pa.int64()), ("n", pa.int64()), ("again", pa.list_(pa.struct([("vec_id", pa.int64()), ("copies", pa.int64())]))), ("links", pa.list_(pa.int64()))])


def deduplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link counts and components of all embeddings."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
