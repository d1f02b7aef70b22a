"""N-gram Jaccard join: groups of texts whose word shingles nearly coincide.

1. Texts with equal shingle sets are one set from here on.
2. Candidates: all sets are put in one order of shingles, rare ones first.
   Linked sets share several of their first shingles, and sets that do
   meet.  Pairs that differ too much by a sketch of their shingles part again;
   the others, directly or through each other, form a cluster.
3. Verification: a cluster's sets, ordered by rarity, are stored in a prefix
   tree.  Each set walks the tree once: sets with a common beginning share the
   partial overlap, and a subtree is left as soon as the lengths that remain
   cannot reach the similarity.  Large clusters are split into blocks; sets
   outside a cluster's largest group then visit the blocks they are not in.

Only links that join two groups leave a task, never all pairs of a group.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tripflow.llm.components import connected_components
from tripflow.llm.tables import Scratch, read_table, small_parts, small_side, stored, with_column

WIDTH, PERCENT = 5, 80
BLOCK_SHINGLES = 400_000
PIVOTS = 4

COMMON_SHINGLES = 1 << 20
RANKED_BUCKETS, RANKED_SLICES = 1 << 25, 64  # of hashes, which rank the frequent shingles that are not listed
HIGHEST_LEVEL = 10_000  # counts from here on are alike when the common shingles are chosen
BUFFERED_SHINGLES = 1_000_000
SHARED_KEYS = 3  # two sets that have fewer first shingles in common are no candidates
MET_IN_PAIRS = 30  # larger groups with a common key are joined as a whole

FEW_CROWDED = 0.1  # rows with crowded keys per document that need no better order of shingles

_BOTH, _ASKED, _ASKING = range(3)  # what a set does in a task
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def shared_keys(percent: int) -> int:
    """How many of their first shingles two linked sets have in common at least.

    The smallest sets that can be linked without being equal may share fewer
    than SHARED_KEYS in all.
    """
    smallest = max(1, -(-percent // max(1, 100 - percent)))
    return min(SHARED_KEYS, -(-smallest * percent // 100))


class Shingler:
    """Distinct word shingles of whole texts, as ascending 64-bit hashes."""

    def __init__(self, width: int) -> None:
        self.width = width

    def shingles(self, text: str | None) -> np.ndarray:
        """Words are lower-cased (A-Z) and parted by ASCII white space.

        A text with fewer words than a shingle has its whole sequence as one;
        a text without words has none.
        """
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.width, len(words))
        mixed = np.full(len(words) - width + 1, width, np.uint64)
        for place in range(width):
            mixed = (mixed ^ hashes[place : place + len(mixed)]) * _MIX[0]
            mixed ^= mixed >> np.uint64(32)
        return np.unique(mixed)


@dataclass(frozen=True)
class ShingleOrder:
    """One order of all shingles for all sets: common ones last, the others by their hash.

    ``common`` holds the most frequent shingles, ascending, and ``counts`` how
    often they were seen.  Any such list gives right links; a good one keeps
    sets apart that share no more than a widespread passage.  Large tables have
    more frequent shingles than a list can hold: ``others`` has their counts,
    the highest of each bucket of hashes, so its size is the same for any table.
    """

    common: np.ndarray
    counts: np.ndarray
    others: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint8))

    def seen(self, shingles: np.ndarray) -> np.ndarray:
        """How often each shingle was seen, as far as is known."""
        seen = np.zeros(len(shingles), np.int64)
        if len(self.others):
            seen += self.others[shingles & np.uint64(len(self.others) - 1)]
        if len(self.common):
            place = np.minimum(np.searchsorted(self.common, shingles), len(self.common) - 1)
            seen = np.where(self.common[place] == shingles, self.counts[place], seen)
        return seen

    def prefix(self, shingles: np.ndarray, percent: int) -> np.ndarray:
        """The first shingles of a set; two linked sets have at least ``shared_keys`` of theirs in common.

        A linked set shares at least ``percent`` of every set it is linked with, so
        few of the first can be among those it lacks.  Sets too small to differ have none.
        """
        size = len(shingles)
        if 100 * size < percent * (size + 1):
            return shingles[:0]
        length = size + (-size * percent // 100) + shared_keys(percent)
        return shingles[np.argsort(self.seen(shingles), kind="stable")][:length]


def frequent_shingles(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several different ``sets`` hold, and how many do.

    A passage that only a few dozen texts of a large table share still meets
    itself in one of the many groups of texts that are looked at.
    """
    different = {s.tobytes(): s for s in sets}.values()
    found, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *different]), return_counts=True)
    return found[counts > 1], counts[counts > 1]


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit per range of hashes: whether an odd number of shingles falls into it."""
    bits = 1 << max(6, min(13, (2 * len(shingles)).bit_length()))
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1).tobytes()


def can_link(left: bytes, left_size: int, right: bytes, right_size: int, percent: int) -> bool:
    """False only if two sets surely differ in more shingles than linked ones may.

    Every bit in which the sketches differ stands for a shingle of one set alone.
    """
    while len(left) != len(right):
        left, right = sorted((left, right), key=len)
        half = len(right) // 2
        right = (int.from_bytes(right[:half]) ^ int.from_bytes(right[half:])).to_bytes(half)
    differing = max((int.from_bytes(left) ^ int.from_bytes(right)).bit_count(), abs(left_size - right_size))
    return (100 + percent) * differing <= (100 - percent) * (left_size + right_size)


def key_rows(sets: list[np.ndarray], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, doc, many) rows by which sets with a common key meet.

    Where more than MET_IN_PAIRS of ``sets`` share a key, one document speaks
    for all, and the others are tied to it once by a key of their own.
    """
    keys, owners = np.concatenate([np.zeros(0, np.uint64), *sets]), np.repeat(docs, [len(s) for s in sets])
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    group = np.cumsum(first) - 1
    many = (np.bincount(group) > MET_IN_PAIRS)[group]
    speaker = owners[first][group]
    ties = np.unique(np.stack([speaker, owners], axis=1)[many & (speaker != owners)], axis=0)
    tie_keys = (ties[:, 0].astype(np.uint64) * _MIX[1] ^ ties[:, 1].astype(np.uint64)) * _MIX[2]
    kept = first | ~many
    return (
        np.concatenate([keys[kept], tie_keys, tie_keys]),
        np.concatenate([owners[kept], ties[:, 0], ties[:, 1]]),
        np.concatenate([many[kept], np.ones(2 * len(ties), bool)]),
    )


def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, many, keys) for rows (key, doc, many) that arrive in order of their keys.

    All documents of a small group meet each other; in others each meets the first.
    ``keys`` tells how often; the same two may come again with other keys.
    """

    def pairs(keys: np.ndarray, docs: np.ndarray, many: np.ndarray) -> pa.RecordBatch:
        first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        group, begins = np.cumsum(first) - 1, np.flatnonzero(first)
        sizes = np.bincount(group)
        crowded = ((sizes > MET_IN_PAIRS) | np.logical_or.reduceat(many, begins))[group]
        found = [np.stack([docs[begins][group], docs, np.ones(len(docs), np.int64)], axis=1)[crowded]]
        for step in range(1, min(MET_IN_PAIRS, sizes.max())):
            near = np.flatnonzero((group[step:] == group[:-step]) & ~crowded[step:])
            found.append(np.stack([docs[near], docs[near + step], np.zeros(len(near), np.int64)], axis=1))
        rows, times = np.unique(np.concatenate(found), axis=0, return_counts=True)
        a, b, kind = rows.T
        differ = a != b
        return pa.RecordBatch.from_pydict({"a": a[differ], "b": b[differ], "many": kind[differ] > 0, "keys": times[differ]})

    rest = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)]
    for batch in batches:
        new = [batch[c].to_numpy(zero_copy_only=False) for c in ("key", "doc", "many")]
        keys, docs, many = (np.concatenate(x) for x in zip(rest, new, strict=True))
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield pairs(keys[:last], docs[:last], many[:last])
        keys, docs, many = keys[last:], docs[last:], many[last:]
        if len(keys) > MET_IN_PAIRS:  # a long group goes on with its first document alone
            yield pairs(keys, docs, np.ones(len(keys), bool))
            keys, docs, many = keys[:1], docs[:1], np.ones(1, bool)
        rest = [keys, docs, many]
    if len(rest[0]):
        yield pairs(*rest)


@dataclass
class Node:
    """A run of tokens in the prefix tree and what lies below it."""

    tokens: frozenset[int]
    last: int
    rest: int  # tokens of the longest set after this run
    smallest: int  # size of the smallest set here or below
    ends: list[int] = field(default_factory=list)
    children: list[Node] = field(default_factory=list)


def prefix_tree(sets: list[list[int]], sizes: list[int], members: list[int]) -> Node:
    """Tree over ``members`` of ``sets``; each set is an ascending list of tokens."""
    root = Node(frozenset(), -1, 0, 0)
    work = [(root, sorted(members, key=sets.__getitem__), 0)]
    while work:
        parent, run, depth = work.pop()
        begin = 0
        while begin < len(run):
            first = sets[run[begin]]
            if len(first) == depth:
                parent.ends.append(run[begin])
                begin += 1
                continue
            end = begin + 1
            while end < len(run) and sets[run[end]][depth] == first[depth]:
                end += 1
            final, common = sets[run[end - 1]], depth + 1
            while common < min(len(first), len(final)) and first[common] == final[common]:
                common += 1
            group = run[begin:end]
            child = Node(
                frozenset(first[depth:common]), first[common - 1], max(len(sets[i]) for i in group) - common, min(sizes[i] for i in group)
            )
            parent.children.append(child)
            work.append((child, group, common))
            begin = end
    return root


def join_sets(shingles: list[np.ndarray], left: list[int], right: list[int], percent: int) -> list[tuple[int, int]]:
    """Links between ``left`` and ``right`` sets that span all groups they form."""
    counts = Counter()
    for s in shingles:
        counts.update(s.tolist())
    rank = {t: i for i, (t, _) in enumerate(sorted((x for x in counts.items() if x[1] > 1), key=lambda x: (x[1], x[0])))}
    sizes = [len(s) for s in shingles]
    sets = [sorted(rank[t] for t in s.tolist() if t in rank) for s in shingles]  # tokens of one set alone only count as size
    able = [100 * len(s) >= percent * n for s, n in zip(sets, sizes, strict=True)]
    tree = prefix_tree(sets, sizes, [i for i in left if able[i]])
    group = list(range(len(sets)))

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    links = []
    for i in (i for i in right if able[i]):
        own, size, tokens = sets[i], sizes[i], set(sets[i])
        stack = [(tree, 0)]
        while stack:
            node, overlap = stack.pop()
            overlap += len(node.tokens & tokens)
            reachable = overlap + min(node.rest, len(own) - bisect_right(own, node.last)) if node is not tree else size
            if (100 + percent) * reachable < percent * (size + node.smallest):
                continue
            for other in node.ends:
                if (100 + percent) * overlap >= percent * (size + sizes[other]) and top(i) != top(other):
                    group[top(i)] = top(other)
                    links.append((i, other))
            stack += [(child, overlap) for child in node.children]
    return links


def _buffered(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[list[np.ndarray], pa.Array]]:
    """Shingle sets and ids of many documents at a time."""
    shingler, sets, docs, held = Shingler(width), [], [], 0
    for part in small_parts(batches):
        new = [shingler.shingles(t) for t in part["text"].to_pylist()]
        sets, docs, held = sets + new, [*docs, part["doc_id"]], held + sum(map(len, new))
        if held > BUFFERED_SHINGLES:
            yield sets, pa.concat_arrays(docs)
            sets, docs, held = [], [], 0
    if docs:
        yield sets, pa.concat_arrays(docs)


def _shingle_order(found: DataFrame, most: int = COMMON_SHINGLES) -> ShingleOrder:
    """Up to ``most`` of the shingles (common, counts) that single tasks found frequent.

    How many shingles have each count tells where to cut, so only those above
    the cut are sorted and leave the cluster.  All with equal counts stay or go;
    those that go are ranked by bucket.
    """
    pairs = found.select(F.explode(F.arrays_zip("common", "counts")).alias("p")).groupBy("p.common").agg(F.sum("p.counts").alias("counts"))
    pairs = stored(pairs, "frequent-shingles")
    level = F.least("counts", F.lit(HIGHEST_LEVEL))
    levels = pairs.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()  # at most HIGHEST_LEVEL rows
    lowest, held = HIGHEST_LEVEL + 1, 0
    for row in levels:
        held += row["count"]
        if held > most:
            break
        lowest = row.level
    rows = pairs.where(level >= lowest).toArrow()
    common, counts = rows["common"].to_numpy().view(np.uint64), rows["counts"].to_numpy()
    place = np.argsort(common)
    none = np.zeros(0, np.uint8)
    others = _bucket_counts(pairs.where(level < lowest), none) if held > most else none
    return ShingleOrder(common[place], counts[place], others)


def _bucket_counts(pairs: DataFrame, known: np.ndarray) -> np.ndarray:
    """The highest count, up to 255, in each bucket of the shingles in ``pairs`` (common, counts), or in ``known``.

    Most buckets are often empty, so their counts are compressed on the way to the driver.
    """
    width = RANKED_BUCKETS // RANKED_SLICES
    bucket = F.col("common").bitwiseAND(F.lit(RANKED_BUCKETS - 1))
    highest = pairs.groupBy(bucket.alias("bucket")).agg(F.max(F.least("counts", F.lit(255))).alias("counts"))
    sliced = highest.select(F.floor(F.col("bucket") / width).cast("int").alias("slice"), (F.col("bucket") % width).alias("place"), "counts")

    def dense(table: pa.Table) -> pa.Table:
        counts = np.zeros(width, np.uint8)
        counts[table["place"].to_numpy()] = table["counts"].to_numpy()
        return pa.table({"slice": table["slice"][:1].cast(pa.int32()), "counts": pa.array([pa.compress(counts, "zstd", asbytes=True)], pa.binary())})

    counts = known.copy() if len(known) else np.zeros(RANKED_BUCKETS, np.uint8)
    for row in sliced.groupBy("slice").applyInArrow(dense, "slice int, counts binary").collect():  # as large as ``counts`` at most
        part = counts[row["slice"] * width : (row["slice"] + 1) * width]
        np.maximum(part, np.frombuffer(pa.decompress(row["counts"], width, "zstd"), np.uint8), out=part)
    return counts


def near_duplicate_groups(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Two documents are linked if 100 * common shingles >= ``percent`` * all
    shingles of both; ``component_id`` is the smallest ``doc_id`` reachable by
    links.  Null, empty and wordless texts have no shingles and no links.
    Other columns are ignored.  Ids should be unique and not null; rows
    without an id keep a null component.
    """
    texts = documents.select("doc_id", "text")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "mark", "sketch", "common", "counts"]
        for sets, docs in _buffered(batches, width):
            marks = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            none = pa.nulls(len(sets), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([docs, pa.array(map(len, sets), pa.int64()), pa.array(marks, pa.binary()), pa.array(map(parity_sketch, sets), pa.binary()), none, none], names)
            lists = [pa.array([x.astype(np.int64)], pa.list_(pa.int64())) for x in frequent_shingles(sets)]
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, t) for t in (pa.int64(), pa.int64(), pa.binary(), pa.binary())), *lists], names)

    found = stored(texts.mapInArrow(mark, "doc_id long, n_shingles long, mark binary, sketch binary, common array<long>, counts array<long>"), "shingle-marks")
    marks = found.where("n_shingles IS NOT NULL").select("doc_id", "n_shingles", "mark")
    order = _shingle_order(found.where("common IS NOT NULL"))
    firsts = stored(marks.where("mark IS NOT NULL").groupBy("mark").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1"), "first-copies")
    copies = stored(marks.join(small_side(firsts.select("mark", "first")), "mark").where("doc_id <> first").select("doc_id", "first"), "equal-sets")
    distinct = texts.join(small_side(copies.select("doc_id")), "doc_id", "left_anti")

    keyed = _first_shingles(distinct, order, width, percent).repartition("key").sortWithinPartitions("key", "doc")
    times = keyed.mapInArrow(meetings, "a long, b long, many boolean, keys long").groupBy("a", "b", "many").agg(F.sum("keys").alias("keys"))
    met = stored(times.where(F.col("many") | (F.col("keys") >= shared_keys(percent))), "meetings")
    shared = _possible_links(met, found.where("n_shingles > 0").select("doc_id", "n_shingles", "sketch"), percent)
    clusters = stored(connected_components(shared).toDF("doc_id", "cluster"), "clusters")
    links = _verified_links(distinct, clusters, marks, width, percent)

    groups = connected_components(links).toDF("first", "component")
    whole = copies.select("doc_id", "first").union(groups.select("first", "first")).distinct()
    named = stored(whole.join(groups, "first", "left").groupBy("doc_id").agg(F.min(F.coalesce("component", "first")).alias("component")), "groups")
    return marks.join(small_side(named), "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _first_shingles(distinct: DataFrame, order: ShingleOrder, width: int, percent: int) -> DataFrame:
    """(key, doc, many) rows of all sets, in which few keys are crowded by sets that are not alike.

    In a large table even shingles that no single task found frequent can
    crowd.  Their exact counts then correct ``order``, and the first shingles
    are taken anew, for as long as that halves the crowds.  The order, tens of
    megabytes, is broadcast: as a part of the function that tasks run, every
    Python worker would hold it twice.
    """
    documents, before = distinct.count(), float("inf")
    while True:
        shared = distinct.sparkSession.sparkContext.broadcast(order)

        def cut(batches: Iterator[pa.RecordBatch], shared: Broadcast[ShingleOrder] = shared) -> Iterator[pa.RecordBatch]:
            order = shared.value
            for sets, docs in _buffered((b.filter(b["doc_id"].is_valid()) for b in batches), width):
                keys, owners, many = key_rows([order.prefix(s, percent) for s in sets], np.asarray(docs, np.int64))
                yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "doc": owners, "many": many})

        keyed = Scratch.write(distinct.mapInArrow(cut, "key long, doc long, many boolean"), "first-shingles")
        shared.destroy()
        counts = keyed.frame.where("NOT many").groupBy(F.col("key").alias("common")).agg(F.count("*").alias("counts"))
        crowded = stored(counts.where(F.col("counts") > MET_IN_PAIRS), "crowded-keys")
        rows = crowded.agg(F.sum("counts")).first()[0] or 0
        if rows <= FEW_CROWDED * documents or rows > before / 2:
            return keyed.frame
        keyed.remove()
        before, order = rows, replace(order, others=_bucket_counts(crowded, order.others))


def _possible_links(met: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """(a, b) of the meetings that sketches do not rule out, and of all in crowded groups."""
    names = ("doc_id", "n_shingles", "sketch")
    left, right = (sketches.toDF(*(f"{side}_{c}" for c in names)) for side in "ab")
    pairs = met.where("NOT many").join(left, F.col("a") == F.col("a_doc_id")).join(right, F.col("b") == F.col("b_doc_id"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[f"{side}_{c}"].to_pylist() for side in "ab" for c in ("sketch", "n_shingles"))
            possible = [can_link(*row, percent) for row in zip(*columns, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(possible, pa.bool_()))

    possible = pairs.select("a", "b", *(f"{side}_{c}" for side in "ab" for c in names[1:])).mapInArrow(check, "a long, b long")
    return possible.union(met.where("many").select("a", "b"))


def _verified_links(distinct: DataFrame, clusters: DataFrame, marks: DataFrame, width: int, percent: int) -> DataFrame:
    """(a, b) links that span the groups inside clusters, found block by block with prefix trees.

    First each block of a cluster is joined by itself, together with the
    cluster's few pivots, which tie most of a group of near copies together.
    Then only the sets outside the largest group so found visit the other
    blocks, so a huge group is not copied once per block.
    """
    blocks = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    pivots = F.array(*(F.min_by("doc_id", F.xxhash64("doc_id", F.lit(i))) for i in range(PIVOTS))).alias("pivots")
    sized = stored(marks.join(small_side(clusters), "doc_id").groupBy("doc_id", "cluster").agg(F.max("n_shingles").alias("n_shingles")), "cluster-sets")
    placed = sized.join(sized.groupBy("cluster").agg(blocks, pivots), "cluster").select(
        "doc_id",
        "cluster",
        "n_shingles",
        "blocks",
        F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int").alias("block"),
        F.array_contains("pivots", F.col("doc_id")).alias("pivot"),
    )
    placed = stored(placed, "blocks")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)

    own = F.transform(F.when(F.col("pivot"), every).otherwise(F.array("block")), lambda b: _visit(b, F.lit(0), _BOTH))
    first = stored(_links_in_tasks(distinct, placed, own, width, percent), "block-links")
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return first.select("a", "b")

    groups = connected_components(first.where("blocks > 1")).toDF("doc_id", "component")
    grouped = stored(large.join(groups, "doc_id", "left"), "block-groups")
    sizes = grouped.where("component IS NOT NULL").groupBy("cluster", "component").count()
    main = sizes.groupBy("cluster").agg(F.max_by("component", "count").alias("main"))
    parted = grouped.join(main, "cluster", "left").withColumn("apart", ~F.coalesce(F.col("component") == F.col("main"), F.lit(False)))
    apart = parted.where("apart").groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("rounds"))
    parted = stored(parted.join(apart, "cluster").select(*placed.columns, "apart", "rounds"), "sets-apart")

    asked = F.transform(F.sequence(F.lit(0), F.col("rounds") - 1), lambda r: _visit(F.col("block"), r, _ASKED))
    turn = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("rounds")).cast("int")
    asking = F.transform(F.filter(every, lambda b: F.col("apart") & (b != F.col("block"))), lambda b: _visit(b, turn, _ASKING))
    second = _links_in_tasks(distinct, parted, F.concat(asked, asking), width, percent)
    return first.select("a", "b").union(second.select("a", "b"))


def _visit(block: Column, turn: Column, role: int) -> Column:
    return F.struct(block.alias("at"), turn.alias("turn"), F.lit(role).alias("role"))


def _links_in_tasks(distinct: DataFrame, placed: DataFrame, visits: Column, width: int, percent: int) -> DataFrame:
    """(blocks, a, b) links between the sets that ``visits`` bring together at a block of their cluster."""
    names = placed.columns

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for part in small_parts(batches):
            found = [shingler.shingles(t).tobytes() for t in part["text"].to_pylist()]
            yield with_column(part.select(names), "shingles", pa.array(found, pa.binary()))

    def join(table: pa.Table) -> pa.Table:
        role, docs = table["role"].to_pylist(), table["doc_id"].to_pylist()
        shingles = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        left, right = ([i for i, r in enumerate(role) if r != other] for other in (_ASKING, _ASKED))
        links = join_sets(shingles, left, right, percent)
        ends = [pa.array([docs[link[side]] for link in links], pa.int64()) for side in (0, 1)]
        return pa.table({"blocks": pa.array([table["blocks"][0].as_py()] * len(links), pa.int32()), "a": ends[0], "b": ends[1]})

    schema = StructType([*placed.schema, StructField("shingles", BinaryType())])
    own = distinct.join(small_side(placed), "doc_id").select(*names, "text").mapInArrow(sets, schema)
    dealt = own.select("cluster", "blocks", "doc_id", "shingles", F.inline(visits))
    return dealt.groupBy("cluster", "at", "turn").applyInArrow(join, "blocks int, a long, b long")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), width=3, percent=90)
