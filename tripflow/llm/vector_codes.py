"""Product codes of embeddings: k-means per part with adaptive distance bounds.

Every vector is cut into equal parts, and each part is replaced by the number
of the nearest entry in that part's codebook.  Most parts keep their entry from
one round to the next, so each part remembers, besides an upper bound for its
own entry, its next nearest entries with ordered lower bounds and one bound for
all entries further out.  The bounds follow the entries as they move.  Only a
part whose bounds overlap is measured again, in whole numbers, and only against
the entries that its bounds leave open.  How many entries are remembered
follows from how many the last round needed.

Vectors travel in blocks together with their bounds.  Each round reads the
blocks of the last one, writes new ones, and adds up entries from sums of fixed
size per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.tables import Scratch, read_table, small_side, stored
from tripflow.llm.vectors import block_slices, scaled, usable_vectors

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6

_STATE = "vectors binary, own binary, upper binary, near binary, lower binary, outer binary"
_SUMS = "needed int, sums array<long>"


@dataclass
class Bounds:
    """Bounds of one part of every vector in a block; distances are rounded to stay on the safe side."""

    own: np.ndarray  # the entry assigned now
    upper: np.ndarray  # at least the distance to it
    near: np.ndarray  # other entries, nearest first when last measured
    lower: np.ndarray  # at most the distances to them, never falling along a row
    outer: np.ndarray  # at most the distance to any entry not in near


def _down(squares: np.ndarray) -> np.ndarray:
    return (np.sqrt(squares.astype(np.float64)) * (1 - 1e-6)).astype(np.float32)


def _up(squares: np.ndarray) -> np.ndarray:
    return (np.sqrt(squares.astype(np.float64)) * (1 + 1e-6)).astype(np.float32)


def squared_distances(part: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row of ``part`` to every entry of ``book``."""
    return np.stack([np.square(part - entry).sum(1) for entry in book], axis=1)


def measure(part: np.ndarray, book: np.ndarray, kept: int) -> Bounds:
    """Assign every row to its nearest entry (ties to the lower one) and remember the next ``kept``."""
    squares = squared_distances(part, book)
    order = np.argsort(squares, axis=1, kind="stable")
    sorted_squares = np.take_along_axis(squares, order, 1)
    beyond = sorted_squares[:, kept + 1] if kept + 1 < len(book) else None
    return Bounds(
        order[:, 0].astype(np.uint8),
        _up(sorted_squares[:, 0]),
        order[:, 1 : kept + 1].astype(np.uint8),
        _down(sorted_squares[:, 1 : kept + 1]),
        np.full(len(part), np.inf, np.float32) if beyond is None else _down(beyond),
    )


def follow(bounds: Bounds, moved: np.ndarray, kept: int) -> Bounds:
    """Widen the bounds by how far each entry moved, and remember ``kept`` entries from now on."""
    farthest = moved.max(initial=0.0)
    lower, outer = bounds.lower - moved[bounds.near], bounds.outer - farthest
    if kept < lower.shape[1]:
        outer = np.minimum(outer, lower[:, kept:].min(1))
        lower = lower[:, :kept]
    return Bounds(
        bounds.own.copy(),
        ((bounds.upper + moved[bounds.own]) * np.float32(1 + 1e-6)).astype(np.float32),
        bounds.near[:, :kept].copy(),
        _in_order(lower - np.abs(lower) * np.float32(1e-6)),
        (outer - np.abs(outer) * np.float32(1e-6)).astype(np.float32),
    )


def _in_order(lower: np.ndarray) -> np.ndarray:
    """The largest bounds below ``lower`` that never fall along a row."""
    return np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1].astype(np.float32)


def reassign(part: np.ndarray, book: np.ndarray, bounds: Bounds) -> int:
    """Assign every row anew, measuring only what ``bounds`` leaves open; returns the most entries any row needed."""
    kept = bounds.near.shape[1]
    open_entries = (bounds.lower <= bounds.upper[:, None]).sum(1)  # lower bounds never fall, so these come first
    everything = np.flatnonzero(bounds.outer <= bounds.upper)
    some = np.flatnonzero((bounds.outer > bounds.upper) & (open_entries > 0))
    if len(everything):
        fresh = measure(part[everything], book, kept)
        for name in ("own", "upper", "near", "lower", "outer"):
            getattr(bounds, name)[everything] = getattr(fresh, name)
    if not len(some):
        return 0
    needed = int(open_entries[some].max())
    rows, count = part[some], open_entries[some]
    tried = np.hstack([bounds.own[some, None], bounds.near[some, :needed]])
    squares = np.stack([np.square(rows - book[column]).sum(1) for column in tried.T], axis=1)
    closed = np.arange(needed + 1) > count[:, None]
    order = np.lexsort((tried, np.where(closed, np.iinfo(np.int64).max, squares)), axis=1)
    order = np.where(closed, np.arange(needed + 1), order)  # entries beyond a row's own count stay in place
    tried, squares, closed = (np.take_along_axis(a, order, 1) for a in (tried, squares, closed))
    bounds.own[some], bounds.upper[some] = tried[:, 0], _up(squares[:, 0])
    bounds.near[some, :needed] = tried[:, 1:]
    lower = bounds.lower[some]
    lower[:, :needed] = np.where(closed[:, 1:], lower[:, :needed], _down(squares[:, 1:]))
    bounds.lower[some] = _in_order(lower)
    return needed


def entry_sums(part: np.ndarray, own: np.ndarray, entries: int) -> np.ndarray:
    """Per entry, the componentwise sum of its rows and, last, their number."""
    sums = np.zeros((entries, part.shape[1] + 1), np.int64)
    np.add.at(sums, own, np.hstack([part, np.ones((len(part), 1), np.int64)]))
    return sums


def _packed(bounds: list[Bounds]) -> dict[str, list[bytes]]:
    return {name: [np.stack([getattr(b, name) for b in bounds]).tobytes()] for name in ("own", "upper", "near", "lower", "outer")}


def _unpacked(row: dict[str, pa.Scalar], parts: int, rows: int) -> list[Bounds]:
    shapes = {"own": np.uint8, "upper": np.float32, "near": np.uint8, "lower": np.float32, "outer": np.float32}
    found = {n: np.frombuffer(row[n].as_buffer(), t).reshape(parts, rows, *([-1] if n in ("near", "lower") else [])) for n, t in shapes.items()}
    return [Bounds(*(found[n][p] for n in shapes)) for p in range(parts)]


def _first_books(usable: DataFrame, parts: int, entries: int) -> np.ndarray:
    """Codebooks from the vectors with the smallest ids: part, entry, component."""
    rows = usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding").limit(entries).collect()
    first = np.floor(SCALE * np.array([r.embedding for r in rows], np.float64)).astype(np.int64)
    return first.reshape(len(first), parts, -1).swapaxes(0, 1).copy()


def _moved_books(books: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Every entry at the rounded-down mean of its parts; unused entries stay."""
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books)


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, entries, error) per vector, and the codebooks they refer to.

    ``vectors`` has vec_id, embedding and label; other columns are ignored, and
    rows that :func:`usable_vectors` leaves out are missing from the result.
    Repeated rows count as often as they occur.  ``entries`` lists the chosen
    entry of each part, and ``error`` is the exact squared distance to them.
    With fewer vectors than ``entries`` the codebooks are that much smaller;
    without any, the result is empty.  The length of the vectors must be a
    multiple of ``parts``.
    """
    usable, length = usable_vectors(vectors.select("vec_id", "embedding", "label"), SCALE)
    label_type = vectors.schema["label"].dataType.simpleString()
    result = f"vec_id long, label {label_type}, entries array<int>, error long"
    if not length:
        return vectors.sparkSession.createDataFrame([], result), np.zeros((parts, 0, 0), np.int64)
    if length % parts:
        raise ValueError(f"Vectors of length {length} cannot be cut into {parts} equal parts")
    books = _first_books(usable, parts, entries)
    size = books.shape[1]
    ids_type = f"ids array<long>, labels array<{label_type}>"

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in block_slices(batches, length):
            block = scaled(part["embedding"], SCALE)
            packed = block.astype(np.int32).reshape(len(block), parts, -1).swapaxes(0, 1)
            ids, labels = (pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part[c]) for c in ("vec_id", "label"))
            nothing = pa.nulls(1, pa.binary())
            yield pa.RecordBatch.from_arrays([ids, labels, pa.array([packed.tobytes()]), *[nothing] * 5], ["ids", "labels", *(c.split()[0] for c in _STATE.split(", "))])

    def advance(blocks: DataFrame, books: np.ndarray, moved: np.ndarray, kept: int) -> DataFrame:
        """Assign all parts to ``books``; besides the blocks, one row of sums leaves each task."""

        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, most = np.zeros((parts, size, length // parts + 1), np.int64), 0
            schema = None
            for batch in batches:
                schema = pa.schema([*batch.schema, pa.field("needed", pa.int32()), pa.field("sums", pa.list_(pa.int64()))])
                for i in range(len(batch)):
                    row = {c: batch[c][i] for c in batch.schema.names}
                    block = np.frombuffer(row["vectors"].as_buffer(), np.int32).astype(np.int64).reshape(parts, -1, length // parts)
                    if row["own"].is_valid:
                        bounds = [follow(b, m, kept) for b, m in zip(_unpacked(row, parts, block.shape[1]), moved, strict=True)]
                        most = max(most, *(reassign(p, c, b) for p, c, b in zip(block, books, bounds, strict=True)))
                    else:
                        bounds = [measure(p, c, kept) for p, c in zip(block, books, strict=True)]
                    total += np.stack([entry_sums(p, b.own, size) for p, b in zip(block, bounds, strict=True)])
                    same = [batch[c].slice(i, 1) for c in ("ids", "labels", "vectors")]
                    new = [pa.array(v, pa.binary()) for v in _packed(bounds).values()]
                    yield pa.RecordBatch.from_arrays([*same, *new, pa.nulls(1, pa.int32()), pa.nulls(1, pa.list_(pa.int64()))], schema=schema)
            if schema is not None:
                blank = [pa.nulls(1, f.type) for f in list(schema)[:-2]]
                sums = [pa.array([most], pa.int32()), pa.array([total.ravel()], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([*blank, *sums], schema=schema)

        return blocks.mapInArrow(step, f"{ids_type}, {_STATE}, {_SUMS}")

    blocks = usable.mapInArrow(start, f"{ids_type}, {_STATE}")
    moved, kept, written = np.zeros((parts, size), np.float32), min(max(1, entries // 4), size - 1), None
    for number in range(rounds + 1):
        previous, written = written, Scratch.write(advance(blocks, books, moved, kept), "vector-codes")
        if previous:
            previous.remove()  # the new round holds all that the old one held
        blocks = written.frame.where("vectors IS NOT NULL").drop("needed", "sums")
        if number == rounds:
            break
        rows = written.frame.where("sums IS NOT NULL")
        places = rows.select("needed", F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total"), F.max("needed").alias("needed"))
        found = places.orderBy("pos").collect()  # one number per component of the codebooks
        new = _moved_books(books, np.array([r.total for r in found], np.int64).reshape(parts, size, -1))
        moved = _up(np.square(new - books).sum(2))
        if number:
            kept = min(kept, max(entries // 8, found[0].needed))
        books = new

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = np.frombuffer(batch["vectors"][i].as_buffer(), np.int32).astype(np.int64).reshape(parts, -1, length // parts)
                own = np.frombuffer(batch["own"][i].as_buffer(), np.uint8).reshape(parts, -1)
                error = sum(np.square(p - c[o]).sum(1) for p, c, o in zip(block, books, own, strict=True))
                chosen = pa.array(own.T.astype(np.int32).tolist(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch["ids"][i].values, batch["labels"][i].values, chosen, pa.array(error)], ["vec_id", "label", "entries", "error"])

    return blocks.select("ids", "labels", "vectors", "own").mapInArrow(finish, result), books


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, its error and that of its label, and a digest of the codebooks."""
    codes, books = vector_codes(read_table(spark, data_dir, "embeddings"))
    coded = stored(codes, "coded-vectors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    errors = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    text = F.lower(F.concat_ws("", F.transform("entries", lambda e: F.lpad(F.hex(e), 2, "0"))))
    return coded.join(small_side(errors), F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", text.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
