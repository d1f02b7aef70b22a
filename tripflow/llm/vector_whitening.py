"""Whitening of embeddings: leading principal directions by the Jacobi-Davidson method.

The covariance matrix is never formed.  A product with it is one pass over the
table: every task centres its vectors, multiplies them with a few directions
and adds up a result of fixed size.

1. Rayleigh-Ritz in a growing search space gives estimates of all wanted pairs.
2. A pair whose residual has reached double precision is locked: it gets no
   further corrections, and the corrections of the others stay orthogonal to it.
3. For the others, a few steps of MINRES solve the projected correction
   equations side by side, so one pass over the table serves all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.tables import read_table, stored
from tripflow.llm.vectors import block_slices, scaled, usable_vectors

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
INNER_STEPS = 3
RESIDUAL = 1e-14  # of the largest eigenvalue
SEARCH_BLOCKS = 12  # the search space restarts at this many times the wanted pairs
SEED = 11

Product = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Whitening:
    """Everything that turns a vector into its whitened components."""

    rows: int
    sums: np.ndarray  # exact, per dimension
    trace: float
    values: np.ndarray
    directions: np.ndarray  # one column per component

    def components(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.rows) @ self.directions / np.sqrt(self.values)


def orthonormal(columns: np.ndarray, against: np.ndarray) -> np.ndarray:
    """Orthonormal columns for what ``columns`` add to the space of ``against``."""
    kept = [*against.T]
    for column in columns.T:
        before = np.linalg.norm(column)
        for _ in range(2):
            for other in kept:
                column = column - other * (other @ column)
        after = np.linalg.norm(column)
        if after > 1e-10 * before and len(kept) < len(column):
            column = column / after
            for other in kept:  # once more, since a short remainder magnifies rounding
                column = column - other * (other @ column)
            kept.append(column / np.linalg.norm(column))
    return np.array(kept[against.shape[1] :]).reshape(-1, len(columns)).T


def corrections(product: Product, values: np.ndarray, residuals: np.ndarray, found: np.ndarray, steps: int) -> np.ndarray:
    """MINRES on (V - value) t = -residual, orthogonal to ``found``; one column per equation."""
    tiny = np.finfo(float).tiny

    def project(block: np.ndarray) -> np.ndarray:
        return block - found @ (found.T @ block)

    right = project(-residuals)
    beta = eta = np.linalg.norm(right, axis=0)
    basis, basis_before = right / np.maximum(beta, tiny), np.zeros_like(right)
    answer, step, step_before = (np.zeros_like(right) for _ in range(3))
    cos = cos_before = np.ones(len(values))
    sin = sin_before = np.zeros(len(values))
    for _ in range(steps):
        image = project(product(basis) - basis * values)
        alpha = (basis * image).sum(0)
        image = image - basis * alpha - basis_before * beta
        beta_next = np.linalg.norm(image, axis=0)
        diagonal = cos * alpha - cos_before * sin * beta
        length = np.maximum(np.hypot(diagonal, beta_next), tiny)
        step, step_before = (basis - step_before * (sin_before * beta) - step * (sin * alpha + cos_before * cos * beta)) / length, step
        cos_before, sin_before = cos, sin
        cos, sin = diagonal / length, beta_next / length
        answer = answer + step * (cos * eta)
        eta = -sin * eta
        basis, basis_before = image / np.maximum(beta_next, tiny), basis
        beta = beta_next
    return answer


def leading_pairs(product: Product, size: int, count: int, inner_steps: int = INNER_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    rng = np.random.default_rng(SEED)
    count = min(count, size)
    search = orthonormal(rng.standard_normal((size, min(size, 2 * count))), np.zeros((size, 0)))
    images = product(search)
    while True:
        small = search.T @ images
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        found, moved = search @ turns, images @ turns
        residuals = moved[:, :count] - found[:, :count] * values[:count]
        open_pairs = np.linalg.norm(residuals, axis=0) > RESIDUAL * max(values[0], 0.0)
        if not open_pairs.any() or search.shape[1] == size:
            return values[:count], found[:, :count]
        if search.shape[1] > SEARCH_BLOCKS * count:
            search, images = found[:, : 2 * count], moved[:, : 2 * count]
        wanted = corrections(product, values[:count][open_pairs], residuals[:, open_pairs], found[:, :count], inner_steps)
        fresh = orthonormal(np.hstack([wanted, residuals[:, open_pairs]]), search)
        if not fresh.size:
            fresh = orthonormal(rng.standard_normal((size, count)), search)
        search, images = np.hstack([search, fresh]), np.hstack([images, product(fresh)])


def _blocks(vectors: DataFrame, length: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in block_slices(batches, length):
            block = scaled(part["embedding"], SCALE) + OFFSET
            ids = pa.array([part["vec_id"].to_pylist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array([block.tobytes()])], ["ids", "block"])

    return stored(vectors.select("vec_id", "embedding").mapInArrow(pack, "ids array<long>, block binary"), "vector-blocks")


def _summed(blocks: DataFrame, kind: str, length: int, part_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all blocks of ``part_of(block)``, an array whose size does not depend on the rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch["block"]:
                part = part_of(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, length)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total), dtype=np.int32), "value": total})

    sums = blocks.select("block").mapInArrow(add, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in sums.orderBy("place").collect()])


def fit_whitening(blocks: DataFrame, length: int, components: int = COMPONENTS) -> Whitening | None:
    """Directions along which the vectors of ``blocks`` vary most; None without rows.

    Directions without variance cannot be scaled and are left out.
    """
    first = _summed(blocks, "long", length, lambda x: np.append(x.sum(0), len(x)))
    if not first.size:
        return None
    sums, rows = first[:-1], int(first[-1])
    mean = sums / rows

    def product(directions: np.ndarray) -> np.ndarray:
        def part(block: np.ndarray) -> np.ndarray:
            centred = block - mean
            return centred.T @ (centred @ directions)

        return _summed(blocks, "double", length, part).reshape(directions.shape) / rows

    trace = float(_summed(blocks, "double", length, lambda x: np.square(x - mean).sum(keepdims=True))[0]) / rows
    values, directions = leading_pairs(product, length, components)
    varied = values > 1e-12 * max(trace, 1e-300)
    return Whitening(rows, sums, trace, values[varied], directions[:, varied])


def identity_error(blocks: DataFrame, length: int, model: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity."""
    count = len(model.values)

    def moments(block: np.ndarray) -> np.ndarray:
        white = model.components(block)
        return np.vstack([white.T @ white, white.sum(0)])

    found = _summed(blocks, "double", length, moments).reshape(count + 1, count) / model.rows
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(count)).max())


def exact_deviations(block: np.ndarray, rows: int, sums: np.ndarray) -> list[int]:
    """Sum over the dimensions of (rows * x - sum)^2 for every vector, without rounding."""
    reach = max(abs(int(block.max())), abs(int(block.min()))) * rows + int(np.abs(sums).max())
    if reach**2 * block.shape[1] < 1 << 63:
        return np.square(block * rows - sums).sum(1).tolist()
    far = block.astype(object) * rows - sums.astype(object)
    return (far * far).sum(1).tolist()


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) per vector and component.

    ``vectors`` has vec_id and embedding; other columns are ignored, and rows
    that :func:`usable_vectors` leaves out are missing from the result.
    Repeated rows count as often as they occur.  Components are numbered from
    1 by falling variance; there are fewer than asked for if the vectors vary
    in fewer directions, and no rows at all if they are all equal or none is
    left.  ``deviation`` is a whole number of up to 38 digits, null beyond.
    """
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    usable, length = usable_vectors(vectors, SCALE)
    blocks = _blocks(usable, length)
    model = fit_whitening(blocks, length, components) if length else None
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame([], schema)
    error, count = identity_error(blocks, length, model), len(model.values)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, packed in zip(batch["ids"], batch["block"], strict=True):
                block = np.frombuffer(packed.as_buffer(), np.int64).reshape(-1, length)
                total, each = len(block) * count, np.repeat(np.arange(len(block)), count)
                far = [d if d < 10**38 else None for d in exact_deviations(block, model.rows, model.sums)]
                columns = {
                    "vec_id": ids.values.take(pa.array(each)),
                    "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(block)),
                    "n": np.full(total, model.rows),
                    "deviation": pa.array(far, pa.decimal128(38, 0)).take(pa.array(each)),
                    "whitened": model.components(block).ravel(),
                    "explained": np.tile(model.values / model.trace, len(block)),
                    "identity_error": np.full(total, error),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return blocks.mapInArrow(rows, schema)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight whitened components of every embedding."""
    found = whitened_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
