"""Whitening and product codes of embeddings against plain numpy, on rows made up for the test."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tripflow.llm.vector_codes import vector_codes
from tripflow.llm.vector_whitening import fit_whitening, leading_pairs, whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n long, ids string"


def _table(spark, vectors, odd=True):
    """Vectors with ids from 0, one in three labelled null, and rows that must be left out."""
    rows = [(i, [float(x) for x in v], None if i % 3 == 0 else i % 3, 7, "x") for i, v in enumerate(vectors)]
    if odd:
        length = len(vectors[0])
        bad = (None, [], [0.5] * (length - 1) + [None], [float("nan")] * length, [float("inf")] * length, [0.5] * (length + 1))
        rows += [(1000 + i, v, 1, 7, "x") for i, v in enumerate(bad)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    found = rng.standard_normal((300, 24)) * np.linspace(0.05, 0.4, 24)
    found[100:200] = found[100]  # a third of all rows are copies
    return found.astype(np.float32)


def test_eigenpairs_equal_a_dense_solver():
    rng = np.random.default_rng(5)
    turn, _ = np.linalg.qr(rng.standard_normal((150, 150)))
    values = np.concatenate([[9, 9, 8.99], np.linspace(5, 0, 147)])  # a repeated and a close one
    matrix = turn * values @ turn.T
    found, directions = leading_pairs(lambda block: matrix @ block, 150, 8)
    assert np.allclose(found, values[:8], rtol=1e-12)
    assert np.abs(matrix @ directions - directions * found).max() < 1e-12
    assert np.abs(directions.T @ directions - np.eye(8)).max() < 1e-13


def test_whitened_components_equal_numpy(spark, vectors):
    got = whitened_vectors(_table(spark, vectors)).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(1024 * vectors.astype(float)) + 100_000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1][:8], directions[:, ::-1][:, :8]
    want = (x - x.mean(0)) @ directions / np.sqrt(values)
    white = got["whitened"].to_numpy().reshape(300, 8)
    assert np.abs(white * np.sign((white * want).sum(0)) - want).max() < 1e-10
    whole = [[int(e) for e in row] for row in x]
    sums = [sum(column) for column in zip(*whole, strict=True)]
    exact = [sum((300 * e - s) ** 2 for e, s in zip(row, sums, strict=True)) for row in whole]
    assert [int(d) for d in got["deviation"][::8]] == exact
    assert set(got["n"]) == {300} and got["identity_error"].max() < 1e-12


def test_whitening_without_variance_gives_no_rows(spark):
    assert whitened_vectors(_table(spark, [[0.5, 0.25]] * 4)).count() == 0
    assert whitened_vectors(_table(spark, [[0.5, 0.25]]).where("vec_id > 1003")).count() == 0
    assert whitened_vectors(_table(spark, [[0.5]]).limit(0)).count() == 0
    flat = whitened_vectors(_table(spark, [[0.5, 0.25], [0.25, 0.25], [0.75, 0.25]]))
    assert {r.component for r in flat.collect()} == {1}
    assert fit_whitening(spark.createDataFrame([], "ids array<long>, block binary"), 2) is None


def _plain_codes(vectors, parts, entries, rounds):
    """Every distance in every round, in whole numbers."""
    x = np.floor(4096 * vectors.astype(float)).astype(np.int64).reshape(len(vectors), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()
    for number in range(rounds + 1):
        squares = np.square(x[:, :, None] - books).sum(3)
        own = squares.argmin(2)
        if number == rounds:
            return own, squares.min(2).sum(1), books
        for p in range(parts):
            for e in set(own[:, p]):
                books[p, e] = x[own[:, p] == e, p].sum(0) // (own[:, p] == e).sum()


@pytest.mark.parametrize(("rows", "entries"), [(300, 16), (300, 40), (5, 16), (1, 16)])
def test_codes_equal_a_plain_version(spark, vectors, rows, entries):
    codes, books = vector_codes(_table(spark, vectors[:rows], odd=rows > 1), entries=entries)
    own, errors, want = _plain_codes(vectors[:rows], 8, entries, 6)
    got = {r.vec_id: (r.entries, r.error) for r in codes.collect()}
    assert got == {i: (o.tolist(), e) for i, (o, e) in enumerate(zip(own, errors.tolist(), strict=True))}
    assert hashlib.sha256(books.tobytes()).digest() == hashlib.sha256(want.tobytes()).digest()


def test_codes_of_repeated_rows_and_none(spark, vectors):
    table = _table(spark, vectors[:20], odd=False)
    codes, _ = vector_codes(table.union(table))
    assert codes.count() == 40 and codes.distinct().count() == 20
    assert vector_codes(table.limit(0))[0].count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes(table, parts=7)
