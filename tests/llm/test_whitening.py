"""Whitened embeddings against plain numpy, and exact eigenvalues of awkward matrices."""

from fractions import Fraction
from math import floor, isfinite

import numpy as np
import pytest

from feedstar.llm import jobs
from feedstar.llm.exact_roots import ROOT_BITS, RealRoots, characteristic_modulo, enough_primes, join_residues, null_vectors
from feedstar.llm.whitening import exact_products, whiten


def grid(vector):
    return tuple(floor(64 * c) + 1_000_000 for c in vector)


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_embeddings_become_white(spark, data_root, table):
    rows = spark.read.parquet(f"{data_root}/{table}/embeddings.parquet").collect()
    kept = [(r.vec_id, grid(r.embedding)) for r in rows if r.embedding is not None and all(c is not None and isfinite(c) for c in r.embedding)]
    fit = np.array(sorted({x for _, x in kept}))
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    found = jobs.white_embeddings(spark, f"{data_root}/{table}").toPandas()
    assert len(found) == 16 * len(kept) and set(found.n) == {n} and found.identity_error.max() < 1e-10
    # Ids may repeat, with equal or other vectors.
    white = {k: g.drop_duplicates().sort_values("component") for k, g in found.groupby(["vec_id", "deviation"])}
    signs = None
    for key, x in kept:
        g = white[key, sum((n * a - int(s)) ** 2 for a, s in zip(x, sums))]
        expected = (np.array(x) - sums / n) @ vectors[:, :16] / np.sqrt(values[:16])
        signs = np.sign(expected * g.whitened.to_numpy()) if signs is None else signs
        assert np.allclose(g.whitened * signs, expected, atol=1e-7)
        assert np.allclose(g.explained, values[:16] / values.sum(), rtol=1e-9)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    # The extra columns have names of results.
    schema = "vec_id int, embedding array<float>, n string, component string, x string"
    odd = [None, [], [1.0], [None, 1.0], [nan, 1.0], [inf, 1.0]]
    rows = [(i, v, "a", None, "b") for i, v in enumerate([*odd, [0.0, 0.0], [1.0, 0.0], [1.0, 0.0], [3e38, -3e38]])]
    table = spark.createDataFrame([*rows, (None, [0.0, 0.5], "a", None, "b")], schema)
    found = whiten(table).collect()
    assert sorted(r.vec_id or 0 for r in found) == [0, 0, 6, 6, 7, 7, 8, 8, 9, 9]
    assert {r.n for r in found} == {4} and all(isfinite(r.whitened) for r in found)
    for none in (table.limit(0), table.where("vec_id in (7, 8)"), table.where("vec_id < 2")):
        assert whiten(none).count() == 0 and whiten(none).schema == whiten(table).schema
    line = whiten(table.where("vec_id in (6, 7, 8)")).collect()
    assert [(r.component, r.explained, abs(round(r.whitened, 12))) for r in line] == [(1, 1.0, 1.0)] * 3


def test_products_of_large_numbers_are_exact():
    rng = np.random.default_rng(0)
    for scale in (10, 2**21, 2**40, 2**62):
        rows = rng.integers(-scale, scale, (50, 3))
        plain = rows.astype(object)
        assert (exact_products(rows) == plain.T @ plain).all()


def characteristic(matrix):
    primes = enough_primes(sum(matrix.diagonal()), len(matrix))
    return join_residues(primes, [characteristic_modulo(matrix, p) for p in primes])


def test_repeated_and_close_eigenvalues():
    # A reflection turns the diagonal matrix into a full one; its eigenvalues are multiplied by 25.
    wanted = [10**12 + 1, 10**12, 7, 7, 7, 0]
    mirror = 5 * np.eye(6, dtype=int).astype(object) - 2 * np.outer([1, 2, 0, 0, 0, 0], [1, 2, 0, 0, 0, 0])
    turn = np.roll(np.eye(6, dtype=int), 1, axis=0).astype(object)
    both = mirror @ turn @ mirror
    matrix = both @ np.diag(np.array(wanted, object)) @ both.T
    polynomial = characteristic(matrix)
    assert all(sum(c * (625 * v) ** k for k, c in enumerate(polynomial)) == 0 for v in wanted)
    roots = RealRoots(polynomial).greatest(6, sum(matrix.diagonal()) + 1)
    assert [(Fraction(r, 2**ROOT_BITS), times) for r, times in roots] == [(625 * wanted[0], 1), (625 * wanted[1], 1), (625 * 7, 3)]
    found = np.concatenate([null_vectors(matrix, *r) for r in roots])
    assert np.allclose(found @ found.T, np.eye(5), atol=1e-14)
    for vector, value in zip(found, wanted):
        exact = np.array([Fraction(v) for v in vector])
        assert max(abs(matrix @ exact - 625 * value * exact)) < 625e12 * 1e-14
