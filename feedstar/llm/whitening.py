"""Whitening embeddings along their principal components, without rounding in the statistics.

Vectors are taken on a grid of whole numbers.  Spark adds up the products of
all pairs of dimensions over the distinct vectors as exact integers; what is
left is one matrix with a row for each dimension, whatever the number of
vectors.  Its eigenvalues and components come from ``exact_roots``; the work
for each prime and each component is a row of its own that Spark deals out.

Defined results: vectors that are null, hold null or non-finite entries or have
fewer entries than the longest vector are left out; repeated rows are each
returned but fitted once; entries beyond the range of the grid count as its
ends; a direction in which the vectors do not vary has no component, so vectors
that are all equal give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType, StructField, StructType

from feedstar.llm.exact_roots import MOST_DIMENSIONS, ROOT_BITS, RealRoots, characteristic_modulo, enough_primes, join_residues, null_vectors
from feedstar.llm.tables import stored

STEPS_PER_UNIT, OFFSET = 64, 1_000_000
_GRID_END = float(1 << 62)
# Products of two limbs, summed over a block of rows, are exact in double precision.
_LIMB_BITS, _BLOCK_ROWS = 21, 1024
# An exact sum travels as two decimals: whole multiples of this number, and the rest.
_SPLIT = 10**18


def grid_vector(embedding: Column) -> Column:
    """The embedding's entries as whole numbers; null if an entry is null or not finite."""
    on_grid = lambda c: F.least(F.greatest(F.floor(c * STEPS_PER_UNIT), F.lit(-_GRID_END)), F.lit(_GRID_END)).cast("long") + OFFSET
    finite = F.forall(embedding, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(embedding.cast("array<double>"), on_grid))


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in Python integers, for whole numbers of any size."""
    limbs, rest = [], rows
    while (np.abs(rest) >> _LIMB_BITS).any():
        limbs.append((rest & ((1 << _LIMB_BITS) - 1)).astype(float))
        rest = rest >> _LIMB_BITS
    limbs.append(rest.astype(float))
    total = np.zeros((rows.shape[1],) * 2, object)
    for i, a in enumerate(limbs):
        for j, b in enumerate(limbs):
            total += (a.T @ b).astype(np.int64).astype(object) << _LIMB_BITS * (i + j)
    return total


def sum_products(vectors: DataFrame, size: int) -> np.ndarray:
    """Exact sums over all rows of the products of each two dimensions.

    ``vectors`` has one column of ``size`` whole numbers.  Dimension 0 of the
    result stands for the constant 1, so its products are the count and the sums.
    """
    pairs = np.triu_indices(size + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            rows = np.pad(_matrix(batch[0], size), ((0, 0), (1, 0)), constant_values=1)
            for start in range(0, len(rows), _BLOCK_ROWS):
                total += exact_products(rows[start : start + _BLOCK_ROWS])
        parts = zip(*(divmod(v, _SPLIT) for v in total[pairs]))
        sums = [pa.array(map(Decimal, part), pa.decimal128(38, 0)) for part in parts]
        yield pa.RecordBatch.from_arrays([*(pa.array(axis, pa.int32()) for axis in pairs), *sums], names=["i", "j", "high", "low"])

    partial = vectors.mapInArrow(run, "i int, j int, high decimal(38,0), low decimal(38,0)")
    found = np.zeros((size + 1, size + 1), object)
    for r in partial.groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect():
        found[r.i, r.j] = found[r.j, r.i] = int(r.high) * _SPLIT + int(r.low)
    return found


def _characteristic(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Coefficients of the scatter's characteristic polynomial; every prime is a row of Spark's."""
    primes = enough_primes(sum(scatter.diagonal()), len(scatter))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [characteristic_modulo(scatter, p).tolist() for p in batch["prime"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["prime"], pa.array(found, pa.list_(pa.int64()))], names=["prime", "residues"])

    rows = spark.createDataFrame([(p,) for p in primes], "prime long").mapInArrow(run, "prime long, residues array<long>").collect()
    return join_residues([r.prime for r in rows], [r.residues for r in rows])


def _components(spark: SparkSession, scatter: np.ndarray, roots: list[tuple[int, int]]) -> np.ndarray:
    """Unit vectors at the roots, one per row in the roots' order; every root is a row of Spark's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in batch["at"].to_pylist():
                found = null_vectors(scatter, *roots[at]).tolist()
                yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([found])], names=["at", "vectors"])

    rows = spark.createDataFrame([(i,) for i in range(len(roots))], "at int").repartition(len(roots), "at")
    found = {r.at: r.vectors for r in rows.mapInArrow(run, "at int, vectors array<array<double>>").collect()}
    return np.array([vector for at in range(len(roots)) for vector in found[at]])


@dataclass(frozen=True)
class Whitening:
    """What whitens the vectors of one table."""

    count: int  # distinct vectors
    sums: np.ndarray  # per dimension, as Python integers
    weights: np.ndarray  # dimension by component; a centred vector times these is white
    explained: np.ndarray  # each component's share of the variance
    identity_error: float  # greatest entry by which the white covariance misses the identity


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """The whitening of a table of distinct grid vectors; None if they do not vary."""
    spark, name = distinct.sparkSession, distinct.columns[0]
    size = distinct.agg(F.max(F.size(name))).first()[0] or 0
    if not size:
        return None
    if size > MOST_DIMENSIONS:
        raise ValueError(f"vectors may have {MOST_DIMENSIONS} dimensions at most, not {size}")
    products = sum_products(distinct.where(F.size(name) == size), size)
    count, sums = products[0, 0], products[0, 1:]
    scatter = count * products[1:, 1:] - np.outer(sums, sums)
    trace = sum(scatter.diagonal())
    if not trace:
        return None
    roots = RealRoots(_characteristic(spark, scatter)).greatest(components, trace + 1)
    vectors = _components(spark, scatter, roots)[:components]
    values = [root for root, repeats in roots for _ in range(repeats)][:components]
    weights = vectors.T / [sqrt(v / (count**2 << ROOT_BITS)) for v in values]
    covariance = (scatter / count**2).astype(float)
    error = np.abs(weights.T @ covariance @ weights - np.eye(len(values))).max()
    return Whitening(count, sums, weights, np.array([v / (trace << ROOT_BITS) for v in values]), float(error))


def _deviations(centred: np.ndarray) -> list[Decimal | None]:
    """Exact sums of squares of each row; None beyond 38 digits."""
    if centred.dtype == object or float(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1] >= 2**62:
        centred = centred.astype(object)
    return [Decimal(v) if v < 10**38 else None for v in (centred**2).sum(axis=1).tolist()]


def whiten(rows: DataFrame, components: int = 16, key: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """One row for each vector and component.

    Columns: ``key``, ``component`` (from 1, by falling variance), ``n``
    (distinct vectors), ``deviation`` (the squared distance of ``n`` times the
    vector from the sum of all, exact; null beyond 38 digits), ``whitened``,
    ``explained`` and ``identity_error``.
    """
    vectors = rows.select(F.col(key).alias("key"), grid_vector(F.col(embedding)).alias("x")).where("x is not null")
    fit = fit_whitening(stored(vectors.select("x").distinct(), "vectors"), components)
    schema = StructType([StructField(key, rows.schema[key].dataType), StructField("component", IntegerType()), StructField("n", LongType())])
    schema = schema.add("deviation", DecimalType(38, 0)).add("whitened", DoubleType()).add("explained", DoubleType()).add("identity_error", DoubleType())
    if fit is None:
        return rows.sparkSession.createDataFrame([], schema)
    size, found = fit.weights.shape
    greatest = max(map(abs, fit.sums))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], size)
            fits = float(np.abs(x).max(initial=0)) * fit.count + greatest < 2**62
            centred = x * fit.count - fit.sums.astype(np.int64) if fits else x.astype(object) * fit.count - fit.sums
            white = (centred / fit.count).astype(float) @ fit.weights
            each = pa.array(np.repeat(np.arange(len(x)), found))
            columns = [
                batch["key"].take(each),
                pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), fit.count, np.int64)),
                pa.array(_deviations(centred), pa.decimal128(38, 0)).take(each),
                pa.array(white.ravel()),
                pa.array(np.tile(fit.explained, len(x))),
                pa.array(np.full(len(each), fit.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return vectors.where(F.size("x") == size).mapInArrow(run, schema)
