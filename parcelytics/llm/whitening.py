"""Whiten embeddings: uncorrelated components of unit variance, without copies weighing more."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelytics.llm.shared import ship_package, stored
from parcelytics.llm.spectrum import largest_eigenpairs

ROW = "row int, n long, sums array<{}>"
RESULT = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def matrices(batches: Iterator[pa.RecordBatch], at: int = 0) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch, batch.column(at).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> tuple[int, np.ndarray]:
    """The number of vectors, and the sum of the matrices that ``part`` makes of blocks of them.

    Tasks add up their own blocks; then each row of the matrix is added up in one place, a block
    at a time. Only the sum, whose size depends on the vectors' length alone, reaches the driver.
    """
    schema = ROW.format(kind)

    def rows(total: dict[int, tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        if total:
            counts, sums = zip(*total.values(), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array([*total], pa.int32()), pa.array(counts, pa.int64()), pa.array([*sums])], names=["row", "n", "sums"])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch, block in matrices(batches):
            n, total = n + batch.num_rows, total + part(block)
        yield from rows({i: (n, sums) for i, sums in enumerate(total)} if n else {})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, tuple[int, np.ndarray]] = {}
        for batch, block in matrices(batches, 2):
            for i, n, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), block, strict=True):
                before = total.get(i, (0, 0))
                total[i] = before[0] + n, before[1] + sums
        yield from rows(total)

    found = sorted(vectors.select("vector").mapInArrow(partial, schema).repartition("row").mapInArrow(merge, schema).collect())
    return (found[0]["n"], np.array([r["sums"] for r in found])) if found else (0, np.zeros((0, 0)))


@dataclass
class Whitening:
    """A fitted transform: how many vectors it saw, their sums, and the directions that whiten them."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Distances from the mean; the subtraction is exact, however far the mean lies from zero."""
        return (vectors * self.n - self.sums) / self.n

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.directions


def fit(vectors: DataFrame, components: int) -> Whitening:
    """Fit the leading ``components`` on the distinct vectors of the most frequent length."""
    distinct = stored(vectors.where("size(vector) > 0").select("vector").distinct(), "distinct_vectors")
    usual = distinct.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not usual:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))
    distinct = distinct.where(F.size("vector") == usual["size"])
    n, sums = summed(distinct, lambda x: x.sum(0, keepdims=True), "long")
    model = Whitening(n, sums[0], np.eye(usual["size"]), np.zeros(0))

    def products(block: np.ndarray) -> np.ndarray:
        own = model.whiten(block)
        return own.T @ own

    covariance = summed(distinct, products, "double")[1] / n
    values, axes = largest_eigenpairs((covariance + covariance.T) / 2, components)
    model = Whitening(n, sums[0], axes / np.sqrt(values), values / np.trace(covariance) if len(values) else values)
    if len(values):
        model.identity_error = float(np.abs(summed(distinct, products, "double")[1] / n - np.eye(len(values))).max())
    return model


def squared_distances(model: Whitening, vectors: np.ndarray) -> pa.Array:
    """Exact sums of (n x - sums)^2; null where one needs more than 63 bits."""
    apart = vectors * model.n - model.sums
    fits = (apart.astype(float) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
    return pa.array((apart ** 2).sum(1), mask=~fits)


def whitened(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project each vector on the leading principal components, each scaled to unit variance.

    ``vectors`` holds id and vector, an array of whole numbers. Mean and covariance count every
    distinct vector once. Returns a row for each vector and component, numbered from 1 by falling
    variance: id, component, n (distinct vectors), deviation (squared distance from the mean times
    n squared, exact; null beyond a long), whitened, explained (share of the total variance) and
    identity_error (how far the whitened vectors' covariance is from the identity, at most).

    Null and empty vectors, vectors with a null and vectors of another than the most frequent
    length are left out. Directions without variance give no component, so equal vectors or a
    single one give no rows. Repeated rows and null ids stay. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    known = vectors.where("vector is not null and forall(vector, x -> x is not null)").select(
        F.col("vector").cast("array<long>").alias("vector"), F.col("id").cast("long").alias("id"))
    model = fit(known, components)
    k = len(model.explained)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in matrices(batches):
            each = np.repeat(np.arange(len(block)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(1).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(block))),
                pa.array(np.full(len(each), model.n)), squared_distances(model, block).take(pa.array(each)),
                pa.array(model.whiten(block).ravel()), pa.array(np.tile(model.explained, len(block))),
                pa.array(np.full(len(each), model.identity_error))], names=[c.split()[0] for c in RESULT.split(", ")])

    return known.where(F.size("vector") == len(model.sums)).where(F.lit(k > 0)).mapInArrow(apply, RESULT)
