"""Whitening of embeddings: uncorrelated components of equal variance.

The centred vectors are made orthogonal by repeated passes over them. Each pass
adds up the products of all pairs of dimensions on the cluster, takes the
Cholesky factor of that small matrix on the driver, and the next pass divides
the rows by it in a triangular solve. The first factor is shifted, so that
nearly dependent dimensions don't stop it. The product of the factors has the
singular values and right singular vectors of all the rows, to full precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import free_name, read, stage

COMPONENTS = 16
SCALE = 64                 # steps per unit in which vectors are compared
OFFSET = 1_000_000
LARGEST = 1e12             # entry of a vector; beyond it the sums of steps could overflow
PASSES = 3
SMALLEST = 1e-13           # variance of a component, as a share of the largest, below which it is rounding error


def whole_steps(vector: Column) -> Column:
    """The vector in whole steps, as longs; null if it is null or an entry is null, non-finite or over ``LARGEST``."""
    good = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= F.lit(LARGEST)))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + OFFSET)
    return F.when(good & (F.size(vector) > 0), steps)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An array column as a matrix, one vector per row."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def centred(steps: np.ndarray, number: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean. The whole part is taken off first, so that no digits are lost."""
    whole, rest = np.divmod(sums, number)
    return (steps - whole).astype(float) - rest / number


def products(vectors: DataFrame, width: int, rows_of: Callable[[np.ndarray], np.ndarray], out: int) -> np.ndarray:
    """Sum over all rows of the products of each pair of columns of ``rows_of(vectors)``.

    Tasks send one matrix each; the sums are made on the cluster.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((out, out))
        for batch in batches:
            rows = rows_of(matrix(batch.column(0), width))
            total += rows.T @ rows
        i, j = np.triu_indices(out)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "value"])

    cells = vectors.mapInArrow(partial, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value"))
    total = np.zeros((out, out))
    for i, j, value in cells.collect():
        total[i, j] = total[j, i] = value
    return total


def factor(gram: np.ndarray, number: int, shifted: bool) -> np.ndarray:
    """Upper triangular R with R'R = ``gram``, after a small shift if asked for or needed."""
    width = len(gram)
    shift = 11 * (width * number + width * (width + 1)) * np.finfo(float).eps / 2 * max(np.trace(gram), 1e-300)
    shift = min(shift, 1e-8 * np.trace(gram) + 1e-300)
    try:
        return np.linalg.cholesky(gram + shift * shifted * np.eye(width)).T
    except np.linalg.LinAlgError:
        return np.linalg.cholesky(gram + shift * np.eye(width)).T


class Whitening:
    """Mean, components and variances of a set of vectors in whole steps."""

    def __init__(self, vectors: DataFrame, components: int = COMPONENTS) -> None:
        """Fit to ``vectors``, which has one column of arrays of longs, all of one length."""
        first = vectors.first()
        self.width = width = len(first[0]) if first else 0
        sums = vectors.select(F.posexplode(vectors.columns[0])).groupBy("pos").agg(
            F.count("*").alias("number"), F.sum("col").alias("sum")).orderBy("pos").collect()
        self.number = number = sums[0]["number"] if sums else 0
        self.sums = total = np.array([r["sum"] for r in sums], np.int64)
        factors: list[np.ndarray] = []

        def orthogonal(steps: np.ndarray) -> np.ndarray:
            rows = centred(steps, number, total)
            for r in factors:
                rows = np.linalg.solve(r.T, rows.T).T
            return rows

        for step in range(PASSES if number > 1 else 0):
            gram = products(vectors, width, orthogonal, width)
            if not gram.any():
                break
            factors.append(factor(gram, number, shifted=step == 0))
        if len(factors) < PASSES:
            self.variances, self.directions, self.explained = np.zeros(0), np.zeros((width, 0)), np.zeros(0)
            self.identity_error = 0.0
            return
        whole = np.linalg.multi_dot(factors[::-1])
        _, values, right = np.linalg.svd(whole)
        variances = values ** 2 / number
        kept = min(components, int((variances > SMALLEST * variances[0]).sum()))
        self.variances, self.directions = variances[:kept], right[:kept].T
        self.explained = self.variances / variances.sum()
        covariance = products(vectors, width, self.whiten, kept) / number
        self.identity_error = float(np.abs(covariance - np.eye(kept)).max())

    def whiten(self, steps: np.ndarray) -> np.ndarray:
        """The components of each row, each with variance 1 over the fitted vectors."""
        return centred(steps, self.number, self.sums) @ self.directions / np.sqrt(self.variances)

    def deviations(self, steps: np.ndarray) -> pa.Array:
        """Squared distance from the mean times the squared number of vectors, exact; null beyond a long."""
        apart = steps * self.number - self.sums
        near = np.square(apart.astype(float)).sum(axis=1) < 2.0 ** 62
        return pa.array(np.where(near, np.square(apart).sum(axis=1), 0), mask=~near)


def whitened(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``embeddings`` (vec_id, embedding) with the ``components`` of largest variance of each vector.

    Adds ``deviation`` and the array ``whitened``, and for all rows alike ``n``,
    the array ``explained`` and ``identity_error``. The fit counts equal vectors
    once. Vectors that are null, empty, or hold a null, non-finite or huge entry
    are left out; so are those of another length than the commonest (of equally
    common lengths the largest). Components without variance don't exist, so a
    table of one distinct vector has none. Repeated rows are whitened each.
    """
    steps = free_name(embeddings, "steps")
    usable = embeddings.withColumn(steps, whole_steps(F.col("embedding"))).where(F.col(steps).isNotNull())
    usable = stage(usable.select("vec_id", steps), "vector-steps")
    lengths = usable.groupBy(F.size(steps).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths:
        usable = usable.where(F.size(steps) == lengths["length"])
    fit = Whitening(stage(usable.select(steps).distinct(), "distinct-vectors"), components)
    names = ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, kept = matrix(batch.column(1), fit.width), len(fit.variances)
            places = pa.array(np.arange(0, (len(rows) + 1) * kept, kept) if kept else np.zeros(len(rows) + 1), pa.int32())
            same = lambda value, kind: pa.array(np.full(len(rows), value), kind)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), same(fit.number, pa.int64()), fit.deviations(rows),
                pa.ListArray.from_arrays(places, pa.array(fit.whiten(rows).ravel())),
                pa.ListArray.from_arrays(places, pa.array(np.tile(fit.explained, len(rows)))),
                same(fit.identity_error, pa.float64())], names)

    kind = dict(embeddings.dtypes)["vec_id"]
    return usable.mapInArrow(project, f"vec_id {kind}, n long, deviation long, whitened array<double>, "
                                      "explained array<double>, identity_error double")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's whitened components, one row for each."""
    rows = whitened(read(spark, folder, "embeddings"))
    pairs = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")
    return rows.select("vec_id", "n", "deviation", "identity_error", pairs).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), "n", "deviation",
        "value.whitened", "value.explained", "identity_error")
