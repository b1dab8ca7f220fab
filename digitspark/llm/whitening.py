"""Whitening components of embeddings by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix X = QR that no task holds whole.
Each pass sums the products of its columns over all tasks (the Gram matrix),
factors that small sum, and divides X by the factor through a triangular solve in
the tasks. A shift on the diagonal keeps the first factor computable for nearly
dependent columns, and further passes make the columns orthogonal to full precision.
The factors multiply to R, whose singular vectors are the components of X.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digitspark.llm.vectors import matrix, whole_vectors
from digitspark.runtime import ship_package
from digitspark.sources.tables import read_table

PASSES = 3
LEAST_SHARE = 1e-12  # of the largest component's variance, below which a direction counts as flat


@dataclass
class Whitening:
    """What whitening needs of a table of vectors: their number, sums, and the components by falling variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray  # one column for each component
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``vectors`` minus their mean, of which only the last division rounds."""
        return (vectors * self.n - self.sums) / self.n

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.axes / np.sqrt(self.variances)


def solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular ``factor``, column by column."""
    out = np.empty_like(rows)
    for k in range(len(factor)):
        out[:, k] = (rows[:, k] - out[:, :k] @ factor[:k, k]) / factor[k, k]
    return out


def gram(vectors: DataFrame, column: str, prepare: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum over all rows of the products of each two columns of ``prepare(vectors)``; each task sends one partial sum."""
    upper = np.triu_indices(width)

    def partial(batches):
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                rows = prepare(matrix(batch.column(0)))
                total += rows.T @ rows
        yield pa.record_batch({"i": upper[0].astype(np.int32), "j": upper[1].astype(np.int32), "total": total[upper]})

    sums = vectors.select(column).mapInArrow(partial, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    found = np.zeros((width, width))
    for i, j, total in sums.collect():
        found[i, j] = found[j, i] = total
    return found


def fit(vectors: DataFrame, column: str, width: int, components: int = 8) -> Whitening:
    """Components of whole-number ``vectors`` of length ``width``: at most ``components``, fewer where the rest is flat.

    Equal vectors, a single one or none have no component.
    """
    ship_package(vectors.sparkSession)
    totals = vectors.agg(F.count(F.lit(1)), *(F.sum(F.col(column)[k]) for k in range(width))).first()
    n, sums = totals[0], np.array(totals[1:], np.int64)
    flat = Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0))
    whole = np.eye(width)
    factors: list[np.ndarray] = []
    for _ in range(PASSES if n and width else 0):

        def divided(rows, divisors=tuple(factors)):
            rows = flat.centred(rows)
            for factor in divisors:
                rows = solved(rows, factor)
            return rows

        products = gram(vectors, column, divided, width)
        size = np.trace(products)
        if not size:
            return flat
        # The first shift bounds the rounding errors of a sum over n rows; columns are nearly orthogonal after it.
        spread = n * width + width * (width + 1) if not factors else width
        shift = 11 * spread * np.finfo(float).eps / 2 * size
        factors.append(np.linalg.cholesky(products + min(shift, size) * np.eye(width)).T)
        whole = factors[-1] @ whole
    if not factors:
        return flat
    _, sizes, axes = np.linalg.svd(whole)
    variances = sizes**2 / n
    count = min(components, int((variances > LEAST_SHARE * variances[0]).sum()))
    axes = axes[:count].T
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), np.arange(count)])
    found = Whitening(n, sums, axes, variances[:count], variances[:count] / variances.sum())
    found.identity_error = float(np.abs(gram(vectors, column, found.apply, count) / n - np.eye(count)).max())
    return found


def whiten(vectors: DataFrame, column: str, fitted: Whitening) -> DataFrame:
    """One row for each vector and component: the other columns of ``vectors``, component (from 1), n, deviation,
    whitened, explained and identity_error.

    ``deviation`` is the exact sum of (n * x - sum)^2 over a vector's entries; null where it exceeds a long.
    Columns of ``vectors`` with one of these names are left out.
    """
    made = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    kept = [c for c in vectors.columns if c not in (column, *made)]
    count = len(fitted.variances)

    def run(batches):
        for batch in batches:
            if not len(batch) or not count:
                continue
            rows = matrix(batch.column(column))
            apart = rows * fitted.n - fitted.sums
            # Products wrap around at 64 bits, so a sum that fits a long is right whatever its parts.
            too_large = np.square(apart.astype(float)).sum(1) >= 2.0**63
            each = np.repeat(np.arange(len(batch)), count)
            values = {
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                "n": pa.array(np.full(len(each), fitted.n, np.int64)),
                "deviation": pa.array((apart * apart).sum(1)[each], mask=too_large[each]),
                "whitened": pa.array(fitted.apply(rows).ravel()),
                "explained": pa.array(np.tile(fitted.explained, len(batch))),
                "identity_error": pa.array(np.full(len(each), fitted.identity_error)),
            }
            yield pa.record_batch([*(batch.column(c).take(pa.array(each)) for c in kept), *values.values()], names=[*kept, *values])

    schema = ", ".join([*(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in kept),
                        "component int, n long, deviation long, whitened double, explained double, identity_error double"])
    return vectors.select(*kept, column).mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight strongest whitened components of every embedding."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    vectors, width = whole_vectors(rows, "embedding", scale=1024, shift=100_000)
    return whiten(vectors, "embedding", fit(vectors, "embedding", width))
