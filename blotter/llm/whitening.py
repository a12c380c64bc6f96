"""Whitened principal components of embeddings.

Vectors are put on a grid of whole numbers, so that sums over any number of
rows are exact. Repeated vectors count once when the components are fitted.
Spark sums up the covariance in parts; only that matrix, whose size is the
square of the embeddings' length, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.contour import largest_eigenvectors
from blotter.session import new_folder

GRID = 64
OFFSET = 1_000_000
COMPONENTS = 16


class Whitening(NamedTuple):
    """What fitting found: the number of distinct vectors and their sums, the
    components as columns with their variances, the share of all variance that
    each explains, and how far the whitened fit vectors are from unit covariance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return _centred(vectors, self.n, self.sums) @ (self.components / np.sqrt(self.variances))


def on_grid(embedding: str = "embedding") -> Column:
    """The vector in whole numbers; null where it is null or has null or non-finite entries."""
    usable = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.when(usable, F.transform(embedding, lambda c: F.floor(c.cast("double") * GRID).cast("long") + OFFSET))


def _centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Distance from the mean, without rounding the mean first."""
    whole = sums // n
    return (vectors - whole) - (sums - whole * n) / n


def _matrix(vectors: pa.Array) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure`` over all blocks of vectors; each task passes on one row."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_matrix(b["x"])) for b in batches if len(b))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"part": [total.ravel()]})

    parts = vectors.mapInArrow(part, f"part array<{kind}>").select(F.posexplode("part").alias("at", "value"))
    return parts.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toArrow()["value"].to_numpy()


def fit(embeddings: DataFrame, components: int = COMPONENTS, column: str = "embedding") -> Whitening | None:
    """Fit to each distinct usable vector once; None without any.

    Directions without variance are no components, so there may be fewer.
    Usable vectors must have one length."""
    spark, folder = embeddings.sparkSession, new_folder(embeddings.sparkSession, "distinct-vectors")
    embeddings.select(on_grid(column).alias("x")).where("x is not null").distinct().write.parquet(folder)
    vectors = spark.read.schema("x array<long>").parquet(folder)
    n, shortest, longest = vectors.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if not n:
        return None
    if shortest != longest:
        raise ValueError(f"embeddings have between {shortest} and {longest} entries")
    sums = _summed(vectors, lambda x: x.sum(axis=0), "long")

    def products(x: np.ndarray) -> np.ndarray:
        y = _centred(x, n, sums)
        return y.T @ y

    covariance = _summed(vectors, products, "double").reshape(longest, longest) / n
    variances, vectors_of = largest_eigenvectors((covariance + covariance.T) / 2, components)
    found = Whitening(n, sums, vectors_of, variances, variances / max(np.trace(covariance), np.finfo(float).tiny), 0.0)
    if not len(variances):
        return found

    def whitened_products(x: np.ndarray) -> np.ndarray:
        y = found.apply(x)
        return y.T @ y

    unit = _summed(vectors, whitened_products, "double").reshape(len(variances), -1) / n
    return found._replace(identity_error=float(np.abs(unit - np.eye(len(variances))).max()))


def whiten(embeddings: DataFrame, model: Whitening | None, column: str = "embedding") -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened``, one value for each component, of every usable vector.

    ``deviation`` is the squared distance from the mean times n squared, exact,
    or null where it is too large for a long."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"]) if len(batch) else np.zeros((0, len(model.sums)), np.int64)
            apart = model.n * x - model.sums
            too_large = (apart.astype(float) ** 2).sum(axis=1) >= 2.0**63 * (1 - 1e-9)
            flat = pa.array(model.apply(x).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array((apart**2).sum(axis=1), mask=too_large),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(model.variances), pa.int32()), flat)],
                ["vec_id", "deviation", "whitened"])

    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), on_grid(column).alias("x")).where("x is not null")
    schema = "vec_id long, deviation long, whitened array<double>"
    return rows.mapInArrow(project, schema) if model else embeddings.sparkSession.createDataFrame([], schema)
