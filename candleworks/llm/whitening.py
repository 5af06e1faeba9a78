"""Whitening of embeddings with exact covariances.

Entries are rounded to a grid of integers.  Each dimension's numbers, shifted to
start at zero, are cut into bit planes, and the planes of many rows are packed
into machine words.  Two dimensions' sum of products is then the number of rows
in which both planes have a set bit, weighted by the planes' powers of two: an
AND and a population count for 64 rows at once, without any rounding.  The
sums are centred as integers, and only the finished covariance is turned into
floating point to find its eigenvectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 64
ORIGIN = 1_000_000
COMPONENTS = 32

# Larger entries have no exact place on the grid.
LARGEST = 2.0**46

# A component with a smaller share of the variance is nothing but rounding.
LEAST_SHARE = 1e-13

WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def _on_grid(entries: Column) -> Column:
    return F.transform(entries, lambda c: F.floor(c.cast("double") * STEPS) + ORIGIN)


def grid_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, x``: vectors as integers, without those that have a null, infinite, missing or oversized entry."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    return vectors.where(usable & (F.size("embedding") > 0)).select("vec_id", _on_grid(F.col("embedding")).alias("x"))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("x")
    sizes = np.diff(column.offsets.to_numpy())
    if len(sizes) and (sizes != sizes[0]).any():
        raise ValueError(f"vectors differ in length: {sizes.min()} to {sizes.max()} entries")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(sizes), -1)


def cross_products(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of the columns and of the products of any two columns, as Python integers."""
    count, width = rows.shape
    least = rows.min(axis=0)
    shifted = (rows - least).T
    planes = max(1, int(shifted.max()).bit_length())
    bits = (shifted[:, None, :] >> np.arange(planes)[:, None]) & 1
    packed = np.zeros((width * planes, -(-count // 64) * 8), np.uint8)
    packed[:, : -(-count // 8)] = np.packbits(bits.reshape(width * planes, count).astype(np.uint8), axis=1)
    words = packed.view(np.uint64)
    # Python's own integers take over where sums could outgrow 64 bits.
    number = np.int64 if 2 * planes + count.bit_length() < 62 else object
    weights = np.array([1 << b for b in range(planes)], number)
    sums = (np.bitwise_count(words).sum(axis=1, dtype=np.int64).reshape(width, planes) * weights).sum(axis=1)
    products = np.zeros((width, width), number)
    for place, plane in enumerate(words):
        common = np.bitwise_count(words & plane).sum(axis=1, dtype=np.int64).reshape(width, planes)
        products[place // planes] += (common * weights).sum(axis=1) * weights[place % planes]
    least, sums, products = least.astype(object), sums.astype(object), products.astype(object)
    products += np.outer(least, sums) + np.outer(sums, least) + count * np.outer(least, least)
    return sums + count * least, products


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count, sums, products = 0, 0, 0
    for batch in batches:
        if batch.num_rows:
            rows = _rows(batch)
            more, scatter = cross_products(rows)
            if count and len(more) != len(sums):
                raise ValueError(f"vectors differ in length: {len(sums)} and {len(more)} entries")
            count, sums, products = count + len(rows), sums + more, products + scatter
    if count:
        # The count and the sums are the products with a column of ones, which comes first.
        table = np.block([[np.array([[count]], object), sums[None, :]], [sums[:, None], products]])
        a, b = np.triu_indices(len(table))
        totals = pa.array(table[a, b].tolist(), pa.decimal128(38, 0))
        yield pa.record_batch({"a": a.astype(np.int32), "b": b.astype(np.int32), "total": totals})


@dataclass(frozen=True)
class Whitener:
    """Column sums, projection and explained shares of the vectors that it was fitted on."""

    count: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(grid: DataFrame, components: int = COMPONENTS) -> Whitener | None:
    """Principal components of all vectors; None if there are no vectors.

    The driver receives one number for each pair of dimensions.
    """
    totals = grid.mapInArrow(_scatter, "a int, b int, total decimal(38,0)")
    rows = totals.groupBy("a", "b").agg(F.sum("total").alias("total")).collect()
    if not rows:
        return None
    size = max(row["b"] for row in rows) + 1
    table = np.zeros((size, size), object)
    for row in rows:
        table[row["a"], row["b"]] = table[row["b"], row["a"]] = int(row["total"])
    count, sums = table[0, 0], table[0, 1:]
    centred = count * table[1:, 1:] - np.outer(sums, sums)
    covariance = (centred / count**2).astype(float)
    values, vectors = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-values) if values[i] > LEAST_SHARE * np.trace(covariance)][:components]
    projection = vectors[:, order] / np.sqrt(values[order])
    error = np.abs(projection.T @ covariance @ projection - np.eye(len(order))).max(initial=0.0)
    return Whitener(count, sums, projection, values[order] / max(np.trace(covariance), 1e-300), float(error))


def _deviations(centred: np.ndarray) -> pa.Array:
    """Sum of squares of each row; null where it exceeds 64 bits."""
    if float(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1] < 2**62:
        return pa.array((centred.astype(np.int64) ** 2).sum(axis=1))
    exact = (centred.astype(object) ** 2).sum(axis=1)
    return pa.array([total if total < 1 << 63 else None for total in exact], pa.int64())


def _project(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        components = len(model.explained)
        for batch in batches:
            rows = _rows(batch)
            fits = model.count.bit_length() + int(np.abs(rows).max(initial=1)).bit_length() < 62
            centred = rows.astype(np.int64 if fits else object) * model.count - model.sums.astype(np.int64 if fits else object)
            whitened = (centred.astype(float) / model.count) @ model.projection
            owner = np.repeat(np.arange(len(rows)), components)
            yield pa.record_batch(
                {
                    "vec_id": batch.column("vec_id").take(owner),
                    "component": np.tile(np.arange(1, components + 1, dtype=np.int32), len(rows)),
                    "n": np.full(len(owner), model.count, np.int64),
                    "deviation": _deviations(centred).take(owner),
                    "whitened": whitened.ravel(),
                    "explained": np.tile(model.explained, len(rows)),
                    "identity_error": np.full(len(owner), model.identity_error),
                }
            )

    return run


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Uncorrelated components of unit variance for each vector.

    Takes ``vec_id`` and ``embedding``.  An entry c becomes the integer
    ``floor(64 * c) + 1000000``.  Vectors that are null or empty or that hold a
    null, infinite, missing or oversized entry (2 ** 46 or more) are left out;
    the others must have one length.  Returns a row for each vector and
    component: ``component`` counts from 1 by falling variance, ``n`` vectors
    were fitted on, ``deviation`` is the sum over dimensions of ``(n * x -
    sum of x) ** 2`` (null if it exceeds 64 bits), ``whitened`` the
    vector's value, ``explained`` the component's share of the variance, and
    ``identity_error`` the largest departure of the components' covariance
    from the identity.  Directions without variance are no components, so equal
    vectors alone give no rows.  Repeated vectors count as often as they occur.
    """
    grid = grid_vectors(vectors)
    model = fit(grid, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    return grid.mapInArrow(_project(vectors.sparkSession.sparkContext.broadcast(model)), WHITENED)
