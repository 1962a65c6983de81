"""Whitening of embedding vectors from exact integer cross-products.

Entries become integers: 64ths, rounded down.  (A number added to all of
them changes no result below, so none is.)  Each batch of vectors is packed by
bit: for every dimension and every bit of its values (above the batch's
smallest) there is a row of words that hold this bit of 64 vectors each.  The
sum of products of two dimensions is then the number of common ones of each
two of their bit rows, weighted by the bits' values.
All sums stay integers until the mean is taken off, so the number of
vectors costs no precision.  Only one matrix with a row and a
column per dimension reaches the driver, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.common import arrow_batch, map_batches
from eventflow.session import ship_package

#: An entry c becomes floor(SCALE * c).
SCALE = 64
#: Vectors packed at once, and the largest entry (as a multiple of 1 / SCALE) that sums take exactly.
PACKED_ROWS, LARGEST = 1 << 14, 1 << 40
#: Components with a smaller share of the variance than this hold rounding errors only.
NO_VARIANCE = 1e-13


@dataclass
class Whitening:
    """What whitening needs of the vectors it was fitted to."""

    n: int
    sums: list[int]  #: per dimension
    components: np.ndarray  #: one unit eigenvector per row, by falling eigenvalue
    eigenvalues: np.ndarray
    explained: np.ndarray  #: each component's share of the variance
    identity_error: float  #: largest difference between the whitened vectors' covariance and the identity


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (array of doubles) of the rows whose vector has entries, all of them finite numbers."""
    entries = F.col("embedding").cast("array<double>")
    wrong = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    return (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), entries.alias("embedding"))
                   .where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~wrong))


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors' entries as integers."""
    entries = np.floor(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) * SCALE)
    if len(entries) and np.abs(entries).max() > LARGEST:
        raise OverflowError(f"embedding entries must lie within {LARGEST // SCALE} of 0")
    return entries.astype(np.int64)


def bit_rows(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every bit of non-negative ``values`` (vectors by dimensions) as words of 64 vectors, and the number of bits per dimension."""
    bits = np.array([int(v).bit_length() for v in values.max(axis=0)])
    planes = [(values[:, d] >> b) & 1 for d, n in enumerate(bits) for b in range(n)]
    if not planes:
        return np.zeros((0, 1), np.uint64), bits
    packed = np.packbits(np.array(planes, np.uint8), axis=1)
    packed = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))
    return packed.view(np.uint64), bits


def cross_products(values: np.ndarray) -> np.ndarray:
    """For each two dimensions of integer ``values``, the exact sum of their products (as Python integers)."""
    low = values.min(axis=0)
    words, bits = bit_rows(values - low)
    weights = np.array([1 << b for n in bits for b in range(n)], object)
    owner = np.repeat(np.arange(len(bits)), bits)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    out = np.zeros((len(bits), len(bits)), object)
    for p in range(len(words)):
        common = np.bitwise_count(words[p] & words).sum(axis=1, dtype=np.int64) * weights
        out[owner[p], owner[starts]] += np.add.reduceat(common, starts) * weights[p]
    low, above = low.astype(object), (values - low).sum(axis=0).astype(object)
    return out + np.outer(low, above) + np.outer(above, low) + len(values) * np.outer(low, low)


def fit_whitening(vectors: DataFrame) -> Whitening:
    """Fit to all rows of ``whole_vectors``, which must have one length.

    Without vectors, n is 0 and there are no components.
    """
    ship_package(vectors.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, PACKED_ROWS):
                values = _matrix(batch.column(0).slice(at, PACKED_ROWS))
                n += len(values)
                sums = sums + values.sum(axis=0).astype(object)
                products = products + cross_products(values)
        if n:  # one row per dimension, the sum in front of its products
            rows = [[Decimal(int(v)) for v in (s, *row)] for s, row in zip(sums, products)]
            yield arrow_batch(n=pa.array([n] * len(rows), pa.int64()), i=pa.array(range(len(rows)), pa.int32()),
                              sums=pa.array(rows, pa.list_(pa.decimal128(38, 0))))

    parts = vectors.select("embedding").mapInArrow(run, "n bigint, i int, sums array<decimal(38,0)>")
    cells = (parts.select("n", "i", F.posexplode("sums").alias("j", "value")).groupBy("i", "j")
                  .agg(F.sum("n").alias("n"), F.sum("value").alias("value")).collect())
    if not cells:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    n, size = cells[0].n, 1 + max(c.i for c in cells)
    table = np.zeros((size, size + 1), object)
    for c in cells:
        table[c.i, c.j] = int(c.value)
    sums = table[:, 0]
    centred = n * table[:, 1:] - np.outer(sums, sums)
    covariance = np.array([[v / (n * n) for v in row] for row in centred])
    values, columns = np.linalg.eigh(covariance)
    trace = sum(centred.diagonal()) / (n * n)
    order = [k for k in np.argsort(-values, kind="stable") if values[k] > NO_VARIANCE * trace]
    values, columns = values[order], columns[:, order]
    scaled = columns / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(order))).max() if order else 0.0
    return Whitening(n, [int(s) for s in sums], columns.T.copy(), values, values / trace if order else values, float(error))


def whiten(vectors: DataFrame, model: Whitening, components: int = 32) -> DataFrame:
    """vec_id, deviation and whitened of every row of ``whole_vectors``.

    deviation is the sum over dimensions of (n * x - S) ** 2 for the integer entries x and their sums S, exact.
    whitened holds up to ``components`` numbers; dimensions that always vary together give fewer.
    """
    n, sums = model.n, np.array(model.sums, np.int64)
    project = (model.components[:components] / np.sqrt(model.eigenvalues[:components, None])).T
    squares = sum(s * s for s in model.sums)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = _matrix(batch.column(1))
        whitened = (n * values - sums) / n @ project
        own, with_sums = (values.astype(object) ** 2).sum(axis=1), values.astype(object) @ sums.astype(object)
        deviation = [Decimal(int(n * n * a - 2 * n * b + squares)) for a, b in zip(own, with_sums)]
        offsets = np.arange(len(values) + 1, dtype=np.int32) * whitened.shape[1]
        return arrow_batch(vec_id=batch.column(0), deviation=pa.array(deviation, pa.decimal128(38, 0)),
                           whitened=pa.ListArray.from_arrays(offsets, whitened.ravel()))

    return map_batches(vectors, run, "vec_id bigint, deviation decimal(38,0), whitened array<double>")
