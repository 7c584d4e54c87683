"""Whitening of embeddings from an exact, bit-sliced scatter matrix.

Entries become whole numbers. Every task packs each bit of each dimension over its rows into
machine words; the number of ones in the AND of two such bit planes, weighted by the planes'
places, adds up to the exact cross-product of two dimensions. The products are summed and
centred as integers, so neither the order of rows nor the number of tasks changes the result,
and only the finished covariance is rounded before its eigenvectors are sought.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.corpus import read_corpus, stored
from tallystream.llm.wordbatch import slices

STEPS = 64  # whole numbers per unit of an embedding's entries
COMPONENTS = 16
LARGEST = 2.0**40  # entries beyond it would overflow the exact sums
_ROWS = 1 << 14  # packed at a time


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def scatter(x: np.ndarray) -> np.ndarray:
    """The exact cross-products of the columns of the whole numbers ``x``, as Python integers."""
    low = x.min(axis=0)
    above = (x - low).astype(np.uint64)
    bits = max(int(above.max()).bit_length(), 1)
    rows, width = above.shape
    planes = np.zeros((width, bits, -(-rows // 64) * 8), np.uint8)
    for bit in range(bits):
        packed = np.packbits((above >> np.uint64(bit) & np.uint64(1)).astype(bool), axis=0)
        planes[:, bit, : len(packed)] = packed.T
    words = planes.reshape(width * bits, -1).view(np.uint64)
    ones = np.array([np.bitwise_count(words & plane).sum(axis=1, dtype=np.int64) for plane in words])
    place = np.array([1 << bit for bit in range(bits)], object)
    by_place = ones.reshape(width, bits, width, bits).astype(object)
    products = (by_place * place).sum(axis=3)
    products = (products * place[None, :, None]).sum(axis=1)
    # Back from the numbers above the least of each column to those of x.
    sums, low = np.array([int(s) for s in above.sum(axis=0, dtype=object)], object), low.astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


@dataclass(frozen=True)
class Whitening:
    """Unit eigenvectors of the covariance by falling eigenvalue, and the exact sums behind them."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x`` less the sums: ``n`` times the distance from the mean, exactly."""
        bound = self.n * (int(np.abs(x).max(initial=0)) + 1) * 2
        kind = np.int64 if bound < 2**62 else object
        return x.astype(kind) * self.n - np.array(self.sums, kind)

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x).astype(float) / self.n @ self.vectors / np.sqrt(self.values)

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Sum of the squares of :meth:`centred`; none where it needs more than 64 bits."""
        apart = self.centred(x)
        if apart.dtype == object or float(np.abs(apart).max(initial=0)) ** 2 * max(apart.shape[1], 1) >= 2**62:
            apart = apart.astype(object)
        return [int(v) if v < 2**63 else None for v in (apart * apart).sum(axis=1)]


def fit(vectors: DataFrame, width: int, components: int = COMPONENTS) -> Whitening:
    """The whitening of the distinct rows of ``vectors`` (x), whole numbers.

    Directions in which the vectors do not differ have no whitened value and are left out.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in slices(batches, _ROWS):
            x = _matrix(batch.column("x"))
            # A last column of ones has the sums and the number of rows among its products.
            part = scatter(np.concatenate([x, np.ones((len(x), 1), np.int64)], axis=1))
            total = part if total is None else total + part
        if total is not None:
            i, j = np.triu_indices(len(total))
            columns = [pa.array(i), pa.array(j), pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))]
            yield pa.RecordBatch.from_arrays(columns, ["i", "j", "product"])

    found = vectors.select("x").mapInArrow(products, "i long, j long, product decimal(38,0)").groupBy("i", "j").agg(F.sum("product").alias("p"))
    total = np.zeros((width + 1, width + 1), object)
    for i, j, product in found.collect():
        total[i, j] = total[j, i] = int(product)
    n, sums = total[-1, -1], total[-1, :-1]
    if not n:
        return Whitening(0, [0] * width, np.zeros((width, 0)), np.zeros(0), np.zeros(0))
    centred = n * total[:-1, :-1] - np.outer(sums, sums)
    covariance = np.array([[v / (n * n) for v in row] for row in centred.tolist()], float).reshape(width, width)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    used = min(components, int((values > values[:1].max(initial=0) * width * 1e-14).sum()))
    trace = sum(centred.diagonal().tolist()) / (n * n)
    return Whitening(n, [int(s) for s in sums], directions[:, :used], values[:used], values[:used] / trace if used else values[:0])


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """The largest entry by which the covariance of the whitened ``vectors`` (x) misses the identity."""
    size = len(whitening.values)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in slices(batches, _ROWS):
            white = whitening.project(_matrix(batch.column("x")))
            white = np.concatenate([white, np.ones((len(white), 1))], axis=1)
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], ["products"])

    if not size:
        return 0.0
    parts = vectors.select("x").mapInArrow(products, "products array<double>").select(F.posexplode("products").alias("i", "p"))
    total = np.zeros((size + 1) ** 2)
    for i, p in parts.groupBy("i").agg(F.sum("p")).collect():
        total[i] = p
    total = total.reshape(size + 1, size + 1) / whitening.n
    covariance = total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1])
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(rows: DataFrame, vector: str = "embedding", id: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """One row per usable row of ``rows`` and component: ``id``, ``component``, ``n``, ``deviation``,
    ``whitened``, ``explained``, ``identity_error``.

    An entry c counts as ``floor(64 * c)``. Every distinct vector shapes the whitening once,
    however often it is repeated, and ``n`` is their number. ``deviation`` is the squared
    distance from the mean times ``n`` squared, null if it needs more than 64 bits. Vectors that
    are null, hold null or non-finite entries or entries beyond ``LARGEST`` are left out, and so
    are those without the most frequent length (the longest on a tie). An empty table, or one
    whose vectors are all equal, has no components and gives no rows. Other columns are not used.
    """
    fits = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST, F.lit(False)) & ~F.isnan(c))
    used = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(fits)
    lengths = used.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths["width"] if lengths else 0
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long"))
    used = used.where(F.size(vector) == width).select(F.col(id).alias("id"), x.alias("x"))
    distinct = stored(used.select("x").distinct(), "distinct-vectors")
    whitening = fit(distinct, width, components)
    error = identity_error(distinct, whitening)
    size = len(whitening.values)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = _matrix(batch.column("x"))
            white = whitening.project(x)
            offsets = pa.array(np.arange(len(x) + 1) * size, pa.int32())
            columns = [batch.column("id"), pa.array(whitening.deviation(x), pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "deviation", "white"])

    white = used.mapInArrow(apply, f"id {used.schema['id'].dataType.simpleString()}, deviation long, white array<double>")
    shares = F.array(*[F.lit(float(v)) for v in whitening.explained]).cast("array<double>")
    return white.select("id", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        F.col("id").alias(id),
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(whitening.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along the sixteen strongest components of all."""
    return whiten(read_corpus(spark, folder, "embeddings"))
