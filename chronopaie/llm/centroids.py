"""Centroid clustering over space-filling-curve zone maps.

Vectors are sorted along a Hilbert curve, whose neighbours are neighbours in
space, and cut into blocks. Each block is stored with its zone map, the box of
its smallest and largest components. How near and how far a box can be to each
centroid tells which centroids may be nearest to any vector of the block; the
vectors are compared with these alone, all at once and exactly.

The sorted blocks are written once and serve every round. A round returns sums
and counts by centroid, whose number doesn't depend on the table's size. How
many centroids the boxes rule out depends on the data: many if vectors lie in
clumps that are small beside the distances of the centroids, none if vectors of
many dimensions are spread evenly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronopaie.executors import ship
from chronopaie.llm import whole_vectors
from chronopaie.llm.storage import Workspace

BLOCK = 256
#: Bits of each component that order the curve.
BITS = 4


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of rows of cell numbers below ``2**bits``, as bytes that sort like the places.

    After J. Skilling, "Programming the Hilbert curve" (2004), for all rows at once.
    """
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for own in axes:
            upper = (own >> bit) & 1 == 1
            differ = np.where(upper, 0, (axes[0] ^ own) & low)
            axes[0] ^= np.where(upper, low, differ)
            own ^= differ
    axes = np.bitwise_xor.accumulate(axes, 0)
    turned = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= turned
    digits = (axes.T[:, None, :] >> np.arange(bits - 1, -1, -1)[:, None]) & 1
    return np.packbits(digits.reshape(len(cells), -1).astype(np.uint8), axis=1)


def _ranges(batches: Iterator[pa.RecordBatch], dimensions: int, scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, values = whole_vectors.whole_vectors(batch.column(1), dimensions, scale)
        if len(values):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimensions)), pa.array(values.min(0)), pa.array(values.max(0))],
                                             names=["axis", "low", "high"])


def _keyed(batches: Iterator[pa.RecordBatch], low: np.ndarray, high: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    # the widest components come first, since the curve's coarse order follows them
    axes = np.argsort(low - high, kind="stable")
    for batch in batches:
        places, values = whole_vectors.whole_vectors(batch.column(1), len(low), scale)
        cells = ((values - low) << BITS) // (high - low + 1)
        keys = [row.tobytes() for row in hilbert_keys(cells[:, axes], BITS)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), batch.column(0).take(pa.array(places)), _lists(values)], names=["key", "id", "vector"])


def _lists(values: np.ndarray) -> pa.Array:
    """Rows of an array as a list column."""
    ends = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.ravel().astype(np.int32)))


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[pa.RecordBatch]:
    """Consecutive vectors as one row with their zone map."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            own = batch.slice(at, BLOCK)
            values = own.column(2).flatten().to_numpy().reshape(len(own), dimensions)
            ids = pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own.column(1))
            yield pa.RecordBatch.from_arrays([ids, *(_lists(x.reshape(1, -1)) for x in (values.min(0), values.max(0), values))],
                                             names=["ids", "low", "high", "vectors"])


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Ids, box and vectors of each block."""
    for batch in batches:
        for ids, low, high, vectors in zip(*batch.columns, strict=True):
            low = low.values.to_numpy().astype(np.int64)
            yield ids.values, low, high.values.to_numpy().astype(np.int64), vectors.values.to_numpy().reshape(-1, len(low))


def _seeds(batches: Iterator[pa.RecordBatch], count: int, seed: int) -> Iterator[pa.RecordBatch]:
    """The vectors of each block whose ids have the smallest digests."""
    for ids, _, _, vectors in _opened(batches):
        drawn = sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), k) for k, i in enumerate(ids.to_pylist())
                       if i is not None)[:count]
        yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in drawn], pa.string()), _lists(vectors[[k for _, k in drawn]])],
                                         names=["digest", "vector"])


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to some vector between ``low`` and ``high``."""
    outside = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    farthest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((outside * outside).sum(1) <= (farthest * farthest).sum(1).min())


def _nearest(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """Ids and vectors of each block, with the nearest centroid (the first, if several are) and its squared distance."""
    for ids, low, high, vectors in _opened(batches):
        able = candidates(low, high, centroids)
        own, theirs = vectors.astype(np.float64), centroids[able].astype(np.float64)
        # whole numbers small enough to be exact in double precision
        apart = (own * own).sum(1)[:, None] - 2 * (own @ theirs.T) + (theirs * theirs).sum(1)
        best = apart.argmin(1)
        yield ids, vectors, able[best], apart[np.arange(len(best)), best].astype(np.int64)


def _totals(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for _, vectors, nearest, _ in _nearest(batches, centroids):
        np.add.at(totals[:, 0], nearest, 1)
        np.add.at(totals[:, 1:], nearest, vectors)
    yield whole_vectors.slots(totals)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for ids, _, nearest, distance in _nearest(batches, centroids):
        yield pa.RecordBatch.from_arrays([ids, pa.array(nearest, pa.int32()), pa.array(distance)],
                                         names=["id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", *, clusters: int = 16,
                    dimensions: int = 64, rounds: int = 3, scale: int = 64, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """The cluster of each vector and its squared distance to the centroid, and the centroids.

    Components count as ``floor(scale * x)``. Centroids begin as vectors drawn
    by a digest of ``seed`` and their ids. In each round every vector goes to
    its nearest centroid, and centroids become the mean of their vectors,
    rounded down; those without vectors stay. Then all are assigned once more.

    Vectors that are null, don't have ``dimensions`` components, or hold null,
    non-finite or very large ones (over 65,536 at a scale of 64) are left out.
    Returns a row for each other vector with its id, an integer, ``cluster`` and
    ``distance``. Null ids are never drawn. With fewer vectors than clusters
    each is a centroid; without any there are no rows and no centroids.
    """
    ship(whole_vectors, __name__)
    work = Workspace(vectors.sparkSession, "centroids")
    given = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector"))
    box = given.mapInArrow(lambda batches: _ranges(batches, dimensions, scale), "axis BIGINT, low BIGINT, high BIGINT").groupBy(
        "axis").agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("axis").toArrow()
    assigned = "id BIGINT, cluster INT, distance BIGINT"
    none = vectors.sparkSession.createDataFrame([], assigned).withColumnRenamed("id", id_column), np.zeros((0, dimensions), np.int64)
    if not len(box):
        return none
    low, high = box["low"].to_numpy(), box["high"].to_numpy()
    # ids part equal vectors, so that these don't all lie in one task
    curve = given.mapInArrow(lambda batches: _keyed(batches, low, high, scale), "key BINARY, id BIGINT, vector ARRAY<INT>"
                             ).orderBy("key", "id")
    blocks = work.written(curve.mapInArrow(
        lambda batches: _blocks(batches, dimensions),
        "ids ARRAY<BIGINT>, low ARRAY<INT>, high ARRAY<INT>, vectors ARRAY<INT>"), "blocks")
    drawn = blocks.mapInArrow(lambda batches: _seeds(batches, clusters, seed), "digest STRING, vector ARRAY<INT>").orderBy(
        "digest", "vector").limit(clusters).toArrow()["vector"].to_pylist()
    if not drawn:
        return none
    centroids = np.array(drawn, np.int64)
    for _ in range(rounds):
        totals = whole_vectors.summed(
            blocks.mapInArrow(lambda batches, own=centroids: _totals(batches, own), "slot BIGINT, total BIGINT"),
            centroids.size + len(centroids)).reshape(len(centroids), -1)
        counts = totals[:, :1]
        centroids = np.where(counts > 0, totals[:, 1:] // np.maximum(counts, 1), centroids)
    return blocks.mapInArrow(lambda batches: _assigned(batches, centroids), assigned).withColumnRenamed("id", id_column), centroids
