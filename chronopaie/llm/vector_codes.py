"""Vectors compressed to one short code per part (product quantisation).

Vectors are cut into equal parts, and each part is replaced by the number of
the nearest entry in the codebook of its position. The nearest entry is found
by equal-average search: entries are sorted by the sum of their components, and
a part looks at them outwards from its own sum. The squared difference of two
sums, over the number of components, can't exceed the squared distance, so a
side is done once that bound is over the best distance found; results are
exact, ties included.

Codebooks are refined by passes over all vectors. A pass returns sums and
counts by entry, whose number doesn't depend on the table's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronopaie.executors import ship
from chronopaie.llm import whole_vectors
from chronopaie.llm.storage import given_rows, with_results

_ROWS = 16_384


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` for each part (the first, if several are) and its squared distance."""
    size = parts.shape[1]
    sums, own = entries.sum(1), parts.sum(1)
    order = np.argsort(sums, kind="stable")
    sums = sums[order]
    nearest = np.full(len(parts), len(entries))
    best = np.full(len(parts), np.iinfo(np.int64).max // size)
    above = np.searchsorted(sums, own)
    sides = [(np.arange(len(parts)), above - 1, -1), (np.arange(len(parts)), above, 1)]
    while sides:
        further = []
        for rows, place, step in sides:
            inside = (place >= 0) & (place < len(sums))
            rows, place = rows[inside], place[inside]
            gap = own[rows] - sums[place]
            close = gap * gap <= size * best[rows]
            rows, place = rows[close], place[close]
            if not len(rows):
                continue
            entry = order[place]
            apart = parts[rows] - entries[entry]
            distance = (apart * apart).sum(1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (entry < nearest[rows]))
            best[rows[better]], nearest[rows[better]] = distance[better], entry[better]
            further.append((rows, place + step, step))
        sides = further
    return nearest, best


def _first(batches: Iterator[pa.RecordBatch], dimensions: int, scale: int, count: int) -> Iterator[pa.RecordBatch]:
    """The usable vectors with the smallest ids of each batch."""
    for batch in batches:
        places, values = whole_vectors.whole_vectors(batch.column(1), dimensions, scale)
        known = batch.column(0).is_valid().to_numpy(zero_copy_only=False)[places]
        ids, values = batch.column(0).take(pa.array(places[known])).to_numpy(), values[known]
        if len(ids):
            smallest = ids <= np.sort(ids)[:count][-1]
            yield pa.RecordBatch.from_arrays([pa.array(ids[smallest]), pa.array(list(values[smallest]), pa.list_(pa.int64()))],
                                             names=["id", "vector"])


def _pieces(batches: Iterator[pa.RecordBatch], books: np.ndarray, scale: int) -> Iterator[tuple]:
    """Slices of batches with their usable vectors, as parts, and each part's nearest entry and distance."""
    positions, _, size = books.shape
    for whole in batches:
        for at in range(0, len(whole), _ROWS):
            batch = whole.slice(at, _ROWS)
            places, values = whole_vectors.whole_vectors(batch.column(1), positions * size, scale)
            parts = values.reshape(len(values), positions, size)
            found = [nearest_entries(parts[:, k], books[k]) for k in range(positions)]
            yield batch, places, parts, np.stack([x for x, _ in found], 1), np.stack([x for _, x in found], 1)


def _totals(batches: Iterator[pa.RecordBatch], books: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    """For each position and entry, how many parts are nearest to it and the sums of their components."""
    positions, entries, size = books.shape
    totals = np.zeros((positions, entries, size + 1), np.int64)
    for _, _, parts, nearest, _ in _pieces(batches, books, scale):
        for k in range(positions):
            np.add.at(totals[k, :, 0], nearest[:, k], 1)
            np.add.at(totals[k, :, 1:], nearest[:, k], parts[:, k])
    yield whole_vectors.slots(totals)


def _coded(batches: Iterator[pa.RecordBatch], books: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    for batch, places, _, nearest, distance in _pieces(batches, books, scale):
        kept = batch.take(pa.array(places))
        codes = [row.tobytes() for row in nearest.astype(np.uint8)]
        yield pa.RecordBatch.from_arrays(
            [kept.column(0), *kept.columns[2:], pa.array(codes, pa.binary()), pa.array(distance.sum(1), pa.int64())],
            names=["id", *batch.schema.names[2:], "code", "error"])


def train_codebooks(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", *, parts: int = 16,
                    entries: int = 64, rounds: int = 2, scale: int = 256) -> np.ndarray | None:
    """Codebooks of whole numbers, by position, entry and component; None if no vector is usable.

    Components count as ``floor(scale * x)``. The codebooks begin as the parts
    of the vectors with the smallest ids. In each round every part goes to its
    nearest entry, and entries become the mean of their parts, rounded down;
    entries without parts stay. Vectors have the length that most of the table
    has, a multiple of ``parts``; see ``compress`` for those left out.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so a codebook has 1 to 256 entries")
    ship(whole_vectors, __name__)
    given = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector"))
    lengths = given.groupBy(F.size("vector").alias("length")).count().filter("length > 0")
    common = lengths.orderBy(F.desc("count"), "length").first()
    if common is None:
        return None
    dimensions = common["length"]
    if dimensions % parts:
        raise ValueError(f"vectors of {dimensions} components have no {parts} equal parts")
    first = given.mapInArrow(lambda batches: _first(batches, dimensions, scale, entries), "id BIGINT, vector ARRAY<BIGINT>"
                             ).orderBy("id", "vector").limit(entries).toArrow()["vector"].to_pylist()
    if not first:
        return None
    books = np.array(first).reshape(len(first), parts, -1).swapaxes(0, 1).copy()
    for _ in range(rounds):
        totals = whole_vectors.summed(
            given.mapInArrow(lambda batches, books=books: _totals(batches, books, scale), "slot BIGINT, total BIGINT"),
            books.size + books.shape[0] * books.shape[1]).reshape(*books.shape[:2], -1)
        counts = totals[:, :, :1]
        books = np.where(counts > 0, totals[:, :, 1:] // np.maximum(counts, 1), books)
    return books


def compress(vectors: DataFrame, books: np.ndarray | None, id_column: str = "vec_id", vector_column: str = "embedding", *,
             scale: int = 256, whole_rows: bool = False) -> DataFrame:
    """The code of each vector, a byte for each part, and its ``error``, the squared distance to what the code stands for.

    Vectors that are null, have another length than the codebooks, or hold
    null, non-finite or very large components (over 16,384 at a scale of 256)
    have no code and are left out; so is every vector if there are no codebooks.
    Returns a row for each other input row with its id, and with ``whole_rows``
    the input row as the struct ``row``.
    """
    rows = given_rows(vectors, id_column, vector_column, whole_rows)
    schema = with_results(rows, code="binary", error="long")
    if books is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column)
    ship(whole_vectors, __name__)
    return rows.mapInArrow(lambda batches: _coded(batches, books, scale), schema).withColumnRenamed("id", id_column)
