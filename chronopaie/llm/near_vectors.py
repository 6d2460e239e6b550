"""Near-duplicate embeddings by a pivot-permutation index.

Reference vectors (pivots) are drawn from the table, and each vector is
described by its ``NEAREST`` nearest pivots. Vectors at a small angle see
nearly the same pivots nearest. The index lists vectors under each pair of
their nearest pivots, so two vectors meet if they share two pivots or more;
their cosine in double precision decides.

The number of pivots grows with the square root of the table, and the number
of lists with its square, so lists stay short as the table grows. A long list is
cut into blocks, and each pair of blocks is its own piece of work. Many nearly
equal vectors have all their nearest pivots in common and would meet in each of
their lists; such a cell has blocks of its own, which are compared with each
other in one list only. Pieces return sums and a spanning forest, never the
pairs they compared.

For random 64-dimensional vectors, of pairs at a cosine of exactly 0.95 the
index retrieves 99 % with 256 pivots and 97 % with 4096, and more above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronopaie.executors import ship
from chronopaie.llm import blocks, text
from chronopaie.llm.components import connected_components
from chronopaie.llm.storage import Workspace

NEAREST = 6
FEWEST_PIVOTS, MOST_PIVOTS = 128, 32_768
BLOCK = 512
#: Cells with blocks of their own, at most: those with the most vectors.
MOST_CELLS = 65_536


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column without nulls, all of one length, as unit vectors."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.sqrt((values * values).sum(1, keepdims=True))


def _usable(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[pa.RecordBatch]:
    """Ids, vectors and digests of the vectors that have a direction."""
    for batch in batches:
        ids, vectors = batch.columns
        batch = batch.filter(pc.and_(pc.is_valid(ids), pc.equal(pc.fill_null(pc.list_value_length(vectors), -1),
                                                                 dimensions)))
        values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), dimensions)
        good = np.isfinite(values).all(1) & (values != 0).any(1)
        batch, values = batch.filter(pa.array(good)), values[good] + 0.0
        digests = [hashlib.blake2b(row.tobytes(), digest_size=16).digest() for row in values]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.binary())],
                                         names=["id", "vector", "digest"])


def _pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """About the square root of ``count`` vectors that aren't close to each other."""
    wanted = int(min(MOST_PIVOTS, max(FEWEST_PIVOTS, count ** 0.5)))
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(2 * wanted).select("vector").toArrow()["vector"]
    candidates = _matrix(sample.combine_chunks())
    chosen = np.empty((wanted, candidates.shape[1]))
    found = 0
    for row in candidates:
        if found < wanted and not (chosen[:found] @ row > 0.8).any():
            chosen[found] = row
            found += 1
    return chosen[:found]


def _nearest(unit: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each vector's nearest pivots, by number."""
    near = np.empty((len(unit), NEAREST), np.int32)
    for at in range(0, len(unit), 2048):
        near[at:at + 2048] = np.argpartition(-(unit[at:at + 2048] @ pivots.T), NEAREST, 1)[:, :NEAREST]
    return np.sort(near, 1)


_LOW, _HIGH = np.triu_indices(NEAREST, 1)


def _lists_of(near: np.ndarray) -> np.ndarray:
    """Numbers of the lists that hold each vector, one for each pair of its nearest pivots."""
    low, high = near[:, _LOW].astype(np.int64), near[:, _HIGH].astype(np.int64)
    return high * (high - 1) // 2 + low


def _cells_of(near: np.ndarray) -> np.ndarray:
    """A hash of each vector's nearest pivots."""
    cells = np.zeros(len(near), np.uint64)
    for column in near.T:
        cells = text.mixed(cells + column.astype(np.uint64) + np.uint64(1))
    return cells.view(np.int64)


def _counted(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Vectors by list, and by cell with its pivots."""
    for batch in batches:
        if len(batch):
            near = _nearest(_matrix(batch.column(0)), pivots)
            lists, members = np.unique(_lists_of(near), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(lists), pa.nulls(len(lists), pa.binary()), pa.array(members)],
                                             names=["list", "cell", "members"])
            cells, first, members = np.unique(_cells_of(near), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array([near[i].tobytes() for i in first], pa.binary()),
                                              pa.array(members)], names=["list", "cell", "members"])


class Blocks(NamedTuple):
    """How long lists are cut; lists that aren't in ``lists`` (sorted) are one block.

    The first ``light`` blocks of a list hold its vectors at random, the others up to ``total`` belong to its large
    cells. Cell ``i`` of ``cells`` (sorted hashes, with pivots ``near``) has ``sizes[i]`` blocks, from ``firsts[i, k]`` on in
    the ``k``-th list of its vectors.
    """

    lists: np.ndarray
    light: np.ndarray
    total: np.ndarray
    cells: np.ndarray
    near: np.ndarray
    sizes: np.ndarray
    firsts: np.ndarray


def _cut(lists: np.ndarray, members: np.ndarray, cells: np.ndarray, near: np.ndarray, held: np.ndarray) -> Blocks:
    """Blocks for long lists with so many ``members``, and for large cells that hold so many of them."""
    order = np.argsort(lists)
    lists, light = lists[order], members[order].copy()
    order = np.argsort(cells)
    cells, near, held = cells[order], near[order], held[order]
    sizes = -(-held // BLOCK)
    places = np.searchsorted(lists, _lists_of(near)) if len(cells) else np.zeros((0, len(_LOW)), np.int64)
    np.subtract.at(light, places, held[:, None])
    light = np.maximum(-(-light // BLOCK), 1)
    firsts, total = np.zeros_like(places), light.copy()
    for i, own in enumerate(places):
        firsts[i] = total[own]
        total[own] += sizes[i]
    return Blocks(lists, light, total, cells, near, sizes, firsts)


def _blocks_of(ids: np.ndarray, near: np.ndarray, lists: np.ndarray, cut: Blocks) -> tuple[np.ndarray, ...]:
    """For each vector and list: its own block, how many there are, and the first and number of those it skips."""
    place = np.minimum(np.searchsorted(cut.lists, lists), max(len(cut.lists) - 1, 0))
    long = cut.lists[place] == lists if len(cut.lists) else np.zeros(lists.shape, bool)
    light, total = (np.where(long, x[place] if len(x) else 1, 1) for x in (cut.light, cut.total))
    draw = text.mixed(ids.view(np.uint64))[:, None]
    block = (draw % light.astype(np.uint64)).astype(np.int64)
    skipped, skips = np.zeros_like(lists), np.zeros_like(lists)
    if len(cut.cells):
        hashes = _cells_of(near)
        cell = np.minimum(np.searchsorted(cut.cells, hashes), len(cut.cells) - 1)
        large = np.flatnonzero((cut.cells[cell] == hashes) & (cut.near[cell] == near).all(1))
        cell = cell[large]
        skipped[large] = cut.firsts[cell]
        block[large] = cut.firsts[cell] + (draw[large] % cut.sizes[cell, None].astype(np.uint64)).astype(np.int64)
        # the first list is that of the two smallest pivots, where the cell's own pairs count
        skips[large, 1:] = cut.sizes[cell, None]
    return block, total, skipped, skips


def _entries(batches: Iterator[pa.RecordBatch], pivots: np.ndarray | None, cut: Blocks | int) -> Iterator[pa.RecordBatch]:
    """A row for each vector, list and pair of blocks that it takes part in; without pivots, of one list in ``cut`` blocks."""
    for whole in batches:
        for at in range(0, len(whole), 1000):
            batch = whole.slice(at, 1000)
            ids = batch.column(0).to_numpy()
            if pivots is None:
                near, lists = np.zeros((len(batch), 0), np.int32), np.zeros((len(batch), 1), np.int64)
                block = (text.mixed(ids.view(np.uint64)) % np.uint64(cut)).astype(np.int64)
                total, skipped, skips = np.full(len(batch), cut), np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            else:
                near = _nearest(_matrix(batch.column(2)), pivots)
                lists = _lists_of(near)
                block, total, skipped, skips = (x.ravel() for x in _blocks_of(ids, near, lists, cut))
            row, own = np.repeat(np.arange(len(batch)), lists.shape[1]), lists.ravel()
            cuts = total - skips
            entry = np.repeat(np.arange(len(row)), cuts)
            other = np.arange(len(entry)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            other = (other + np.where(other >= skipped[entry], skips[entry], 0)).astype(np.int32)
            block = block.astype(np.int32)
            row, own, block = row[entry], own[entry], block[entry]
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), pa.array(np.minimum(block, other)), pa.array(np.maximum(block, other)), pa.array(block),
                 *(c.take(pa.array(row)) for c in batch.columns),
                 pa.array([near[i].tobytes() for i in range(len(batch))], pa.binary()).take(pa.array(row))],
                names=["list", "low", "high", "block", "id", "copies", "vector", "near"])


def _linked(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links that each piece adds to a vector's count, and a smaller vector that it connects it to."""
    for piece in blocks.pieces(batches, 3):
        if len(piece) < 2:
            continue
        ids = piece.column(4).to_numpy()
        unit = _matrix(piece.column(6))
        a, b = np.nonzero(np.triu(unit @ unit.T >= least, 1))
        low, high = piece.column(1)[0].as_py(), piece.column(2)[0].as_py()
        if low != high:
            block = piece.column(3).to_numpy()
            across = block[a] != block[b]
            a, b = a[across], b[across]
        near = np.frombuffer(b"".join(piece.column(7).to_pylist()), np.int32).reshape(len(piece), -1)
        if near.shape[1] and len(a):
            # a pair counts in the list of the two smallest pivots that it shares
            number = piece.column(0)[0].as_py()
            top = int((1 + (1 + 8 * number) ** 0.5) // 2)
            first = np.concatenate([
                ((near[x][:, :, None] == near[y][:, None, :]).any(2) & (near[x] <= top)).sum(1) == 2
                for x, y in ((a[i:i + 100_000], b[i:i + 100_000]) for i in range(0, len(a), 100_000))])
            a, b = a[first], b[first]
        if not len(a):
            continue
        copies = piece.column(5).to_numpy()
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        order = np.argsort(ids)
        rank = np.empty(len(ids), np.int64)
        rank[order] = np.arange(len(ids))
        x, y, root = rank[a], rank[b], np.arange(len(ids))
        while True:
            before = root.copy()
            np.minimum.at(root, x, root[y])
            np.minimum.at(root, y, root[x])
            root = root[root]
            if (root == before).all():
                break
        some = links > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(ids[order[root[rank]]][some])],
            names=["id", "links", "root"])


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", *,
                           least_cosine: float = 0.95) -> DataFrame:
    """Links and component of each vector among those at a cosine of ``least_cosine`` or more.

    Vectors that are null, empty or zero, or hold null or non-finite components
    link with nothing, and only vectors of one length are compared. Equal
    vectors are compared once and counted as often as they occur.

    Returns a row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable by links, itself
    included) and ``kept`` (whether that is its own). Ids are integers; rows
    with a null id link with nothing and aren't kept. Rows that repeat an id
    count as vectors of their own. Other columns are ignored.
    """
    ship(blocks, text, __name__)
    work = Workspace(vectors.sparkSession, "near-vectors")
    given = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector"))
    kind = given.schema["vector"].dataType.simpleString()
    whole = given.withColumn("vector", F.when(~F.exists("vector", lambda x: x.isNull()), F.col("vector")))
    # tables hold one length, or a few if they come from several models
    lengths = sorted(row[0] for row in whole.select(F.size("vector")).distinct().collect() if row[0] is not None and row[0] > 0)
    placed = given.select("id", F.col("id").alias("component"), F.lit(0).cast("bigint").alias("links")).limit(0)
    for dimensions in lengths:
        placed = placed.unionByName(_placed(whole, dimensions, least_cosine, kind, work))
    component = F.coalesce("component", "id")
    return given.select("id").join(placed.dropDuplicates(["id"]), "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"))


def _placed(vectors: DataFrame, dimensions: int, least: float, kind: str, work: Workspace) -> DataFrame:
    """Component and links of the usable vectors of one length."""
    usable = work.written(vectors.mapInArrow(
        lambda batches: _usable(batches, dimensions), f"id BIGINT, vector {kind}, digest BINARY"), "usable")
    classes = work.written(usable.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "classes")
    distinct = work.written(usable.join(classes, ["digest", "id"]).dropDuplicates(["digest"])
                            .select("id", "copies", "vector"), "distinct")
    links = work.written(_links(distinct, least, kind), "links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")), work)
    placed = work.written(
        classes.join(counts, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left").select(
            "digest", F.coalesce("root", "id").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "placed")
    return usable.select("id", "digest").join(placed, "digest").select("id", "component", "links")


def _links(distinct: DataFrame, least: float, kind: str) -> DataFrame:
    """Rows ``(id, links, root)`` of the pieces of all lists."""
    count = distinct.count()
    pivots = _pivots(distinct, count) if count > BLOCK else None
    if pivots is not None and len(pivots) > NEAREST:
        members = distinct.select("vector").mapInArrow(
            lambda batches: _counted(batches, pivots), "list BIGINT, cell BINARY, members BIGINT"
        ).groupBy("list", "cell").agg(F.sum("members").alias("members")).filter(F.col("members") > BLOCK)
        # at most one row for each list and so many cells come back, and only long ones
        lists = members.filter("cell IS NULL").toArrow()
        cells = members.filter("cell IS NOT NULL").orderBy(F.desc("members"), "list").limit(MOST_CELLS).toArrow()
        near = np.frombuffer(b"".join(cells["cell"].to_pylist()), np.int32).reshape(-1, NEAREST)
        cut = _cut(lists["list"].to_numpy(), lists["members"].to_numpy(), cells["list"].to_numpy(), near, cells["members"].to_numpy())
    else:
        pivots, cut = None, max(1, -(-count // BLOCK))
    entries = distinct.mapInArrow(
        lambda batches: _entries(batches, pivots, cut),
        f"list BIGINT, low INT, high INT, block INT, id BIGINT, copies BIGINT, vector {kind}, near BINARY")
    return (entries.repartition("list", "low", "high").sortWithinPartitions("list", "low", "high")
            .mapInArrow(lambda batches: _linked(batches, least), "id BIGINT, links BIGINT, root BIGINT"))
