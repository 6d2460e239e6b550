"""Near-duplicate texts by bottom-k sketches of word shingles.

One hash function orders all shingles, and each text keeps its ``SKETCH``
smallest hashes. Inverted lists of the retained hashes bring together texts
that may be alike, the sketches of a pair estimate its similarity over their
union, and the whole shingle sets decide.

Two texts alike enough to link share many retained hashes, so they also share
one among the rarest few of each text (the rest of a sketch could not hold
that many). Only those few are listed. A passage that a great part of the
corpus repeats is therefore never what brings two texts together, unless they
have little else.

Texts with equal shingle sets are one class from the start. In a short list
all pairs are compared. In a long one every member is compared with a hub, the
member whose hashes are the most common and which is thus nearest to what the
list shares. Members that this leaves outside the hub's component are compared
with all others of that hub, on whole shingle sets and in blocks of bounded
size, and only links leave a block.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronopaie.executors import ship
from chronopaie.llm import blocks, members, text
from chronopaie.llm.components import connected_components
from chronopaie.llm.members import marked_bits, may_hold
from chronopaie.llm.storage import Workspace

SKETCH = 32
#: Lists of up to this many texts are compared pair by pair.
SHORT_LIST = 16
#: Texts on either side of a block of comparisons.
BLOCK = 256


def least_overlap(percent: int, sketch: int = SKETCH) -> int:
    """Retained hashes that two linked texts share, at the least.

    Each of the ``sketch`` smallest hashes of the union is shared with the
    probability of the similarity; four and a half standard deviations below
    the mean leave out about one link in a hundred thousand that lies exactly
    on the threshold, and fewer above it.
    """
    share = percent / 100
    return max(1, math.floor(share * sketch - 4.5 * math.sqrt(sketch * share * (1 - share))))


def _sketched(batches: Iterator[pa.RecordBatch], size: int, word_bytes: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, sketches = [], [], []
        for run in text.runs(batch.column(1)):
            found = text.words(run, word_bytes)
            for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True):
                own = text.shingles(found.hashes[a:b], size)
                counts.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                sketches.append(own[:SKETCH].view(np.int64))
        ends = np.cumsum([0, *map(len, sketches)])
        values = np.concatenate(sketches) if sketches else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))],
            names=["id", "n_shingles", "digest", "sketch"])


def _verified(batches: Iterator[pa.RecordBatch], size: int, percent: int,
              word_bytes: np.ndarray) -> Iterator[pa.RecordBatch]:
    def sets(column: pa.Array) -> Iterator[np.ndarray]:
        for run in text.runs(column):
            found = text.words(run, word_bytes)
            for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True):
                yield text.shingles(found.hashes[a:b], size)

    for batch in batches:
        linked = []
        for a, b in zip(sets(batch.column(2)), sets(batch.column(3)), strict=True):
            shared = len(a) + len(b) - len(np.union1d(a, b))
            linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
        yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _listed(sketches: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Inverted lists of each text's rarest retained hashes, with how many ``texts`` retain the hash."""
    values = sketches.select("id", F.explode("sketch").alias("value"))
    shared = work.written(values.groupBy("value").agg(F.count("*").alias("texts")).filter("texts > 1"), "shared-values")
    # a set so small that its union with any match fits a sketch is compared exactly
    needed = F.when(F.col("n_shingles") * 100 <= SKETCH * percent,
                    F.ceil(F.col("n_shingles") * percent / 100)).otherwise(least_overlap(percent))
    return (
        values.join(shared, "value")
        .groupBy("id").agg(F.sum("texts").alias("commonness"), F.array_sort(F.collect_list(F.struct("texts", "value"))).alias("common"))
        .join(sketches.select("id", "n_shingles", F.size("sketch").alias("kept")), "id")
        # values of one text only come first in the order of rarity and take up their places
        .withColumn("places", F.col("kept") - needed + 1 - (F.col("kept") - F.size("common")))
        .filter("places > 0")
        .select("id", "n_shingles", "commonness", F.explode(F.slice("common", 1, F.col("places").cast("int"))).alias("entry"))
        .select("entry.*", "id", "n_shingles", "commonness")
    )


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs that their sketches say may link."""
    def side(name: str) -> DataFrame:
        return sketches.select(F.col("id").alias(name), F.col("sketch").alias(f"sketch_{name}"))

    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .filter(shared >= F.least(F.lit(least_overlap(percent)), F.ceil(F.size(union) * percent / 100)))
        .select("a", "b"))


def _links(likely: DataFrame, texts: DataFrame, size: int, percent: int, word_bytes: np.ndarray) -> DataFrame:
    """Pairs whose whole shingle sets are alike enough."""
    first, second = (texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return likely.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        lambda batches: _verified(batches, size, percent, word_bytes), "a BIGINT, b BIGINT")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                    shingle_words: int = 5, percent: int = 80,
                    word_bytes: np.ndarray = text.NON_SPACE) -> DataFrame:
    """Component of near-duplicates that each document belongs to.

    Words are lower-cased (A-Z) spans of ``word_bytes``. Two documents link
    when their sets of distinct ``shingle_words``-word shingles share
    ``percent`` of their union. A document with fewer words has its whole
    sequence as the only shingle; one without words (null, empty or blank
    text) has an empty set and links with nothing.

    Returns a row per input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable by links, itself included) and ``kept`` (whether
    that is its own). Ids are integers; rows that repeat an id with the same
    text get equal results, and rows with a null id get a null component and
    aren't kept. Columns other than the two named are ignored.
    """
    ship(blocks, text, members, __name__)
    work = Workspace(documents.sparkSession, "near-text")
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    sets = work.written(texts.mapInArrow(
        lambda batches: _sketched(batches, shingle_words, word_bytes),
        "id BIGINT, n_shingles BIGINT, digest BINARY, sketch ARRAY<BIGINT>"), "sets")

    sketches = work.written(
        sets.filter("digest IS NOT NULL AND id IS NOT NULL").groupBy("digest")
        .agg(F.min(F.struct("id", "n_shingles", "sketch")).alias("first")).select("digest", "first.*"), "classes")
    roots = _components(sketches, texts, shingle_words, percent, word_bytes, work)

    placed = sketches.select("digest", F.col("id").alias("node")).join(roots, "node", "left")
    found = placed.select("digest", F.coalesce("root", "node").alias("component"))
    return sets.join(found, "digest", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(False)).alias("kept"))


def _among(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Texts that may have one of ``ids``, picked without a shuffle; a few others pass too."""
    bitmap = texts.sparkSession.sparkContext.broadcast(marked_bits(ids, "id"))

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(bitmap.value, batch.column(0).to_numpy())))

    return texts.mapInArrow(picked, "id BIGINT, text STRING")


def _compared(batches: Iterator[pa.RecordBatch], size: int, percent: int,
              word_bytes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Links between the outside texts of each block and all of its texts, in different components."""
    for piece in blocks.pieces(batches, 3):
        sets = []
        for run in text.runs(piece.column(7)):
            found = text.words(run, word_bytes)
            sets += [text.shingles(found.hashes[a:b], size) for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)]
        outside = piece.column(3).to_numpy(zero_copy_only=False)
        left, right = np.flatnonzero(outside), np.flatnonzero(~outside)
        if not len(left) or not len(right):
            continue
        counts = piece.column(6).to_numpy()
        owner = np.repeat(np.arange(len(sets)), [len(own) for own in sets])
        _, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        several = times[number] > 1
        owner, number = owner[several], np.unique(number[several], return_inverse=True)[1]
        order = np.argsort(number, kind="stable")
        owner, number = owner[order], number[order]
        shared = np.zeros((len(left), len(right)), np.float32)
        for first in range(0, number[-1] + 1 if len(number) else 0, 4096):
            part = slice(*np.searchsorted(number, (first, first + 4096)))
            has = np.zeros((len(sets), 4096), np.float32)
            has[owner[part], number[part] - first] = 1
            shared += has[left] @ has[right].T
        roots, ids = piece.column(5).to_numpy(), piece.column(4).to_numpy()
        alike = (100 * shared >= percent * (counts[left][:, None] + counts[right] - shared)) & (
            roots[left][:, None] != roots[right])
        a, b = np.nonzero(alike)
        yield pa.RecordBatch.from_arrays([pa.array(ids[left[a]]), pa.array(ids[right[b]])], names=["a", "b"])


def _rest(placed: DataFrame, texts: DataFrame, size: int, percent: int, word_bytes: np.ndarray,
          work: Workspace) -> DataFrame:
    """Links of members of long lists that are outside the component of their hub."""
    crowd = work.written(placed.groupBy("hub", "id").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("root").alias("root"),
        F.first(F.col("root") != F.col("hub_root")).alias("outside")), "crowds")
    sizes = work.written(
        crowd.groupBy("hub").agg(F.count("*").alias("all"), F.count_if("outside").alias("out")).filter("out > 0")
        .select("hub", F.ceil(F.col("all") / BLOCK).cast("int").alias("all"), F.ceil(F.col("out") / BLOCK).cast("int").alias("out")),
        "crowd-sizes")
    crowd = crowd.join(sizes, "hub")
    block = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["hub", "low", "high", "left", "id", "root", "n_shingles"]
    outside = crowd.filter("outside").withColumn("low", block("out")).withColumn("high", every("all")).withColumn("left", F.lit(True))
    others = crowd.withColumn("high", block("all")).withColumn("low", every("out")).withColumn("left", F.lit(False))
    rows = work.written(outside.select(*columns).unionByName(others.select(*columns)), "blocks")
    return work.written(
        rows.join(texts, "id").select(*columns, "text").repartition("hub", "low", "high")
        .sortWithinPartitions("hub", "low", "high")
        .mapInArrow(lambda batches: _compared(batches, size, percent, word_bytes), "a BIGINT, b BIGINT"), "links-of-the-rest")


def _components(sketches: DataFrame, texts: DataFrame, size: int, percent: int,
                word_bytes: np.ndarray, work: Workspace) -> DataFrame:
    """Roots of all documents that link with a smaller one."""
    lists = work.written(_listed(sketches, percent, work), "lists")
    short, long = lists.filter(F.col("texts") <= SHORT_LIST), lists.filter(F.col("texts") > SHORT_LIST)
    hubs = work.written(long.groupBy("value").agg(
        F.max(F.struct("commonness", (-F.col("id")).alias("first"), "n_shingles")).alias("hub")
    ).select("value", (-F.col("hub.first")).alias("b"), F.col("hub.n_shingles").alias("n_b")), "hubs")

    one = F.col("id").alias("a"), F.col("n_shingles").alias("n_a")
    other = F.col("id").alias("b"), F.col("n_shingles").alias("n_b")
    pairs = (
        short.select("value", *one).join(short.select("value", *other), "value").filter("a < b")
        .unionByName(long.select("value", *one).join(hubs, "value").filter("a <> b"))
        .filter(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    likely = work.written(_likely(pairs, sketches, percent), "likely-pairs")
    compared = likely.select(F.explode(F.array("a", "b")).alias("id")).unionByName(long.select("id"))
    texts = work.written(_among(texts.filter("id IS NOT NULL"), compared), "compared-texts")
    roots = connected_components(_links(likely, texts, size, percent, word_bytes), work)

    root_of = lambda node, name: roots.select(F.col("node").alias(node), F.col("root").alias(name))
    placed = (
        long.join(hubs.select("value", F.col("b").alias("hub")), "value").join(root_of("id", "root"), "id", "left")
        .join(root_of("hub", "hub_root"), "hub", "left")
        .withColumn("root", F.coalesce("root", "id")).withColumn("hub_root", F.coalesce("hub_root", "hub")))
    more = _rest(placed, texts, size, percent, word_bytes, work)
    if more.isEmpty():
        return roots
    return connected_components(more.unionByName(roots.toDF("a", "b")), work)
