"""Benchmark passages in training documents, found by winnowing.

A fingerprint is the smallest hash of ``GRAM`` consecutive words in a sliding
window of such grams. Equal passages of at least ``window`` words have equal
fingerprints, because each of their windows keeps the same minimum, so a join
of document and benchmark fingerprints finds every shared passage of that
length. Each hit is then extended word by word to both sides, and counts if the
shared run is long enough.

Benchmark items with fewer words are passages of their own length: all their
words form one gram, which is looked up at every word of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronopaie.executors import ship
from chronopaie.llm import members, text
from chronopaie.llm.members import marked_bits, may_hold
from chronopaie.llm.storage import Workspace

GRAM = 5

_HITS = "ARRAY<STRUCT<print: BIGINT, size: INT, at: INT, left: ARRAY<BIGINT>, right: ARRAY<BIGINT>>>"


def winnowed(grams: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash in each ``window`` consecutive grams (the last, if several are)."""
    if len(grams) < window:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, window)[:, ::-1]
    return np.unique(np.arange(len(views)) + window - 1 - views.argmin(1))


def _fingerprints(batches: Iterator[pa.RecordBatch], window: int, short: list[int], word_bytes: np.ndarray,
                  bitmap: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Word counts and fingerprints with the words around them; with ``bitmap``, those it may hold.

    Without it the rows are benchmark items: one with fewer words than a
    window gives its whole text as a gram.
    """
    around = window - GRAM
    for batch in batches:
        counts, ends, columns = [], [0], {name: [] for name in ("print", "size", "at")}
        lefts, rights = [], []
        for run in text.runs(batch.column(1)):
            found = text.words(run, word_bytes)
            for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True):
                hashes = found.hashes[a:b]
                grams = text.ngrams(hashes, GRAM)
                places = [(GRAM, grams, winnowed(grams, around + 1))]
                sizes = short if bitmap is not None else [len(hashes)] if 0 < len(hashes) < window else []
                for size in sizes:
                    whole = text.ngrams(hashes, size)
                    places.append((-size, whole, np.arange(len(whole))))
                for size, values, at in places:
                    if bitmap is not None and len(at):
                        at = at[may_hold(bitmap, values[at] + np.uint64(size < 0))]
                    for i in at.tolist():
                        columns["print"].append(int((values[i] + np.uint64(size < 0)).view(np.int64)))
                        columns["size"].append(size)
                        columns["at"].append(i)
                        reach = around if size > 0 else 0
                        lefts.append(hashes[max(0, i - reach):i][::-1].view(np.int64))
                        rights.append(hashes[i + abs(size):i + abs(size) + reach].view(np.int64))
                counts.append(len(hashes))
                ends.append(len(lefts))
        lists = [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, side)]), pa.int32()),
                                          pa.array(np.concatenate(side) if side else np.zeros(0, np.int64), pa.int64()))
                 for side in (lefts, rights)]
        hits = pa.StructArray.from_arrays(
            [pa.array(columns["print"], pa.int64()), pa.array(columns["size"], pa.int32()),
             pa.array(columns["at"], pa.int32()), *lists], names=["print", "size", "at", "left", "right"])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), hits)],
            names=["id", "n_words", "hits"])


def _shared(ours: str, theirs: str) -> Column:
    """How many words two lists have in common before they first differ."""
    same = F.zip_with(ours, theirs, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first_other = F.array_position(same, F.lit(False))
    return F.when(first_other == 0, F.size(same)).otherwise(first_other - 1)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text", *, window: int = 10,
                   word_bytes: np.ndarray = text.ALPHANUMERIC) -> DataFrame:
    """Words of each document that lie in a passage shared with a benchmark item.

    Words are lower-cased (A-Z) spans of ``word_bytes``. A passage is
    ``window`` consecutive words of an item, or all words of a shorter item; an
    item without words has none. ``window`` is at least 5.

    Returns a row per input row: the id, ``n_words``, ``n_hit`` (words inside
    any shared passage), ``items`` (sorted distinct ids, as strings, of the
    items it shares passages with) and ``spans`` (the merged stretches of hit
    words, as first word and word after the last). A document without words
    has zeros and empty lists. Rows that repeat an id share the hits of all of
    them, items with a null id count as the item ``null``, and other columns
    are ignored.
    """
    if window < GRAM:
        raise ValueError(f"a passage has at least {GRAM} words")
    ship(text, members, __name__)
    work = Workspace(documents.sparkSession, "contamination")
    items = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("null")).alias("id"),
                             F.col(item_text_column).alias("text"))
    prints = work.written(items.mapInArrow(
        lambda batches: _fingerprints(batches, window, [], word_bytes, None),
        f"id STRING, n_words BIGINT, hits {_HITS}").select("id", F.explode("hits").alias("hit")).select("id", "hit.*"),
        "benchmark-fingerprints")
    # passages that several items repeat are compared once
    passages = work.written(prints.groupBy("print", "size", "left", "right").agg(F.min("id").alias("passage"))
                            .withColumn("passage", F.xxhash64("print", "size", "left", "right")), "passages")
    item_passages = prints.select("id", F.xxhash64("print", "size", "left", "right").alias("passage")).distinct()
    short = sorted(-row["size"] for row in passages.filter("size < 0").select("size").distinct().collect())
    bitmap = documents.sparkSession.sparkContext.broadcast(marked_bits(passages, "print"))

    given = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    scanned = work.written(given.mapInArrow(
        lambda batches: _fingerprints(batches, window, short, word_bytes, bitmap.value),
        f"id {kind}, n_words BIGINT, hits {_HITS}"), "documents")

    theirs = passages.select("print", "size", F.col("left").alias("item_left"), F.col("right").alias("item_right"), "passage")
    extended = (
        scanned.select("id", F.explode("hits").alias("hit")).select("id", "hit.*").join(theirs, ["print", "size"])
        .withColumn("before", _shared("left", "item_left")).withColumn("after", _shared("right", "item_right"))
        .filter((F.col("size") < 0) | (F.col("before") + F.col("after") + F.col("size") >= window))
        .select("id", "passage", (F.col("at") - F.col("before")).cast("int").alias("first"),
                (F.col("at") + F.abs("size") + F.col("after")).cast("int").alias("last"))
    )
    extended = work.written(extended.distinct(), "shared-passages")
    found = (extended.select("id", "passage").distinct().join(item_passages.withColumnRenamed("id", "item"), "passage")
             .groupBy("id").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return (
        scanned.select("id", "n_words").join(_merged(extended), "id", "left").join(found, "id", "left")
        .select(F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                F.coalesce("spans", F.array().cast("array<struct<first:int,last:int>>")).alias("spans")))


def _merged(stretches: DataFrame) -> DataFrame:
    """Each document's stretches joined where they overlap or touch (``spans``), and their words (``n_hit``)."""
    in_order = Window.partitionBy("id").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = stretches.select("id", "first", "last").distinct().withColumn(
        "begins", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int")).withColumn(
        "span", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy("id", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return joined.groupBy("id").agg(F.sum((F.col("last") - F.col("first")).cast("bigint")).alias("n_hit"),
                                    F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans"))
