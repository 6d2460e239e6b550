"""Exact copies of texts by Grace hash deduplication.

Texts are equal if they are the same once A-Z are lower-cased. They are dealt
into buckets by a hash of their content, so that equal texts meet, and each
bucket is one task with one table of the texts it has met: a Python dict, which
is an open-addressing hash table and compares complete texts. A bucket whose
table is full passes on the texts that the table doesn't hold. These are
written out, dealt anew by another hash and matched in the next turn, until
none are left; every turn settles a full table in each bucket, so it ends.

Copies take no room in a table. Those within one Arrow batch are joined before
anything is shuffled, so a text that makes up a third of all rows arrives as a
few rows; the batches' groups, not their members, are what the buckets see.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronopaie.executors import ship
from chronopaie.llm import text
from chronopaie.llm.storage import Workspace

#: Bytes of distinct texts that one bucket's table holds.
TABLE_BYTES = 64 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_NO_ID = np.iinfo(np.int64).min

_GROUP = "first BIGINT, last_id BIGINT, last_row BIGINT, copies BIGINT"
_FOUND = f"{_GROUP}, size BIGINT, digest BINARY, text BINARY"


def _last_of_each(group: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each group number, the place of its largest id, the later row if ids are equal."""
    order = np.lexsort((rows, ids, group))
    return order[np.append(group[order][1:] != group[order][:-1], True)] if len(order) else order


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row with the first row of its batch that has the same text; that one carries the text and the group's totals."""
    for batch in batches:
        for run in text.runs(batch.column(2), run_bytes=16 << 20):
            own = batch.slice(run.first, run.last - run.first)
            rows = own.column(0).to_numpy()
            ids = own.column(1).fill_null(_NO_ID).to_numpy()
            data, bounds = _LOWER[run.data].tobytes(), run.bounds.tolist()
            table: dict[bytes, int] = {}
            group = np.array([table.setdefault(data[a:b], len(table)) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
            _, first = np.unique(group, return_index=True)
            last = _last_of_each(group, ids, rows)
            digests = [hashlib.sha256(value).digest() for value in table]

            def on_first(values: list | np.ndarray, kind: pa.DataType) -> pa.Array:
                """``values`` of the groups on their first rows, null elsewhere."""
                place = np.full(len(rows), -1)
                place[first] = np.arange(len(first))
                return pa.array(values, kind).take(pa.array(place, mask=place < 0))

            yield pa.RecordBatch.from_arrays(
                [own.column(0), own.column(1), pa.array(rows[first][group]), on_first(ids[last], pa.int64()),
                 on_first(rows[last], pa.int64()), on_first(np.bincount(group), pa.int64()),
                 on_first([len(value) for value in table], pa.int64()), pa.array(digests, pa.binary()).take(pa.array(group)),
                 on_first(list(table), pa.binary())],
                names=["row", "id", "first", "last_id", "last_row", "copies", "size", "digest", "text"])


def _matched(batches: Iterator[pa.RecordBatch], table_bytes: int) -> Iterator[pa.RecordBatch]:
    """Totals over equal texts for each row of a bucket, and the rows whose texts its table has no room for."""
    table: dict[bytes, int] = {}
    held, places, settled, schema = 0, [], [], None
    for batch in batches:
        schema = batch.schema
        own = np.empty(len(batch), np.int64)
        for i, value in enumerate(batch.column(6).to_pylist()):
            place = table.get(value, -1)
            if place < 0 and (held < table_bytes or not table):
                place = table[value] = len(table)
                held += len(value) + 100
            own[i] = place
        yield batch.filter(pa.array(own < 0))
        settled.append(np.stack([batch.column(k).to_numpy() for k in range(4)])[:, own >= 0])
        places.append(own[own >= 0])
    if not table:
        return
    group, (first, ids, rows, copies) = np.concatenate(places), np.concatenate(settled, 1)
    last = _last_of_each(group, ids, rows)
    totals = np.zeros(len(table), np.int64)
    np.add.at(totals, group, copies)
    none = [pa.nulls(len(first), schema.field(k).type) for k in (4, 5, 6)]
    yield pa.RecordBatch.from_arrays(
        [pa.array(first), pa.array(ids[last][group]), pa.array(rows[last][group]), pa.array(totals[group]), *none],
        schema=schema)


def exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                 table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Groups of equal texts, and the row of each that stays: the one with the largest id.

    A null text counts as an empty one. Ids are integers; a null id is smaller
    than any other, and of rows that repeat an id with the same text one stays.

    Returns a row per input row: the id, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept`` and ``digest`` (SHA-256 of the lower-cased
    text in UTF-8, by which later tables can be compared with this one). Other
    columns are ignored.
    """
    ship(text, __name__)
    spark = documents.sparkSession
    work = Workspace(spark, "exact-copies")
    joined = work.written(documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("bigint").alias("id"),
        F.col(text_column).alias("text")).mapInArrow(_joined, f"row BIGINT, id BIGINT, {_FOUND}"), "joined")
    columns = ["first", "last_id", "last_row", "copies", "size", "digest", "text"]
    left, groups = joined.filter("size IS NOT NULL").select(*columns), []
    while (size := left.agg(F.sum("size")).first()[0]) is not None:
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // table_bytes))
        dealt = left.repartition(buckets, F.xxhash64("digest", F.lit(len(groups))))
        found = work.written(dealt.mapInArrow(lambda batches: _matched(batches, table_bytes), _FOUND), "matched")
        groups.append(found.filter("size IS NULL").select(*columns[:4]))
        left = found.filter("size IS NOT NULL")
    settled = reduce(DataFrame.unionByName, groups, joined.limit(0).select(*columns[:4]))
    return joined.select("row", "id", "first", "digest").join(settled, "first").select(
        F.col("id").alias(id_column), F.when(F.col("last_id") != _NO_ID, F.col("last_id")).alias("keep_id"),
        F.col("copies").alias("group_size"), (F.col("row") == F.col("last_row")).alias("kept"), "digest")
