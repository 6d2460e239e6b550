"""Landed timesheet workbooks as a table of typed time entries.

Spark has no spreadsheet source, so the files (as read by the ``binaryFile``
source, or stored as ``path, modified, content`` rows) are decoded on the
executors with ``mapInArrow``: Arrow batches of files in, Arrow batches of entries
out, with the file's path and row number kept as lineage. A workbook cannot be
split, so parallelism is by file: the tasks of the files table (or of the
``binaryFile`` source) decode their files side by side, and each decoded
table is best written once and read from then on. Memory per task is bounded
by one Arrow input batch of files (``spark.sql.execution.arrow.maxRecordsPerBatch``
files; lower it for very large workbooks) plus one output batch of rows.

A file that cannot be read yields a single row with its ``erreur`` and no
entry, so one bad file never stops a load and is never silently lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from chronopaie.executors import ship
from chronopaie.sources import xlsx

# Columns read from a workbook, by header name, and how each is typed.
ENTRY_COLUMNS = {
    "id_employe": "long",
    "date": "date",
    "id_chantier": "text",
    "nb_heure": "double",
    "chauffeur": "long",
    "trajet": "long",
    "transport": "long",
    "commentaire": "text",
}

DECODED_SCHEMA = StructType([
    StructField("source_file", StringType(), False),
    StructField("source_row", LongType(), True),
    StructField("id_employe", LongType(), True),
    StructField("date", DateType(), True),
    StructField("id_chantier", StringType(), True),
    StructField("nb_heure", DoubleType(), True),
    StructField("chauffeur", LongType(), True),
    StructField("trajet", LongType(), True),
    StructField("transport", LongType(), True),
    StructField("commentaire", StringType(), True),
    StructField("loaded_at", TimestampType(), True),
    StructField("defauts", StringType(), True),
    StructField("erreur", StringType(), True),
])

_ARROW_SCHEMA = pa.schema([
    ("source_file", pa.string()),
    ("source_row", pa.int64()),
    ("id_employe", pa.int64()),
    ("date", pa.date32()),
    ("id_chantier", pa.string()),
    ("nb_heure", pa.float64()),
    ("chauffeur", pa.int64()),
    ("trajet", pa.int64()),
    ("transport", pa.int64()),
    ("commentaire", pa.string()),
    ("loaded_at", pa.timestamp("us", tz="UTC")),
    ("defauts", pa.string()),
    ("erreur", pa.string()),
])


def _typed(kind: str, value: object, date1904: bool) -> tuple[object, bool]:
    if kind == "long":
        return xlsx.to_long(value)
    if kind == "double":
        return xlsx.to_double(value)
    if kind == "date":
        return xlsx.to_date(value, date1904)
    return xlsx.to_text(value)


def decode_file(path: str, content: bytes | None, loaded_at: object = None) -> list[dict]:
    """Entry rows of one workbook, or one error row if it cannot be read."""
    try:
        if content is None:
            raise xlsx.UnreadableWorkbook("no content")
        rows, date1904 = xlsx.read_cells(content)
        if not rows:
            raise xlsx.UnreadableWorkbook("empty sheet")
        _, header = rows[0]
        positions = {str(name).strip().lower(): col for col, name in header.items()}
        if "id_employe" not in positions or "date" not in positions:
            raise xlsx.UnreadableWorkbook("header lacks id_employe or date")
    except xlsx.UnreadableWorkbook as err:
        return [{"source_file": path, "loaded_at": loaded_at, "erreur": str(err)}]
    out = []
    for number, cells in rows[1:]:
        record: dict = {"source_file": path, "source_row": number, "loaded_at": loaded_at}
        problems = []
        for name, kind in ENTRY_COLUMNS.items():
            col = positions.get(name)
            if col is None or col not in cells:
                record[name] = None
                continue
            value, bad = _typed(kind, cells[col], date1904)
            record[name] = value
            if bad:
                problems.append(name)
        record["defauts"] = ",".join(problems) if problems else None
        out.append(record)
    return out


# Decoded rows per output Arrow batch; an input batch of many files never
# turns into one large output batch.
OUTPUT_BATCH_ROWS = 8192


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode file by file; only one file's bytes are turned into a Python object at a time."""
    records: list[dict] = []
    for batch in batches:
        paths, contents, landed = (batch.column(c) for c in ("path", "content", "loaded_at"))
        for i in range(batch.num_rows):
            records.extend(decode_file(paths[i].as_py(), contents[i].as_py(), landed[i].as_py()))
            if len(records) >= OUTPUT_BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(records, schema=_ARROW_SCHEMA)
                records = []
    if records:
        yield pa.RecordBatch.from_pylist(records, schema=_ARROW_SCHEMA)


def dealt_files(files: DataFrame) -> DataFrame:
    """Files dealt out by path, so that a table in few splits still keeps every core busy."""
    spark = files.sparkSession
    return files.repartition(max(spark.sparkContext.defaultParallelism,
                                 int(spark.conf.get("spark.sql.shuffle.partitions"))), "path")


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode a table of workbook files into entry rows plus one row per unreadable file.

    ``files`` needs ``path`` and ``content``, and a landing time in
    ``modified`` or ``modificationTime`` (the ``binaryFile`` source's name),
    which becomes ``loaded_at``. ``source_row`` is the sheet row number, the
    header being row 1. ``defauts`` lists columns whose cell held something
    of the wrong type (stored as NULL); ``erreur`` is set on the row of a file
    that cannot be read, whose other entry columns are NULL.
    """
    ship(xlsx, __name__)
    landed = "modified" if "modified" in files.columns else "modificationTime"
    inputs = files.select("path", "content", F.col(landed).cast("timestamp").alias("loaded_at"))
    return dealt_files(inputs).mapInArrow(_decode_batches, DECODED_SCHEMA)


def decoded_entries(decoded: DataFrame) -> DataFrame:
    """The entry rows of ``decode_workbooks``, without unreadable-file rows."""
    return decoded.where(F.col("erreur").isNull()).drop("erreur")


def unreadable_files(decoded: DataFrame) -> DataFrame:
    """One row per file that could not be read: ``source_file, loaded_at, erreur``."""
    return decoded.where(F.col("erreur").isNotNull()).select("source_file", "loaded_at", "erreur")


EXPECTED_HEADINGS = [name for name in ENTRY_COLUMNS if name != "commentaire"]
FORMAT_SCHEMA = ("path STRING, lisible BOOLEAN, manquantes ARRAY<STRING>, en_trop ARRAY<STRING>, lignes BIGINT")


def file_format(content: bytes | None) -> dict:
    """Whether a workbook can be read, and how its headings differ from those expected."""
    try:
        if content is None:
            raise xlsx.UnreadableWorkbook("no content")
        rows, _ = xlsx.sheet_rows(content, check_all=True)
    except xlsx.UnreadableWorkbook:
        return {"lisible": False}
    headings = {xlsx.to_text(value)[0] for value in rows[0][1].values()} if rows else set()
    return {"lisible": True, "manquantes": sorted(set(EXPECTED_HEADINGS) - headings),
            "en_trop": sorted(headings - set(EXPECTED_HEADINGS)), "lignes": sum(bool(cells) for _, cells in rows[1:])}


def _format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = pa.list_(pa.string())
    schema = pa.schema([("path", pa.string()), ("lisible", pa.bool_()), ("manquantes", texts), ("en_trop", texts),
                        ("lignes", pa.int64())])
    for batch in batches:
        rows = [{"path": path.as_py(), **file_format(content.as_py())} for path, content in zip(*batch.columns, strict=True)]
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def workbook_formats(files: DataFrame) -> DataFrame:
    """Per workbook, whether it can be read and which columns it lacks or adds.

    A workbook sent without a column loses its allowances unless it is sent
    again. ``lisible`` is false for an incomplete file, whose other columns are
    NULL. ``manquantes`` and ``en_trop`` list headings of the first sheet that are
    missing or not expected, compared exactly; ``lignes`` counts the rows below
    them that hold anything.
    """
    ship(xlsx, __name__)
    return dealt_files(files.select("path", "content")).mapInArrow(_format_batches, FORMAT_SCHEMA)
