"""Incremental refresh: upsert each newly landed workbook into the stored entries.

A file stream source tracks which files were already processed in the
checkpoint, so a restarted stream resumes with the files that landed since.
Each micro-batch is decoded and upserted with ``foreachBatch``; the upsert is
idempotent, so a micro-batch replayed after a failure changes nothing more.
State lives in the stored table itself, and no watermark is set: a
correction of any age must still apply.

A corrected workbook needs a new file name, and its entries a later landing
time than those it corrects, for the latest landing to win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chronopaie.plans.ingest import ingest_workbooks
from chronopaie.rules import DEFAULT_RULES, PayrollRules
from chronopaie.sources.tables import MonthlyTable

WORKBOOK_FILE_SCHEMA = "path STRING, modified TIMESTAMP, length BIGINT, content BINARY"


def landed_workbooks(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the ``.xlsx`` files landing anywhere under ``landing``."""
    reader = (spark.readStream.format("binaryFile")
              .schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY")
              .option("pathGlobFilter", "*.xlsx")
              .option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing)


def stored_workbooks(spark: SparkSession, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of workbook rows (``path, modified, length, content``) from the
    Parquet table ``table``: one file, or a folder that part files land in."""
    reader = spark.readStream.schema(WORKBOOK_FILE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # as a pattern, since the stream takes a plain path for a folder's
    return reader.parquet(f"{table[:-1]}[{table[-1]}]")


def start_workbook_refresh(
    files: DataFrame,
    store: MonthlyTable,
    work_folder: str,
    checkpoint: str,
    rules: PayrollRules = DEFAULT_RULES,
    available_now: bool = True,
    interval: str = "5 minutes",
) -> StreamingQuery:
    """Start upserting each micro-batch of ``files`` into ``store``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it checks for new files every ``interval``. Each micro-batch
    keeps its decoded rows and quarantine under ``work_folder``/``batch=<id>``.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        ingest_workbooks(batch, store, f"{work_folder}/batch={batch_id}", rules)

    writer = (files.writeStream.foreachBatch(upsert_batch)
              .option("checkpointLocation", checkpoint)
              )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
