"""Landing a folder of timesheet workbooks as the stored entry table.

Decode every workbook on the executors, keep the decoded rows once in the
shared folder (so a lost executor costs a re-read of that staging table, not
a re-decode, and the later steps do not repeat the decoding), set aside
unreadable files and rows that fail validation, resolve keys repeated across
workbooks (the latest landing wins), and upsert the rest into the stored
table, month by month.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronopaie.plans.load import RefreshResult, refresh_entries
from chronopaie.rules import DEFAULT_RULES, PayrollRules
from chronopaie.sources.tables import MonthlyTable
from chronopaie.sources.workbooks import decode_workbooks


@dataclass(frozen=True)
class IngestResult:
    """The stored entries, the quarantined files and rows, the stored rows to look at, and the load counts."""

    table: DataFrame
    bad_files: DataFrame
    bad_rows: DataFrame
    doubtful_rows: DataFrame
    audit: DataFrame


def row_problem() -> Column:
    """Why a decoded entry row cannot be stored, or NULL when it can.

    In order: a cell of the wrong type, no employee (blank or 0), no date.
    """
    return (
        F.when(F.col("defauts").isNotNull(), F.concat(F.lit("cellule illisible: "), F.col("defauts")))
        .when(F.coalesce(F.col("id_employe"), F.lit(0)) == 0, F.lit("employe manquant"))
        .when(F.col("date").isNull(), F.lit("date manquante"))
    )


def ingest_decoded(
    decoded: DataFrame,
    store: MonthlyTable,
    quarantine: str,
    rules: PayrollRules = DEFAULT_RULES,
) -> IngestResult:
    """Validate decoded workbook rows, quarantine failures and upsert the rest.

    ``quarantine`` is a folder; unreadable files go to ``fichiers`` and
    rejected rows to ``lignes`` beneath it. Rows with hours below 0 or above
    ``rules.max_entry_hours`` are stored, since payroll adds up what was typed
    until it is corrected, and listed in ``a_verifier``. All replace those of an
    earlier attempt at the same batch, so a replay leaves one copy.
    """
    bad_files = decoded.where(F.col("erreur").isNotNull()).select("source_file", "loaded_at", "erreur")
    checked = decoded.where(F.col("erreur").isNull()).drop("erreur").withColumn("motif", row_problem())
    bad_rows = checked.where(F.col("motif").isNotNull())
    good = checked.where(F.col("motif").isNull()).drop("motif", "defauts")
    doubtful = good.where((F.col("nb_heure") < 0) | (F.col("nb_heure") > rules.max_entry_hours))
    bad_files.write.mode("overwrite").parquet(f"{quarantine}/fichiers")
    bad_rows.write.mode("overwrite").parquet(f"{quarantine}/lignes")
    doubtful.write.mode("overwrite").parquet(f"{quarantine}/a_verifier")
    refreshed: RefreshResult = refresh_entries(store, good, on_duplicate="last")
    return IngestResult(refreshed.table, bad_files, bad_rows, doubtful, refreshed.audit)


def ingest_workbooks(
    files: DataFrame,
    store: MonthlyTable,
    work_folder: str,
    rules: PayrollRules = DEFAULT_RULES,
) -> IngestResult:
    """Decode ``files`` (``path``, ``content`` and a landing time) and ingest them.

    The decoded rows are written once under ``work_folder``, beside the
    quarantine, and read back for the later steps.
    """
    staged = f"{work_folder}/decoded"
    decode_workbooks(files).write.mode("overwrite").parquet(staged)
    decoded = files.sparkSession.read.parquet(staged)
    return ingest_decoded(decoded, store, f"{work_folder}/quarantaine", rules)
