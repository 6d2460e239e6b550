"""Jobs over a folder of landed tables, one function per job.

Each takes a Spark session and the folder holding the landed Parquet tables
(``pointages``, ``pointages_corrections``, ``employes``, ``employes_maj``,
``chantiers``, ``chantiers_maj``, ``classeurs``) and returns a DataFrame.
Jobs that store tables write them under the session's shared folder
(``spark.checkpoint.dir``), in a new folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronopaie.operators import identities, quality
from chronopaie.operators.prepare import prepare
from chronopaie.plans import payroll, reports
from chronopaie.plans.ingest import ingest_workbooks
from chronopaie.plans.load import current_dimension, current_entries, refresh_all, refresh_dimension
from chronopaie.rules import DEFAULT_RULES, PayrollRules
from chronopaie.schema import CHANTIERS, EMPLOYES
from chronopaie.sources.tables import MonthlyTable, VersionedTable, bucketed_copy, read_table, run_folder
from chronopaie.sources.workbooks import decode_workbooks, decoded_entries, workbook_formats
from chronopaie.streaming.refresh import start_workbook_refresh, stored_workbooks


def load_employes(spark: SparkSession, folder: str) -> DataFrame:
    """The roster prepared for storage: blanks filled, blank ids dropped."""
    return prepare(read_table(spark, folder, "employes"), EMPLOYES)


def load_chantiers(spark: SparkSession, folder: str) -> DataFrame:
    """The sites prepared for storage: blanks filled, no row dropped."""
    return prepare(read_table(spark, folder, "chantiers"), CHANTIERS)


def _refreshed_dimension(spark: SparkSession, folder: str, base: str, batch: str, spec) -> DataFrame:
    store = VersionedTable(spark, run_folder(spark, spec.name))
    refresh_dimension(store, read_table(spark, folder, base), spec, on_duplicate="any")
    return refresh_dimension(store, read_table(spark, folder, batch), spec, on_duplicate="any").table


def upsert_employes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored roster after upserting the roster update batch into it."""
    return _refreshed_dimension(spark, folder, "employes", "employes_maj", EMPLOYES)


def upsert_chantiers(spark: SparkSession, folder: str) -> DataFrame:
    """Stored sites after upserting the site update batch into them."""
    return _refreshed_dimension(spark, folder, "chantiers", "chantiers_maj", CHANTIERS)


def dimension_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Roster and site ids held by more than one row."""
    return quality.dimension_duplicates(read_table(spark, folder, "employes"), read_table(spark, folder, "chantiers"))


def namesake_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Roster ids whose report file names would collide."""
    return quality.namesake_employees(read_table(spark, folder, "employes"))


def dimension_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What the roster and site update batches change, value by value."""
    changes = [quality.dimension_changes(read_table(spark, folder, spec.name), read_table(spark, folder, f"{spec.name}_maj"), spec)
               for spec in (EMPLOYES, CHANTIERS)]
    return changes[0].unionByName(changes[1])


def split_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of roster ids that may be one person, whose overtime is then lost."""
    return identities.split_identities(read_table(spark, folder, "employes"))


def _current(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Entries, roster and sites as they are after their update batches."""
    entries = current_entries(read_table(spark, folder, "pointages"),
                              read_table(spark, folder, "pointages_corrections"))
    staff = current_dimension(read_table(spark, folder, "employes"), read_table(spark, folder, "employes_maj"), EMPLOYES)
    sites = current_dimension(read_table(spark, folder, "chantiers"), read_table(spark, folder, "chantiers_maj"), CHANTIERS)
    return entries, staff, sites


def _tables(spark: SparkSession, folder: str, rules: PayrollRules) -> dict[str, DataFrame]:
    return payroll.payroll_tables(*_current(spark, folder), rules)


def daily_timesheet(spark: SparkSession, folder: str, rules: PayrollRules = DEFAULT_RULES) -> DataFrame:
    """Per roster member and day: hours, allowance flags, meal and zone."""
    return _tables(spark, folder, rules)["jour"]


def weekly_overtime(spark: SparkSession, folder: str, rules: PayrollRules = DEFAULT_RULES) -> DataFrame:
    """Per roster member and week: totals and overtime hours."""
    return _tables(spark, folder, rules)["semaine"]


def monthly_payroll(spark: SparkSession, folder: str, rules: PayrollRules = DEFAULT_RULES) -> DataFrame:
    """Per roster member and month: hours, overtime, meals and allowances."""
    return _tables(spark, folder, rules)["mois"]


def zone_allowances(spark: SparkSession, folder: str, rules: PayrollRules = DEFAULT_RULES) -> DataFrame:
    """Per roster member, month and travel zone: allowance days."""
    return _tables(spark, folder, rules)["zone"]


def site_hours(spark: SparkSession, folder: str, rules: PayrollRules = DEFAULT_RULES) -> DataFrame:
    """Per work site and month: hours and allowances over all employees."""
    return payroll.site_totals(current_entries(read_table(spark, folder, "pointages"),
                                               read_table(spark, folder, "pointages_corrections")), rules)


def workbook_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed workbook, whether it can be read and which columns it lacks or adds."""
    return workbook_formats(read_table(spark, folder, "classeurs"))


def workbook_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed entry rows of every landed workbook's first sheet, unreadable files skipped."""
    return decoded_entries(decode_workbooks(read_table(spark, folder, "classeurs")))


def timesheet_workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stored entry table after landing every workbook of ``classeurs``."""
    work = run_folder(spark, "ingest")
    store = MonthlyTable(spark, f"{work}/pointages")
    return ingest_workbooks(read_table(spark, folder, "classeurs"), store, work).table


def incremental_workbook_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stored entry table after streaming the landed workbooks into it.

    The stream is started twice on the same checkpoint: the second start
    resumes after the first and finds nothing new, leaving the table as is.
    """
    work = run_folder(spark, "refresh")
    store = MonthlyTable(spark, f"{work}/pointages")
    for _ in range(2):
        files = stored_workbooks(spark, f"{folder.rstrip('/')}/classeurs.parquet", files_per_batch=1)
        start_workbook_refresh(files, store, f"{work}/batches", f"{work}/checkpoint").awaitTermination()
    return store.read()


def document_inputs(spark: SparkSession, folder: str, rules: PayrollRules, name: str) -> tuple:
    """Daily, weekly, monthly and zone tables for documents, as ``report_documents`` takes them.

    The daily table feeds all three units, so it is written once to the
    shared folder, in buckets by employee, and the weekly, monthly and zone
    tables and the documents are built from it without another shuffle.
    It is split by employee into at least two partitions per core of the
    cluster, so documents are gathered and drawn by every core however small
    the table, and at least ``spark.sql.shuffle.partitions``, so partitions of
    a large table stay as small as the session sizes its shuffles.
    """
    partitions = max(2 * spark.sparkContext.defaultParallelism,
                     int(spark.conf.get("spark.sql.shuffle.partitions")))
    days = bucketed_copy(payroll.daily(*_current(spark, folder), rules, partitions),
                         f"{run_folder(spark, name)}/jour", "id_employe", partitions)
    weeks = payroll.weekly(days, rules)
    return days, weeks, payroll.monthly(weeks), payroll.zones(days)


def report_documents(spark: SparkSession, folder: str, rules: PayrollRules = DEFAULT_RULES) -> DataFrame:
    """One HTML timesheet per roster member, month and unit (day, week, month)."""
    return reports.report_documents(*document_inputs(spark, folder, rules, "documents"))


def report_pdfs(spark: SparkSession, folder: str, rules: PayrollRules = DEFAULT_RULES) -> DataFrame:
    """One PDF timesheet per roster member, month and unit (day, week, month)."""
    return reports.report_pdfs(*document_inputs(spark, folder, rules, "pdfs"))


def timesheet_refresh_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What a two-step refresh of the stored tables did, as ``lot, table_name, outcome, rows``.

    Step ``initial`` loads ``employes``, ``chantiers`` and ``pointages`` into
    empty stored tables; step ``maj`` upserts ``employes_maj``,
    ``chantiers_maj`` and ``pointages_corrections`` into them. Each step
    refreshes the roster, then the sites, then the entries, and reports what
    became of the rows read from each (``quality.load_audit``). Step ``controle`` checks the
    final tables: entries of unknown employees, entries on unknown sites
    (absences aside) and roster members without entries.
    """
    work = run_folder(spark, "refresh")
    stores = {
        "employes": VersionedTable(spark, f"{work}/employes"),
        "chantiers": VersionedTable(spark, f"{work}/chantiers"),
        "pointages": MonthlyTable(spark, f"{work}/pointages"),
    }
    steps = {
        "initial": ("employes", "chantiers", "pointages"),
        "maj": ("employes_maj", "chantiers_maj", "pointages_corrections"),
    }
    audits = []
    for step, (staff, sites, entries) in steps.items():
        results = refresh_all(stores, read_table(spark, folder, staff), read_table(spark, folder, sites),
                              read_table(spark, folder, entries), on_duplicate="any")
        audits += [r.audit.select(F.lit(step).alias("lot"), "table_name", "outcome", "rows") for r in results.values()]
    gaps = quality.reference_gaps(stores["pointages"].read(), stores["employes"].read(), stores["chantiers"].read())
    audits.append(gaps.select(F.lit("controle").alias("lot"), F.lit("pointages").alias("table_name"),
                              F.col("check").alias("outcome"), "rows"))
    combined = audits[0]
    for audit in audits[1:]:
        combined = combined.unionByName(audit)
    return combined
