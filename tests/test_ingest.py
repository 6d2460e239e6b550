"""Landing workbooks as the stored entry table, in one go or as a stream."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from chronopaie import jobs
from chronopaie.plans.ingest import ingest_workbooks
from chronopaie.sources.tables import MonthlyTable, shared_dir
from chronopaie.streaming.refresh import start_workbook_refresh, stored_workbooks
from workbook_builder import HEADER, serial_1900, workbook

JAN = dt.date(2024, 1, 8)
FEB = dt.date(2024, 2, 12)

# Made-up workbooks: a January file with bad rows and a repeated key, a later
# correction of one January key plus a February entry, and a truncated file.
FIRST = workbook([
    HEADER,
    [1, serial_1900(JAN), "CH0000001", 7.0, 0, 1, 0, None],
    [2, serial_1900(JAN), "CH0000002", 8.0, 1, 0, 0, None],
    [2, serial_1900(JAN), "CH0000002", 6.0, 1, 0, 0, None],
    [None, serial_1900(JAN), "CH0000002", 8.0, 0, 0, 0, None],
    [3, None, "CH0000002", 8.0, 0, 0, 0, None],
    [4, serial_1900(JAN), "CH0000002", -3.0, 0, 0, 0, None],
    [5, serial_1900(JAN), "CH0000002", "huit", 0, 0, 0, None],
    [6, serial_1900(JAN), "abs", 7.0, 0, 0, 0, None],
])
CORRECTION = workbook([
    HEADER,
    [1, serial_1900(JAN), "CH0000001", 9.5, 0, 0, 0, None],
    [7, serial_1900(FEB), "CH0000003", 4.0, 0, 0, 1, None],
])
BROKEN = FIRST[: len(FIRST) // 3]

FILES = [
    ("depot/2024/01/janvier.xlsx", dt.datetime(2024, 2, 3), FIRST),
    ("depot/2024/01/janvier_rectif1.xlsx", dt.datetime(2024, 3, 1), CORRECTION),
    ("depot/2024/02/fevrier.xlsx", dt.datetime(2024, 3, 2), BROKEN),
]
SCHEMA = "path STRING, modified TIMESTAMP, length BIGINT, content BINARY"

EXPECTED = sorted([
    (1, JAN, "CH0000001", 9.5, 0, 0, 0),
    (2, JAN, "CH0000002", 6.0, 1, 0, 0),
    (4, JAN, "CH0000002", -3.0, 0, 0, 0),
    (6, JAN, "abs", 7.0, 0, 0, 0),
    (7, FEB, "CH0000003", 4.0, 0, 0, 1),
])


def files_df(spark, files):
    return spark.createDataFrame([(p, m, len(c), c) for p, m, c in files], SCHEMA)


def stored(df):
    cols = ["id_employe", "date", "id_chantier", "nb_heure", "chauffeur", "trajet", "transport"]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def fresh(spark, name):
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def test_ingest_quarantines_and_keeps_latest_landing(spark):
    work = fresh(spark, "ingest")
    store = MonthlyTable(spark, f"{work}/pointages")
    result = ingest_workbooks(files_df(spark, FILES), store, work)
    assert stored(result.table) == EXPECTED
    assert [r.source_file for r in result.bad_files.collect()] == ["depot/2024/02/fevrier.xlsx"]
    reasons = sorted((r.source_row, r.motif.split(":")[0]) for r in result.bad_rows.collect())
    assert reasons == [(5, "employe manquant"), (6, "date manquante"), (8, "cellule illisible")]
    assert spark.read.parquet(f"{work}/quarantaine/lignes").count() == 3
    assert [r.source_row for r in spark.read.parquet(f"{work}/quarantaine/a_verifier").collect()] == [7]
    months = sorted((r.annee, r.mois_num) for r in store.read().select("annee", "mois_num").distinct().collect())
    assert months == [(2024, 1), (2024, 2)]


def test_ingest_again_changes_nothing(spark):
    work = fresh(spark, "ingest")
    store = MonthlyTable(spark, f"{work}/pointages")
    ingest_workbooks(files_df(spark, FILES), store, f"{work}/run1")
    again = ingest_workbooks(files_df(spark, FILES), store, f"{work}/run2")
    assert stored(again.table) == EXPECTED


def test_correction_landing_alone_updates_only_its_keys(spark):
    work = fresh(spark, "ingest")
    store = MonthlyTable(spark, f"{work}/pointages")
    ingest_workbooks(files_df(spark, FILES[:1]), store, f"{work}/run1")
    ingest_workbooks(files_df(spark, FILES[1:]), store, f"{work}/run2")
    assert stored(store.read()) == EXPECTED


def _land(spark, landing, files):
    files_df(spark, files).coalesce(1).write.mode("append").parquet(landing)


def test_stream_resumes_after_a_stop(spark):
    work = fresh(spark, "refresh")
    landing = f"{work}/landing"
    os.makedirs(landing)
    store = MonthlyTable(spark, f"{work}/pointages")

    def run():
        files = stored_workbooks(spark, landing, files_per_batch=1)
        query = start_workbook_refresh(files, store, f"{work}/batches", f"{work}/checkpoint")
        query.awaitTermination()
        return query

    _land(spark, landing, FILES[:1])
    run()
    assert stored(store.read()) == sorted([(1, JAN, "CH0000001", 7.0, 0, 1, 0), (2, JAN, "CH0000002", 6.0, 1, 0, 0),
                                           (4, JAN, "CH0000002", -3.0, 0, 0, 0), (6, JAN, "abs", 7.0, 0, 0, 0)])
    _land(spark, landing, FILES[1:2])
    _land(spark, landing, FILES[2:])
    query = run()
    assert stored(store.read()) == EXPECTED
    batches = sorted(os.listdir(f"{work}/batches"))
    assert len(batches) == 3
    query = run()
    assert stored(store.read()) == EXPECTED
    assert sorted(os.listdir(f"{work}/batches")) == batches
    assert query.lastProgress is None or query.lastProgress["numInputRows"] == 0
    assert store.read().where(F.col("id_employe") == 1).first().nb_heure == 9.5


def test_a_table_in_part_files_gives_the_rows_of_a_single_file(spark, sf0001):
    folder = fresh(spark, "parts")
    spark.read.parquet(f"{sf0001}/classeurs.parquet").repartition(3).write.parquet(f"{folder}/classeurs.parquet")
    for job in (jobs.workbook_scan, jobs.incremental_workbook_refresh):
        whole = job(spark, sf0001)
        assert whole.count() > 0
        assert whole.exceptAll(job(spark, folder).select(*whole.columns)).isEmpty()
