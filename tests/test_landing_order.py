"""Stored entries don't depend on the order in which batches are loaded, and small batches leave the rest where it is."""

import datetime as dt
import itertools
import os
import uuid

from pyspark.sql import functions as F
from chronopaie.sources.tables import MonthlyTable, shared_dir
from chronopaie.streaming.refresh import landed_workbooks, start_workbook_refresh
from test_ingest import CORRECTION, EXPECTED, FIRST, stored

ENTRY = ("id_employe BIGINT, date DATE, id_chantier STRING, nb_heure DOUBLE, chauffeur BIGINT, trajet BIGINT, "
         "transport BIGINT, source_file STRING, source_row BIGINT, loaded_at TIMESTAMP")
MAR, APR = dt.date(2024, 3, 4), dt.date(2024, 4, 2)
T = [dt.datetime(2024, 5, day) for day in range(1, 5)]


def entry(employee, day, hours, landed, site="CH1", row=2):
    return (employee, day, site, hours, 0, 1, 0, f"{landed:%d}.xlsx", row, landed)


def fresh_store(spark):
    return MonthlyTable(spark, f"{shared_dir(spark)}/order-{uuid.uuid4().hex[:8]}/pointages")


def counts(result):
    return {r.outcome: r.rows for r in result.audit.collect()}


def files_of(store, month):
    folder = f"{store.path}/annee=2024/mois_num={month}"
    return {name for name in os.listdir(folder) if name.endswith(".parquet")}


def test_workbook_files_landing_between_starts_are_stored_once(spark, tmp_path):
    landing, store = tmp_path / "depot" / "2024", fresh_store(spark)
    landing.mkdir(parents=True)

    def run():
        query = start_workbook_refresh(landed_workbooks(spark, str(tmp_path / "depot"), files_per_batch=1), store,
                                       f"{store.path}-batches", f"{store.path}-checkpoint")
        query.awaitTermination()
        return len(os.listdir(f"{store.path}-batches"))

    (landing / "janvier.xlsx").write_bytes(FIRST)
    (landing / "notes.txt").write_text("not a workbook")
    assert run() == 1 and store.read().count() == 4
    os.utime(landing / "janvier.xlsx", (1_700_000_000, 1_700_000_000))
    (landing / "janvier_rectif1.xlsx").write_bytes(CORRECTION)
    assert run() == 2 and stored(store.read()) == EXPECTED
    assert run() == 2 and stored(store.read()) == EXPECTED
    assert all(r.source_file.endswith(".xlsx") for r in store.read().collect())


def many_entries(spark, keys, hours, landed):
    return keys.select(
        F.col("id").alias("id_employe"), F.lit(MAR).alias("date"), F.lit("CH1").alias("id_chantier"), F.lit(hours).alias("nb_heure"),
        *(F.lit(0).cast("bigint").alias(c) for c in ("chauffeur", "trajet", "transport")), F.lit("a").alias("source_file"),
        F.col("id").alias("source_row"), F.lit(landed).alias("loaded_at"))
