"""Decoding landed workbooks: the per-file codec and the distributed scan."""

import datetime as dt

import pytest

from chronopaie import jobs
from chronopaie.sources.workbooks import decode_file, decode_workbooks, decoded_entries, unreadable_files
from workbook_builder import HEADER, Formula, serial_1900, serial_1904, workbook

LANDED = dt.datetime(2024, 2, 5, 8, 0, 0)
D1 = dt.date(2024, 1, 8)
D2 = dt.date(2024, 12, 31)


def entries(content, path="depot/2024/01/a.xlsx"):
    return decode_file(path, content, LANDED)


def test_shared_strings_and_serial_dates():
    content = workbook([
        HEADER,
        [101, serial_1900(D1), "CH0000001", 7.5, 0, 1, 0, None],
        [102, serial_1900(D2), "abs", 8, 1, 0, 1, "malade"],
    ])
    rows = entries(content)
    assert [(r["source_row"], r["id_employe"], r["date"], r["id_chantier"], r["nb_heure"]) for r in rows] == [
        (2, 101, D1, "CH0000001", 7.5),
        (3, 102, D2, "abs", 8.0),
    ]
    assert rows[1]["commentaire"] == "malade"
    assert all(r["defauts"] is None and r["source_file"] == "depot/2024/01/a.xlsx" for r in rows)


def test_1904_date_system_and_inline_strings():
    content = workbook([HEADER, [7, serial_1904(D2), "CH0000002", 4, 0, 0, 0, None]], inline=True, date1904=True)
    (row,) = entries(content)
    assert row["date"] == D2 and row["id_chantier"] == "CH0000002"


def test_reordered_extra_and_missing_columns():
    header = ["date", "remarque", "nb_heure", "id_chantier", "trajet", "id_employe", "chauffeur"]
    content = workbook([header, [serial_1900(D1), "note", 6.25, "CH0000003", 1, 55, 0]])
    (row,) = entries(content)
    assert (row["id_employe"], row["date"], row["nb_heure"], row["trajet"], row["chauffeur"]) == (55, D1, 6.25, 1, 0)
    assert row["transport"] is None and row["commentaire"] is None


def test_formula_digit_site_blank_cells_and_text_dates():
    content = workbook([
        HEADER,
        [9, serial_1900(D1), 5002, Formula("4+4", 8), None, 1, None, None],
        [10, "2024-01-09", "CH0000004", "7,5", 0, 0, 0, None],
        [11, "09/01/2024", " ch0000004", None, 2, 0, 0, None],
    ], trailing_empty_rows=3)
    rows = entries(content)
    assert len(rows) == 3
    assert rows[0]["id_chantier"] == "5002" and rows[0]["nb_heure"] == 8.0 and rows[0]["chauffeur"] is None
    assert rows[1]["date"] == dt.date(2024, 1, 9) and rows[1]["nb_heure"] == 7.5
    assert rows[2]["date"] == dt.date(2024, 1, 9) and rows[2]["id_chantier"] == " ch0000004"
    assert rows[2]["nb_heure"] is None and rows[2]["chauffeur"] == 2


def test_wrong_type_cell_is_flagged():
    content = workbook([HEADER, ["abc", "pas une date", "CH1", "huit", 0, 0, 0, None]])
    (row,) = entries(content)
    assert row["id_employe"] is None and row["date"] is None and row["nb_heure"] is None
    assert row["defauts"] == "id_employe,date,nb_heure"


def test_only_the_first_sheet_is_read():
    content = workbook([HEADER, [1, serial_1900(D1), "CH1", 1, 0, 0, 0, None]],
                       second_sheet=[HEADER, [2, serial_1900(D1), "CH2", 2, 0, 0, 0, None]])
    assert [r["id_employe"] for r in entries(content)] == [1]


@pytest.mark.parametrize("content", [b"", b"not a zip at all", None])
def test_unreadable_file_gives_one_error_row(content):
    (row,) = entries(content)
    assert row["erreur"] and row.get("source_row") is None


def test_truncated_workbook_gives_one_error_row():
    content = workbook([HEADER, [1, serial_1900(D1), "CH1", 1, 0, 0, 0, None]])
    (row,) = entries(content[: len(content) // 2])
    assert row["erreur"]


def _files(spark, named_contents):
    return spark.createDataFrame(
        [(path, LANDED, len(c), c) for path, c in named_contents],
        "path STRING, modified TIMESTAMP, length BIGINT, content BINARY",
    )


def test_distributed_scan_matches_file_by_file_decoding(spark):
    good = workbook([HEADER] + [[i, serial_1900(D1) + i % 20, f"CH{i % 7:07d}", (i % 16) / 4, i % 2, 1, 0, None]
                                for i in range(1, 400)])
    named = [("depot/a.xlsx", good), ("depot/b.xlsx", good[:100]),
             ("depot/c.xlsx", workbook([HEADER, [5, "x", "CH1", 1, 0, 0, 0, None]], inline=True))]
    decoded = decode_workbooks(_files(spark, named).repartition(3)).cache()
    expected = [r for path, c in named for r in decode_file(path, c, LANDED)]

    def key(r):
        return (r["source_file"], r["source_row"] or 0)

    got = sorted((r.asDict() for r in decoded.collect()), key=key)
    want = sorted(({**{f: None for f in decoded.columns}, **r} for r in expected), key=key)
    assert [(r["source_file"], r["source_row"], r["id_employe"], r["date"], r["nb_heure"], r["defauts"],
             r["erreur"] is not None) for r in got] == \
           [(r["source_file"], r["source_row"], r["id_employe"], r["date"], r["nb_heure"], r["defauts"],
             r["erreur"] is not None) for r in want]
    assert decoded_entries(decoded).count() == 399 + 1
    assert [r["source_file"] for r in unreadable_files(decoded).collect()] == ["depot/b.xlsx"]


def test_workbook_scan_job_reads_every_landed_file(spark, odd):
    from conftest import duckdb_rows

    _, files = duckdb_rows(odd, "SELECT path, content FROM classeurs")
    expected = [r for path, content in files for r in decode_file(path, content)]
    readable = [r for r in expected if "erreur" not in r]
    scanned = jobs.workbook_scan(spark, odd)
    assert scanned.count() == len(readable)
    assert sorted((r.source_file, r.source_row, r.id_employe) for r in scanned.collect()) == \
        sorted((r["source_file"], r["source_row"], r["id_employe"]) for r in readable)
