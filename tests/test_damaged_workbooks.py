"""Workbooks with damaged bytes or cells out of range never stop a load."""

import datetime as dt

import pytest

from chronopaie.sources import xlsx
from chronopaie.sources.workbooks import decode_file


@pytest.mark.parametrize(("value", "expected"), [
    ("2024-01-09", (dt.date(2024, 1, 9), False)),
    ("2024-01-09 08:00:00", (dt.date(2024, 1, 9), False)),
    ("09/01/2024", (dt.date(2024, 1, 9), False)),
    ("2024-01-09 08:00:00 annule", (None, True)),
    (20240603.0, (None, True)),
    (float("inf"), (None, True)),
])
def test_dates_are_read_whole_and_flagged_out_of_range(value, expected):
    assert xlsx.to_date(value, False) == expected


@pytest.mark.parametrize(("value", "expected"), [
    ("12", (12, False)), (12.0, (12, False)), ("1e30", (None, True)), (1.5, (None, True)), ("nombre", (None, True)),
])
def test_whole_numbers_fit_64_bits(value, expected):
    assert xlsx.to_long(value) == expected


def test_any_damaged_byte_gives_rows_or_one_error_row(spark, sf0001):
    # Made-up damage: one byte of a landed workbook is overwritten at a time.
    content = bytearray(spark.read.parquet(f"{sf0001}/classeurs.parquet").orderBy("length").first()["content"])
    for place in range(0, len(content), max(1, len(content) // 150)):
        damaged = bytes(content[:place]) + bytes([content[place] ^ 0xFF]) + bytes(content[place + 1:])
        rows = decode_file("a.xlsx", damaged)
        assert rows == [] or "erreur" in rows[0] or all("source_row" in row for row in rows)
