"""Reading the first sheet of an Office Open XML workbook into typed entry rows.

This is the per-file codec used on executors by ``sources.workbooks``; it
reads one workbook's bytes with ``zipfile`` and ``xml.etree`` and knows only
what timesheet workbooks hold: a header row naming the columns, then one row
per entry.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import zipfile
import zlib
from xml.etree import ElementTree as ET

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Day 0 of the two date systems a workbook may declare.
EPOCH_1900 = dt.date(1899, 12, 30)
EPOCH_1904 = dt.date(1904, 1, 1)

_REF = re.compile(r"([A-Z]+)(\d*)")


class UnreadableWorkbook(ValueError):
    """The bytes are not a workbook this codec can read."""


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``C12``."""
    letters = _REF.match(ref).group(1)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


# What reading a damaged file can raise: broken archives and streams, unknown
# compression or encryption, malformed XML, numbers and references.
DAMAGE = (zipfile.BadZipFile, zlib.error, NotImplementedError, RuntimeError, EOFError, OSError, ET.ParseError,
          LookupError, ValueError, OverflowError, AttributeError)

# Cell texts that spreadsheets and their exports write for a missing value.
MISSING = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
           "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def _text(node: ET.Element | None) -> str:
    return "" if node is None else "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> tuple[str, bool]:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    props = book.find(f"{MAIN}workbookPr")
    date1904 = props is not None and props.get("date1904", "0").lower() in ("1", "true")
    sheet = book.find(f"{MAIN}sheets/{MAIN}sheet")
    if sheet is None:
        raise UnreadableWorkbook("workbook has no sheet")
    rel_id = sheet.get(f"{REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return (target.lstrip("/") if target.startswith("/") else f"xl/{target}"), date1904
    raise UnreadableWorkbook(f"sheet relation {rel_id} not found")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    return [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{MAIN}si")]


def sheet_rows(content: bytes, check_all: bool = False) -> tuple[list[tuple[int, dict[int, object]]], bool]:
    """All rows of the first sheet as ``(row number, {column: value})`` and the date system.

    Values are ``str`` for text cells, ``float`` for numbers (dates included;
    a formula gives its cached value), ``bool`` for booleans; empty cells are
    absent. Raises ``UnreadableWorkbook`` for anything that is not a workbook,
    and with ``check_all`` also if a part that isn't read is damaged.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            if check_all and (damaged := z.testzip()):
                raise UnreadableWorkbook(f"{damaged} is damaged")
            path, date1904 = _first_sheet_path(z)
            strings = _shared_strings(z)
            sheet = ET.fromstring(z.read(path))
        return [(int(row.get("r", position)), _row_cells(row, strings))
                for position, row in enumerate(sheet.iter(f"{MAIN}row"), start=1)], date1904
    except DAMAGE as err:
        raise UnreadableWorkbook(f"{type(err).__name__}: {err}") from err


def read_cells(content: bytes) -> tuple[list[tuple[int, dict[int, object]]], bool]:
    """The rows of ``sheet_rows`` that hold values, without cells that stand for a missing one."""
    rows, date1904 = sheet_rows(content)
    kept = ((number, {column: value for column, value in cells.items()
                      if not (isinstance(value, str) and value.strip() in MISSING)}) for number, cells in rows)
    return [(number, cells) for number, cells in kept if cells], date1904


def _row_cells(row: ET.Element, strings: list[str]) -> dict[int, object]:
    """Values of one sheet row by column, empty cells left out."""
    cells: dict[int, object] = {}
    for column, cell in enumerate(row.iter(f"{MAIN}c")):
        ref = cell.get("r")
        if ref:
            column = column_index(ref)
        kind = cell.get("t", "n")
        raw = cell.find(f"{MAIN}v")
        if kind == "inlineStr":
            value: object = _text(cell.find(f"{MAIN}is"))
        elif raw is None or raw.text is None:
            continue
        elif kind == "s":
            value = strings[int(raw.text)]
        elif kind in ("str", "e", "d"):
            value = raw.text
        elif kind == "b":
            value = raw.text.strip() == "1"
        else:
            value = float(raw.text)
        if value != "":
            cells[column] = value
    return cells


# Typing of one cell: (value, problem). A problem means the cell held something
# that is not a value of the column's type; the value is then None.

def to_long(value: object) -> tuple[int | None, bool]:
    """A whole number that 64 bits hold."""
    number, bad = to_double(value)
    if number is None:
        return None, bad
    if not number.is_integer() or not -(2.0**63) <= number < 2.0**63:
        return None, True
    return int(number), False


def to_double(value: object) -> tuple[float | None, bool]:
    """A finite number, typed as such or as text with a decimal point or comma."""
    try:
        number = float(value if isinstance(value, (bool, float)) else str(value).strip().replace(",", "."))
    except ValueError:
        return None, True
    return (number, False) if math.isfinite(number) else (None, True)


def to_text(value: object) -> tuple[str | None, bool]:
    """Text as typed; a number typed in a text column loses a zero decimal (``12``, not ``12.0``)."""
    if isinstance(value, float):
        return (str(int(value)) if value.is_integer() else repr(value)), False
    if isinstance(value, bool):
        return ("1" if value else "0"), False
    return str(value), False


_FRENCH_DATES = ("%d/%m/%Y", "%d-%m-%Y")


def to_date(value: object, date1904: bool) -> tuple[dt.date | None, bool]:
    """A serial day number in the workbook's date system, or an ISO or French date text, time included or not."""
    if isinstance(value, float):
        try:
            serial = int(value)
            if date1904:
                return EPOCH_1904 + dt.timedelta(days=serial), False
            # before the 1900 system's phantom 29 February
            return EPOCH_1900 + dt.timedelta(days=serial + (serial < 61)), False
        except (OverflowError, ValueError):
            return None, True
    text = str(value).strip()
    try:
        return dt.datetime.fromisoformat(text).date(), False
    except ValueError:
        pass
    for fmt in _FRENCH_DATES:
        try:
            return dt.datetime.strptime(text, fmt).date(), False
        except ValueError:
            continue
    return None, True
