"""Building small Office Open XML workbooks in memory for tests.

The workbooks are made up for the tests: a first sheet with a header row and
entry rows, written with shared or inline strings, either date system, and
optionally a formula cell or a second sheet.
"""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


class Formula:
    """A formula cell holding its cached numeric value."""

    def __init__(self, text: str, value: float):
        self.text, self.value = text, value


def _letters(index: int) -> str:
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def _sheet_xml(rows: list[list[object]], inline: bool, strings: list[str], start_row: int = 1) -> str:
    lines = []
    for r, values in enumerate(rows, start=start_row):
        cells = []
        for c, value in enumerate(values):
            ref = f"{_letters(c)}{r}"
            if value is None:
                continue
            if isinstance(value, Formula):
                cells.append(f'<c r="{ref}"><f>{escape(value.text)}</f><v>{value.value}</v></c>')
            elif isinstance(value, str):
                if inline:
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>')
                else:
                    if value not in strings:
                        strings.append(value)
                    cells.append(f'<c r="{ref}" t="s"><v>{strings.index(value)}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
        lines.append(f'<row r="{r}">{"".join(cells)}</row>')
    return (f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN_NS}">'
            f'<sheetData>{"".join(lines)}</sheetData></worksheet>')


def workbook(rows: list[list[object]], inline: bool = False, date1904: bool = False,
             second_sheet: list[list[object]] | None = None, trailing_empty_rows: int = 0) -> bytes:
    """Bytes of a workbook whose first sheet holds ``rows`` (header first)."""
    strings: list[str] = []
    sheets = [_sheet_xml(rows, inline, strings)]
    if trailing_empty_rows:
        empty = "".join(f'<row r="{len(rows) + i + 1}"/>' for i in range(trailing_empty_rows))
        sheets[0] = sheets[0].replace("</sheetData>", empty + "</sheetData>")
    if second_sheet is not None:
        sheets.append(_sheet_xml(second_sheet, inline, strings))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        sheet_tags = "".join(f'<sheet name="S{i + 1}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i in range(len(sheets)))
        z.writestr("xl/workbook.xml", f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{MAIN_NS}" '
                   f'xmlns:r="{REL_NS}">{pr}<sheets>{sheet_tags}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{REL_NS}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels", '<?xml version="1.0" encoding="UTF-8"?><Relationships '
                   f'xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, xml in enumerate(sheets):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)
        if strings:
            items = "".join(f"<si><t>{escape(s)}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0" encoding="UTF-8"?><sst xmlns="{MAIN_NS}" '
                       f'count="{len(strings)}" uniqueCount="{len(strings)}">{items}</sst>')
    return buf.getvalue()


HEADER = ["id_employe", "date", "id_chantier", "nb_heure", "chauffeur", "trajet", "transport", "commentaire"]


def serial_1900(day) -> int:
    """Serial day number of ``day`` in the 1900 date system (after 1 March 1900)."""
    import datetime as dt

    return (day - dt.date(1899, 12, 30)).days


def serial_1904(day) -> int:
    import datetime as dt

    return (day - dt.date(1904, 1, 1)).days
