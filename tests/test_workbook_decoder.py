"""Workbook decoding on a workbook written here with shared strings, rich text,
numbers, booleans, gaps between cells and skipped rows."""

import datetime as dt
import io
import zipfile

import pytest

from ledgerlake.plans.orders import order_open_days
from ledgerlake.sources.workbooks import DateCells, _number_text, _shows, column_index, decode_workbook

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(sheet: str | None = None, properties: str = "", styles: str | None = None) -> bytes:
    # a made-up workbook for the test
    sheet = sheet or (
        f'<worksheet xmlns="{NS}"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
        '<row r="3"><c r="A3"><v>1234.5</v></c><c r="B3"><v>45881</v></c><c r="C3" t="b"><v>1</v></c>'
        '<c r="D3" t="inlineStr"><is><t xml:space="preserve"> x </t></is></c><c r="E3"/></row>'
        "</sheetData></worksheet>"
    )
    shared = (
        f'<sst xmlns="{NS}"><si><t>ORDEN</t></si>'
        "<si><r><t>VR. </t></r><r><t>CONTRATADO</t></r><rPh><t>hint</t></rPh></si></sst>"
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{NS}" xmlns:r="{R}">{properties}<sheets>'
                   '<sheet name="MOVIMIENTO_ORDENES" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{R}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        if styles:
            z.writestr("xl/styles.xml", styles)
    return buf.getvalue()


def test_decode_rows():
    rows = list(decode_workbook("f.xlsm", _workbook()))
    assert rows == [
        ("f.xlsm", "MOVIMIENTO_ORDENES", 1, ["ORDEN", None, "VR. CONTRATADO"]),
        ("f.xlsm", "MOVIMIENTO_ORDENES", 2, []),
        ("f.xlsm", "MOVIMIENTO_ORDENES", 3, ["1234,5", "45881", "TRUE", " x ", None]),
    ]


def test_column_letters():
    assert [column_index(x) for x in ("A", "Z", "AA", "AZ", "BA")] == [0, 25, 26, 51, 52]


def test_numbers_in_any_notation():
    assert [_number_text(x) for x in ("1.23456785E7", "1E-5", "12.50", "45881", "100", "-0.5", "#REF")] == [
        "12345678,5", "0,00001", "12,5", "45881", "100", "-0,5", "#REF"]


STYLES = (
    f'<styleSheet xmlns="{NS}"><numFmts><numFmt numFmtId="170" formatCode="d &quot;de&quot; mmmm"/>'
    '<numFmt numFmtId="171" formatCode="0.00 &quot;days&quot;"/></numFmts><cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/><xf numFmtId="20"/></cellXfs></styleSheet>'
)


@pytest.mark.parametrize("flag, first", [("", dt.date(1899, 12, 30)), ('<workbookPr date1904="1"/>', dt.date(1904, 1, 1))])
def test_date_cells_in_both_calendars(flag, first):
    days = (dt.date(2024, 2, 29) - first).days
    sheet = (
        f'<worksheet xmlns="{NS}"><sheetData><row r="1"><c r="A1"><v>{days}</v></c><c r="B1" s="1"><v>{days}</v></c>'
        f'<c r="C1" s="2"><v>{days}.75</v></c><c r="D1" s="3"><v>{days}</v></c><c r="E1" s="4"><v>0.5</v></c>'
        '<c r="F1" t="d"><v>2024-02-29T00:00:00</v></c><c r="G1" s="1" t="str"><v>2024-02-29</v></c><c r="H1" s="1"/>'
        '<c r="I1" t="inlineStr" s="1"><is><t>a_x000D_b_x005F_x000D_</t></is></c></row></sheetData></worksheet>'
    )
    ((*_, cells, dates),) = decode_workbook("f", _workbook(sheet, flag, STYLES), with_dates=True)
    leap = dt.date(2024, 2, 29)
    assert cells == [str(days), "2024-02-29", "2024-02-29T18:00:00", str(days), "12:00:00", "2024-02-29", "2024-02-29", None, "a\rb_x000D_"]
    assert dates == [None, leap, leap, None, None, leap, None, None, None]


def test_first_days_of_the_calendar():
    """Day 60 is a 29 February 1900 that never was."""
    read = DateCells(frozenset({1}), frozenset()).read
    assert [read(1, day) for day in ("1", "59", "60", "61", "-1", "x", "1e99")] == [
        dt.datetime(1900, 1, 1), dt.datetime(1900, 2, 28), None, dt.datetime(1900, 3, 1), None, None, None]


def test_number_formats():
    assert [_shows(code) for code in ("General", "#,##0.00", '0 "days"', "[Red]0", "yyyy", "[$-409]d-mmm", "mmm", "[h]:mm", "mm:ss", "\\d0")] == [
        "number", "number", "number", "number", "date", "date", "date", "time", "time", "number"]


def test_order_open_days(spark):
    sheet = (
        f'<worksheet xmlns="{NS}"><sheetData><row r="1"><c t="str"><v>TABLA</v></c></row>'
        '<row r="2"><c t="str"><v>ORDEN</v></c><c t="str"><v>OP</v></c><c t="str"><v>APERTURA SIIGO</v></c><c t="str"><v>CIERRE SIIGO</v></c></row>'
        '<row r="3"><c><v>1</v></c><c/><c s="1"><v>45292</v></c><c s="1"><v>45302</v></c></row>'
        '<row r="4"><c><v>2</v></c><c/><c s="1"><v>45292</v></c><c><v>45302</v></c></row>'
        '<row r="5"><c><v>3</v></c><c/><c s="1"><v>45292</v></c><c s="1"><v>45291</v></c></row></sheetData></worksheet>'
    )
    files = spark.createDataFrame([("f.xlsx", bytearray(_workbook(sheet, styles=STYLES)))], "path string, content binary")
    got = order_open_days(files).orderBy("orden").collect()
    assert [(r.orden, r.apertura, r.dias_abierta) for r in got] == [(str(i), dt.date(2024, 1, 1), d) for i, d in ((1, 10), (2, None), (3, -1))]
