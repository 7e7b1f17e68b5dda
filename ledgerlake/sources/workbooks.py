"""Decode spreadsheet workbooks (.xlsx / .xlsm) into one table of physical rows.

Spark's binary file reader lists and reads the workbook files, and each file is
decoded on an executor by :func:`decode_workbooks` (a workbook is
a zip of XML parts; a sheet is streamed row by row, never built as a grid).
The output has one row per physical sheet row from row 1 to the last row,
blank rows as empty arrays, and the cell texts from column A on: shared and
inline strings as they are, numbers written with a decimal comma (whole
numbers with none) so that currency parsing reads them back unchanged,
booleans as TRUE / FALSE, and cells without a value as NULL.

A workbook stores dates as numbers of days; only the cell's number format tells
them from other numbers, and the workbook says whether it counts from 1900 or 1904. Such
cells are written as ISO dates and times.

A workbook is the unit of work: one task decodes one file, which the format's
own limits bound (about a million rows per sheet).
"""

from __future__ import annotations

import datetime as dt
import io
import itertools
import posixpath
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, InvalidOperation
from typing import BinaryIO
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.sources.tables import COST_SHEET_ROWS

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
TEXT, RICH_TEXT = f"{MAIN_NS}t", f"{MAIN_NS}r"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

PARSED_BYTES = 4 << 20
_SHEET_START = re.compile(rb"(?P<sheet><(?P<prefix>(?:\w+:)?)worksheet\b[^>]*)>.*?<(?P=prefix)sheetData>", re.DOTALL)
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")

# Number formats that every workbook has without listing them: those that show a date, and those that show only a time.
BUILT_IN_DATES = {14, 15, 16, 17, 22, *range(27, 32), 36, *range(50, 55), 57, 58}
BUILT_IN_TIMES = {18, 19, 20, 21, 32, 33, 34, 35, 45, 46, 47, 55, 56}
# What does not count as a placeholder in a number format: quoted text, escaped, skipped and fill characters, colours and locales.
_FORMAT_TEXT = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)

ROWS_WITH_DATES = T.StructType([*COST_SHEET_ROWS.fields, T.StructField("dates", T.ArrayType(T.DateType()))])


@dataclass(frozen=True)
class DateCells:
    """Cell styles that show dates, those that show only times, and whether days count from 1904."""

    dates: frozenset[int] = frozenset()
    times: frozenset[int] = frozenset()
    from_1904: bool = False

    def read(self, style: int, value: str) -> dt.datetime | dt.time | None:
        """The date or time that a numeric cell shows, or None where it shows a number."""
        if style not in self.dates and style not in self.times:
            return None
        try:
            days, seconds = divmod(round(float(value) * 86400), 86400)
            if style in self.times:
                return (dt.datetime.min + dt.timedelta(seconds=seconds)).time() if days == 0 else None
            if self.from_1904:
                first = dt.datetime(1904, 1, 1)
            elif days > 60:
                first = dt.datetime(1899, 12, 30)
            elif 0 < days < 60:  # this calendar has a 29 February 1900 as day 60
                first = dt.datetime(1899, 12, 31)
            else:
                return None
            return first + dt.timedelta(days, seconds)
        except (ValueError, OverflowError):
            return None


def column_index(letters: str) -> int:
    """0-based column of a cell reference's letters: A -> 0, Z -> 25, AA -> 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(value: str) -> str:
    """A numeric cell, in any notation, as plain digits with a decimal comma and no trailing zeros."""
    try:
        plain = format(Decimal(value), "f")
    except InvalidOperation:
        return value
    return (plain.rstrip("0").rstrip(".") if "." in plain else plain).replace(".", ",")


def _iso(moment: dt.datetime | dt.time) -> str:
    """ISO text, without a time at midnight."""
    if isinstance(moment, dt.datetime) and moment.time() == dt.time():
        return moment.date().isoformat()
    return moment.isoformat()


def _shows(code: str) -> str:
    """Whether a number format shows a "date", a "time" or a "number"."""
    letters = set(_FORMAT_TEXT.sub("", code).split(";")[0].lower())
    if letters & set("yd"):
        return "date"
    if letters & set("hs"):
        return "time"
    return "date" if "m" in letters else "number"


def _date_cells(zf: zipfile.ZipFile) -> DateCells:
    properties = ET.fromstring(zf.read("xl/workbook.xml")).find(f"{MAIN_NS}workbookPr")
    from_1904 = properties is not None and properties.get("date1904") in ("1", "true")
    if "xl/styles.xml" not in zf.namelist():
        return DateCells(from_1904=from_1904)
    styles = ET.fromstring(zf.read("xl/styles.xml"))
    shown = dict.fromkeys(BUILT_IN_DATES, "date") | dict.fromkeys(BUILT_IN_TIMES, "time")
    shown |= {int(f.get("numFmtId")): _shows(f.get("formatCode") or "") for f in styles.iter(f"{MAIN_NS}numFmt")}
    cells = styles.find(f"{MAIN_NS}cellXfs")
    kinds = [shown.get(int(xf.get("numFmtId") or 0)) for xf in (() if cells is None else cells)]
    return DateCells(*(frozenset(i for i, kind in enumerate(kinds) if kind == wanted) for wanted in ("date", "time")), from_1904)


def _text_of(el: ET.Element) -> str:
    """Text of a string item: its own <t>, or the <t> of each rich-text run
    (phonetic hints in <rPh> are not part of the text). Characters that XML cannot hold, such
    as a carriage return, are stored as _x000D_."""
    text = ""
    for child in el:
        if child.tag == TEXT:
            text += child.text or ""
        elif child.tag == RICH_TEXT:
            text += child.findtext(TEXT) or ""
    return _ESCAPED.sub(lambda code: chr(int(code[1], 16)), text) if "_x" in text else text


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{MAIN_NS}si")]


def _sheet_parts(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL_NS}Relationship")}
    out = []
    for sh in wb.iter(f"{MAIN_NS}sheet"):
        target = targets[sh.get(f"{REL_NS}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((sh.get("name"), path))
    return out


def _cell_value(c: ET.Element, kind: str | None, shared: list[str]) -> str | None:
    if kind == "inlineStr":
        is_el = c.find(f"{MAIN_NS}is")
        return None if is_el is None else _text_of(is_el)
    v = c.find(f"{MAIN_NS}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    if kind in ("str", "e"):
        return v.text
    return _number_text(v.text)


def _date_value(c: ET.Element, kind: str | None, styles: DateCells) -> dt.datetime | dt.time | None:
    """What a date or time cell shows; None for any other cell."""
    v = c.find(f"{MAIN_NS}v")
    if v is None or not v.text:
        return None
    if kind != "d":
        return styles.read(int(c.get("s")), v.text)
    try:
        return dt.datetime.fromisoformat(v.text).replace(tzinfo=None)
    except ValueError:
        return None


def _row_elements(sheet: BinaryIO) -> Iterator[ET.Element]:
    """The <row> elements of a sheet. Some megabytes of whole rows are parsed at a time, which is several times
    faster than an event for every element and holds no more than that in memory."""
    text = sheet.read(PARSED_BYTES)
    start = _SHEET_START.search(text)
    if start is None:  # no rows, or a head longer than what was read
        yield from ET.fromstring(text + sheet.read()).iter(f"{MAIN_NS}row")
        return
    before, prefix = start["sheet"] + b">", start["prefix"]
    row_end, data_end = b"</" + prefix + b"row>", b"</" + prefix + b"sheetData>"
    text = text[start.end():]
    while True:
        more = sheet.read(PARSED_BYTES)
        end = text.rfind(row_end) + len(row_end) if more else text.find(data_end)
        if end >= len(row_end) or not more:
            yield from ET.fromstring(before + text[:end] + b"</" + prefix + b"worksheet>")
            text = text[end:]
        if not more:
            return
        text += more


def decode_sheet(zf: zipfile.ZipFile, part: str, shared: list[str], styles: DateCells
                 ) -> Iterator[tuple[int, list[str | None], dict[int, dt.date]]]:
    """(row number, cells, dates of the date cells by position) for rows 1 .. last row of one sheet part, streamed."""
    expected, columns = 1, {}
    with zf.open(part) as sheet:
        for row in _row_elements(sheet):
            number = row.get("r")
            r = int(number or expected)
            while expected < r:
                yield expected, [], {}
                expected += 1
            cells: list[str | None] = []
            dates: dict[int, dt.date] = {}
            for c in row:
                ref, kind = c.get("r"), c.get("t")
                if ref:
                    letters = ref.rstrip("0123456789")
                    pos = columns.get(letters)
                    if pos is None:
                        pos = columns[letters] = column_index(letters)
                    if pos > len(cells):
                        cells.extend([None] * (pos - len(cells)))
                moment = _date_value(c, kind, styles) if kind == "d" or kind in (None, "n") and c.get("s") else None
                if isinstance(moment, dt.datetime):
                    dates[len(cells)] = moment.date()
                cells.append(_cell_value(c, kind, shared) if moment is None else _iso(moment))
            yield r, cells, dates
            expected = r + 1


def decode_workbook(name: str, content: bytes, sheets: set[str] | None = None, with_dates: bool = False) -> Iterator[tuple]:
    """(file, sheet, row_no, cells) for every row of the chosen sheets of one workbook, and the
    dates of its date cells when asked for."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared, styles = _shared_strings(zf), _date_cells(zf)
        for sheet, part in _sheet_parts(zf):
            if sheets is not None and sheet not in sheets:
                continue
            for row_no, cells, dates in decode_sheet(zf, part, shared, styles):
                row = (name, sheet, row_no, cells)
                yield (*row, [dates.get(i) for i in range(len(cells))]) if with_dates else row


def workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """path and content of every .xlsx and .xlsm file under ``path`` (a folder or glob)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.xls[xm]")
        .load(path)
        .select("path", "content")
    )


def decode_workbooks(files: DataFrame, relative_to: str | None = None, sheets: list[str] | None = None,
                     batch_rows: int = 10_000, with_dates: bool = False) -> DataFrame:
    """Rows of every workbook in ``files`` (path, content), one workbook at a time per task.

    ``file`` is the path, without the folder ``relative_to`` when given. Only
    ``sheets`` are decoded when given. ``with_dates`` adds ``dates``: for each cell its date, NULL unless
    it is a date cell, which tells it from text that looks like a date.
    """
    prefix = None if relative_to is None else _local(relative_to.rstrip("/") + "/")
    wanted = None if sheets is None else set(sheets)
    schema = ROWS_WITH_DATES if with_dates else COST_SHEET_ROWS

    types = [pa.string(), pa.string(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.date32())]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                name = _local(file_path.as_py())
                if prefix is not None and name.startswith(prefix):
                    name = name[len(prefix):]
                decoded = decode_workbook(name, content.as_py(), wanted, with_dates)
                while rows := list(itertools.islice(decoded, batch_rows)):
                    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
                    yield pa.RecordBatch.from_arrays(columns, schema.names)

    # Small files are packed into few read partitions; spread them so files decode in parallel.
    spread = files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.select("path", "content").mapInArrow(decode, schema)


def _local(path: str) -> str:
    """A path without a ``file:`` scheme, for comparing local paths."""
    return re.sub(r"^file:/*", "/", path)
