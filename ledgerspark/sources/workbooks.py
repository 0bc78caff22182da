"""Ledger exports as Excel workbooks (.xlsx).

Spark has no Excel source, so each workbook is decoded inside a task: the
files are listed and read with the ``binaryFile`` source, and ``mapInPandas``
turns every file's first sheet into rows of ``(export_file, sheet_row,
cells)``; a workbook is a zip of XML parts, read with the standard library.
Everything after that is Spark: the header row is joined to its file's data
rows, cells are picked by header name, typed and filtered as column
expressions.  Files are spread over tasks, so a folder of many monthly
workbooks is decoded in parallel.

Layout of a ledger export: a few title lines, the header on sheet row 5, an
empty first column, then one row per ledger line.
"""

from __future__ import annotations

import datetime as _dt
import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import money_or_null
from .readers import read_ledger
from .schemas import LEDGER_EXPORT

HEADER_ROW = 5

# Workbook header text -> ledger column.
LEDGER_HEADERS = {
    "#": "txn_number", "FH booking ID": "fh_booking_id", "Posting": "posting", "Name": "name",
    "Memo/Description": "memo", "Account": "account", "Split": "split", "Amount": "amount",
    "Net Amount": "net_amount", "Open Balance": "open_balance", "Tax Amount": "tax_amount",
    "Date": "txn_date", "Create Date": "create_date", "Invoice Date": "invoice_date",
}
AMOUNT_COLUMNS = ("amount", "net_amount", "open_balance", "tax_amount")
DATE_COLUMNS = ("txn_date", "create_date", "invoice_date")
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "M/d/yyyy", "dd/MM/yyyy")

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that display dates.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = _dt.date(1899, 12, 30)
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")

ROW_SCHEMA = "path string, export_file string, sheet_row int, cells array<string>"


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return "xl/worksheets/sheet1.xml"


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    st = ElementTree.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for nf in st.findall("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", "").lower())
        custom[int(nf.get("numFmtId"))] = ("d" in code or "y" in code) and "h" not in code
    out = set()
    for i, xf in enumerate(st.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def _number_text(value: str, is_date: bool) -> str:
    """Numbers as text; whole numbers without ``.0``; date serials as ISO dates."""
    try:
        x = float(value)
    except ValueError:
        return value
    if is_date:
        return (_EXCEL_EPOCH + _dt.timedelta(days=int(x))).isoformat()
    if x.is_integer():
        return str(int(x))
    return repr(x)


def decode_workbook(name: str, content: bytes):
    """Yield (sheet_row, cells) for every non-empty row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in sst.findall("m:si", _NS)]
        dates = _date_styles(z)
        sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    for row in sheet.findall("m:sheetData/m:row", _NS):
        cells: dict[int, str] = {}
        for c in row.findall("m:c", _NS):
            m = _CELL_REF.match(c.get("r", ""))
            if not m:
                continue
            kind = c.get("t")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                v = c.find("m:v", _NS)
                if v is None or v.text is None:
                    continue
                if kind == "s":
                    text = shared[int(v.text)]
                elif kind in ("str", "b", "e"):
                    text = v.text
                else:
                    text = _number_text(v.text, int(c.get("s", "0")) in dates)
            cells[_column_index(m.group(1))] = text
        if cells:
            width = max(cells) + 1
            yield int(row.get("r")), [cells.get(i) for i in range(width)]


def _decode_batches(batches):
    import pandas as pd
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"]):
            name = posixpath.basename(path)
            for sheet_row, cells in decode_workbook(name, bytes(content)):
                rows.append((path, name, sheet_row, cells))
        yield pd.DataFrame(rows, columns=["path", "export_file", "sheet_row", "cells"])


def workbook_rows(spark: SparkSession, path: str) -> DataFrame:
    """Every non-empty sheet row of the workbooks under ``path`` (a folder or glob)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path))
    return files.select("path", "content").mapInPandas(_decode_batches, ROW_SCHEMA)


def read_ledger_workbooks(spark: SparkSession, path: str, header_row: int = HEADER_ROW) -> DataFrame:
    """Ledger workbooks to the typed ledger table (as for Parquet or CSV exports).

    Columns are found by header text in each file's header row, so files
    whose columns come in a different order read alike; missing columns are
    null.  Workbooks of one name in different folders are read apart.  Empty
    rows are dropped by :func:`read_ledger`.
    """
    rows = workbook_rows(spark, path)
    headers = rows.filter(F.col("sheet_row") == header_row).select(
        F.col("path").alias("_path"),
        F.transform("cells", lambda h: F.trim(F.coalesce(h, F.lit("")))).alias("_header"))
    data = rows.filter(F.col("sheet_row") > header_row)
    j = data.join(headers, data["path"] == headers["_path"], "inner")

    def cell(header_text: str):
        pos = F.array_position(F.col("_header"), header_text)
        return F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int")))

    picked = {col: cell(text) for text, col in LEDGER_HEADERS.items()}
    typed = {}
    for col, expr in picked.items():
        if col in AMOUNT_COLUMNS:
            typed[col] = money_or_null(expr)
        elif col in DATE_COLUMNS:
            typed[col] = F.coalesce(*[F.try_to_date(expr, f) for f in DATE_FORMATS])
        else:
            typed[col] = expr
    out = j.select("export_file", "sheet_row", *[typed[c].alias(c) for c in picked])
    return read_ledger(out.select(*[c.split(" ")[0] for c in LEDGER_EXPORT.split(", ")]))
