"""Ledger workbooks: a hand-built .xlsx read into the typed ledger table.

The workbook and its rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile
from decimal import Decimal

from ledgerspark.functions.ledger_ids import mine_booking_id
from ledgerspark.sources.workbooks import decode_workbook, read_ledger_workbooks

CT = ('<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
      '<Default Extension="xml" ContentType="application/xml"/></Types>')
WB = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
      'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
      '<sheets><sheet name="Ledger" sheetId="1" r:id="rId1"/></sheets></workbook>')
RELS = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
STYLES = ('<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
          '<numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/></numFmts>'
          '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>')
HEADERS = ["Date", "#", "FH booking ID", "Name", "Memo/Description", "Account", "Amount", "Open Balance"]


def _cell(ref, value, date=False):
    if isinstance(value, str):
        return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
    return f'<c r="{ref}"{" s=\"1\"" if date else ""}><v>{value}</v></c>'


def _row(n, values, date_cols=()):
    cols = "BCDEFGHI"
    cells = "".join(_cell(f"{cols[i]}{n}", v, i in date_cols) for i, v in enumerate(values) if v is not None)
    return f'<row r="{n}">{cells}</row>'


def write_workbook(path, data_rows):
    rows = [_row(1, ["Tour Co Ltd"]), _row(2, ["Transaction Detail"]), _row(5, HEADERS)]
    rows += [_row(6 + i, r, date_cols=(0,)) for i, r in enumerate(data_rows)]
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             + "".join(rows) + "</sheetData></worksheet>")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", CT)
        z.writestr("xl/workbook.xml", WB)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/styles.xml", STYLES)
        z.writestr("xl/worksheets/sheet1.xml", sheet)


ROWS = [
    [45839, "#290000001", None, "Ann", "Invoice", "AR", 105, 0],
    [45840, "INV-2", None, "Bob", "Tour #290000002 deposit", "AR", 210.5, 210.5],
    [45841, None, "FH-77", "Cy", "Expense", "Fuel", -32.25, None],
]


def test_decode_renders_whole_numbers_and_dates():
    folder = tempfile.mkdtemp(prefix="workbooks-")
    path = os.path.join(folder, "jan.xlsx")
    write_workbook(path, ROWS)
    with open(path, "rb") as f:
        rows = dict(decode_workbook("jan.xlsx", f.read()))
    assert rows[5][1:4] == ["Date", "#", "FH booking ID"]
    assert rows[6][1] == "2025-07-01" and rows[6][7] == "105"
    assert rows[7][7] == "210.5"


def test_workbooks_read_into_the_ledger_table(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    write_workbook(os.path.join(folder, "jan.xlsx"), ROWS)
    write_workbook(os.path.join(folder, "feb.xlsx"), ROWS[:1])
    ledger = read_ledger_workbooks(spark, folder)
    got = {(r.export_file, r.sheet_row): r for r in ledger.collect()}
    assert len(got) == 4
    first = got[("jan.xlsx", 6)]
    assert (first.txn_number, first.amount, first.open_balance, first.txn_date) == (
        "#290000001", Decimal("105.00"), Decimal("0.00"), dt.date(2025, 7, 1))
    assert got[("jan.xlsx", 8)].amount == Decimal("-32.25") and got[("jan.xlsx", 8)].open_balance is None
    ids = {r.sheet_row: r.booking_id for r in ledger.filter("export_file = 'jan.xlsx'")
           .withColumn("booking_id", mine_booking_id()).collect()}
    assert ids == {6: "290000001", 7: "290000002", 8: "FH-77"}


def test_workbooks_of_one_name_in_two_folders(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    for year, rows in (("2025", ROWS), ("2026", ROWS[:1])):
        os.mkdir(os.path.join(folder, year))
        write_workbook(os.path.join(folder, year, "jan.xlsx"), rows)
    ledger = read_ledger_workbooks(spark, folder)
    assert sorted(r.sheet_row for r in ledger.collect()) == [6, 6, 7, 8]
