"""Monthly journals rebuilt where transactions changed, and folders of differing CSV exports; all rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from ledgerspark.plans import refresh, sales
from ledgerspark.plans.sales import SalesInputs
from ledgerspark.session import new_run_dir
from ledgerspark.sinks import commit_log
from ledgerspark.sources.readers import read_sales

from .builders import txn_rows


class Inputs(SalesInputs):
    """Sales inputs over tables given as DataFrames."""

    def __init__(self, tables):
        self.tables = tables


def test_only_changed_months_are_rebuilt(spark):
    from .builders import dims
    tours, fees, tour_fees, mappings = dims(spark)
    i = Inputs({"tours": tours, "fees": fees, "tour_fees": tour_fees, "account_mappings": mappings})
    row = lambda n, month, paid=50: {"payment_or_refund_id": n, "booking_id": n, "gross": paid, "subtotal": paid, "subtotal_paid": paid,
                                     "created_at_date": month and dt.date(2025, month, 5)}
    first = [row("a", 6), row("b", 7), row("b", 7), row("c", None), row("d", 9)]
    store = new_run_dir(spark, "store")

    def run(rows):
        out = refresh.refresh_months(spark, store, i, read_sales(txn_rows(spark, rows)))
        return {r.month and r.month.month: r for r in out.collect()}

    assert all(r.rebuilt and r.debits_before is None for r in run(first).values())
    again = run(first[::-1])
    assert not any(r.rebuilt for r in again.values()) and commit_log.versions(spark, store) == [1]
    # July loses a repeated row, September all its rows; August is new.
    later = run([*first[:2], first[3], row("e", 8)])
    assert {m for m, r in later.items() if r.rebuilt} == {7, 8} and set(later) == {6, 7, 8, None}
    assert later[7].debits_before == again[7].debits and later[7].debits < again[7].debits and later[8].debits_before is None
    lines = refresh.read_month_lines(spark, store)
    assert {r.month and r.month.month for r in lines.select("month").distinct().collect()} == {6, 7, 8, None}
    assert {r.month and r.month.month for r in refresh.read_month_lines(spark, store, 1).select("month").distinct().collect()} \
        == {6, 7, 9, None}


def test_refreshed_journals_equal_a_full_run(spark, tables_dir):
    txns = spark.read.parquet(f"{tables_dir}/txn_export.parquet")
    earlier = txns.filter("created_at < '2025-03-01' and payment_or_refund = 'Payment'")
    columns = ["month", "debits", "credits", "lines", "balanced"]
    got = refresh.monthly_journals_refresh(spark, tables_dir, earlier).select(columns)
    full = sales.monthly_journals(spark, tables_dir).select(columns)
    assert full.count() == got.count() and not full.exceptAll(got).count()


def write(folder, name, *lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write("\n".join(lines) + "\n")


def test_files_with_columns_in_any_order(spark):
    folder = tempfile.mkdtemp(prefix="export folder-")
    write(folder, "a b.csv", "payment_or_refund_id,booking_id, item ,payment_or_refund,cancelled,net,gross,extra,affiliate",
          'P1,#1,"Whale, ""big""\nand é ",Payment,No,$9.50,"$1,010.00",x,', "P1,#1,Walk,Payment,No,,,,A")
    write(folder, "b.csv", "Bookings", "gross, payment_or_refund ,booking_id,payment_or_refund_id,item,cancelled,net,created_at",
          '$2.00,Refund,#2,P2, Bookings ,No,$1.00,2025-07-01 10:00:00.000001')
    write(folder, "bad.csv", "payment_or_refund_id,item", "P3,Whale")
    out = new_run_dir(spark, "load")
    rows = {(r.payment_or_refund_id, r.item): r for r in sales.export_folder_load(spark, folder, out).collect()}
    assert set(rows) == {("P1", 'Whale, "big"\nand é '), ("P1", "Walk"), ("P2", " Bookings ")}
    whale, refund = rows["P1", 'Whale, "big"\nand é '], rows["P2", " Bookings "]
    assert (str(whale.gross), str(whale.net), whale.affiliate, rows["P1", "Walk"].affiliate) == ("1010.00", "9.50", None, "A")
    assert (str(refund.gross), refund.payment_or_refund, refund.created_at.microsecond) == ("2.00", "Refund", 1)
    rejected = spark.read.option("header", True).csv(os.path.join(out, "rejected")).collect()
    assert len(rejected) == 1 and rejected[0].file.endswith("bad.csv") and "booking_id" in rejected[0].missing
