"""Sales jobs over small written tables: the full-fee journal, the accounts of a posting journal, report folders."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal as D

import pytest

from ledgerspark.plans import sales

from .builders import dims, txn_rows

ROWS = [
    dict(item="Whale", pax=2, subtotal=200, subtotal_paid=200, tax_paid=10),
    dict(item="Whale", payment_type="Cash", pax=4, subtotal=400, subtotal_paid=100, tax_paid=5),
    dict(item="Whale", payment_or_refund="Refund", pax=2, subtotal=200, subtotal_paid=-50, tax_paid=-2.50),
    dict(item="Bear\nWatch", payment_type="Cash", pax=1, subtotal=30, subtotal_paid=30),
    dict(item="Bear", payment_type="Affiliate", pax=2, subtotal=200, subtotal_paid=200, tax_paid=10, total_paid=210,
         receivable_from_affiliate=170, affiliate="Harbour Desk"),
    dict(item="Bear", payment_type="Cash", pax=1, subtotal=100, subtotal_paid=100, total_paid=100,
         payable_to_affiliate=15, affiliate="Ferry Kiosk"),
]


@pytest.fixture(scope="module")
def base(spark):
    folder = tempfile.mkdtemp(prefix="sales-tables-")
    tours, fees, tour_fees, _ = dims(spark)
    mappings = spark.createDataFrame([
        ("tour_revenue", "Whale", "Tours:Whale", "revenue", "101", True, None),
        ("payment_type", "Credit Card", "Card Clearing", "asset", "201", True, None),
        ("payment_type", "Cash", "Till", "asset", "202", True, None),
        ("fee", "Park", "Fees:Park", "revenue", None, True, None),
    ], "mapping_type string, item string, account string, account_type string, account_id string, "
       "is_active boolean, updated_at timestamp")
    for name, table in {"txn_export": txn_rows(spark, ROWS), "tours": tours, "fees": fees, "tour_fees": tour_fees,
                        "account_mappings": mappings}.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_full_fee_journal(spark, base):
    lines = sales.journal_full_fee(spark, base).collect()
    got = {(r.section, r.line_key, r.account, r.debit, r.credit) for r in lines
           if r.section in ("tour_revenue", "fee_revenue", "affiliate")}
    credit = {(s, k, c) for s, k, _, d, c in got if c}
    debit = {(s, k, d) for s, k, _, d, c in got if d}
    # Full fees, however little was paid: Whale has 8.00 a head, of which 5.00 are for the park.
    assert credit == {("tour_revenue", "Whale", D("252.00")), ("tour_revenue", "Bear\nWatch", D("30.00")),
                      ("fee_revenue", "Park", D("30.00")), ("fee_revenue", "Fuel", D("18.00")),
                      ("affiliate", "Ferry Kiosk", D("15.00"))}
    assert debit == {("tour_revenue", "Whale", D("34.00")), ("fee_revenue", "Park", D("10.00")),
                     ("fee_revenue", "Fuel", D("6.00")), ("affiliate", "Ferry Kiosk", D("15.00")),
                     ("affiliate", "Harbour Desk", D("40.00")), ("affiliate", "Harbour Desk", D("170.00"))}
    accounts = {a: d for s, _, a, d, _ in got if s == "affiliate"}
    assert accounts == {"Affiliate Commission Expense": accounts["Affiliate Commission Expense"],
                        "Affiliate Payable - Ferry Kiosk": None, "Affiliate Receivable - Harbour Desk": D("40.00"),
                        "Affiliate Receipts - Harbour Desk": D("170.00")}
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))


def test_accounts_used(spark, base):
    assert {tuple(r) for r in sales.accounts_used(spark, base).collect()} == {
        ("101", "Tours:Whale"), ("201", "Card Clearing"), ("202", "Till")}


def test_report_exports(spark, base):
    out = tempfile.mkdtemp(prefix="sales-reports-")
    rows = {r.dataset: r.rows for r in sales.sales_report_exports(spark, base, out).collect()}

    def report(name):
        return spark.read.options(header=True, multiLine=True).csv(os.path.join(out, name)).collect()

    assert rows["filtered_sales"] == 5 and rows["journal_details"] == 5
    assert {name: len(report(name)) for name in rows} == rows
    revenue = {(r["item"], r["payment_type"]): r for r in report("payment_type_revenue")}
    assert ("Bear\nWatch", "Cash") in revenue
    assert sorted(r["subtotal_paid"] for r in report("filtered_sales")) == ["-50.00", "100.00", "100.00", "200.00", "30.00"]


def test_affiliate_filter_impact(spark, base):
    got = {r.metric: (r.unfiltered, r.filtered, r.difference) for r in sales.affiliate_filter_impact(spark, base).collect()}
    assert got["rows"] == (D(6), D(5), D(1))
    assert got["subtotal_paid"] == got["tie_out"] == (D(580), D(380), D(200))
    # Prorated: 16 + 8 - 4 for Whale, 5 and 10 for Bear.
    assert got["fees"] == (D(35), D(25), D(10))
