"""Worked reconciliation cases: a clean booking, a cancelled open one, an FH- code, a one-cent gap."""

from __future__ import annotations

from decimal import Decimal

from ledgerspark.operators import reconcile as rec
from ledgerspark.sources import schemas
from ledgerspark.sources.readers import matchable, read_bookings, with_mined_ids

from .builders import money

BOOKINGS = [
    ("#290000001", "No", "Paid", 105, 5, 105, 0),
    ("#290000002", "Yes", "Unpaid", 210, 10, 0, 210),
    ("#290000003", "No", "Paid", 315, 15, 315, 0),
    ("#290000004", "Cancelled", "Partially Paid", 420, 20, 100, 320),
    ("#290000005", "No", "Paid", 100.01, 0, 100.01, 0),
    (None, "No", "Paid", 50, 0, 50, 0),
]
LEDGER = [
    ("INV-1", "290000001", "Invoice", 105, 5, 0),
    ("#290000002", None, "Invoice", 210, 10, 210),
    ("INV-3", "FH-290000003", "Invoice", 315, 15, 0),
    ("INV-4", None, "Invoice #290000004 tour", 420, 20, 0),
    ("CM-4", " 290000004 ", "Credit memo", -320, 0, 0),
    ("INV-5", None, "Booking #290000005", 100, 0, 0),
]


def _frames(spark):
    b = spark.createDataFrame(
        [(bid, c, p, "Ann", "Whale", 2, money(t), money(paid), money(tax), money(due), "$0.00", "$0.00", None, None)
         for bid, c, p, t, tax, paid, due in BOOKINGS], schemas.BOOKING_EXPORT)
    led = spark.createDataFrame(
        [("jan.xlsx", i + 6, doc, ded, "Posting", "Ann", memo, "AR", None, Decimal(str(a)), Decimal(str(a)),
          Decimal(str(o)), Decimal(str(t)), None, None, None)
         for i, (doc, ded, memo, a, t, o) in enumerate(LEDGER)], schemas.LEDGER_EXPORT)
    return read_bookings(b), with_mined_ids(led)


def test_mined_ids(spark):
    _, ledger = _frames(spark)
    assert [r.booking_id for r in ledger.orderBy("sheet_row").collect()] == [
        "290000001", "290000002", "FH-290000003", "290000004", "290000004", "290000005"]


def test_reports(spark):
    bookings, ledger = _frames(spark)
    ledger = matchable(ledger)
    assert [r.booking_id for r in rec.missing_bookings(bookings, ledger).collect()] == ["290000003"]
    assert [r.booking_id for r in rec.cancelled_but_open(bookings, ledger).collect()] == ["290000002"]
    diffs = rec.amount_differences(bookings, rec.ledger_net_by_booking(ledger)).collect()
    assert [r.booking_id for r in diffs] == ["290000002"]
    d = diffs[0]
    assert (d.total_difference, d.tax_difference, d.due_difference) == (
        Decimal("-210.00"), Decimal("-10.00"), Decimal("-210.00"))
    summary = {r.report: r.rows for r in rec.reconciliation_summary({
        "missing_bookings": rec.missing_bookings(bookings, ledger),
        "cancelled_but_open": rec.cancelled_but_open(bookings, ledger),
        "amount_differences": rec.amount_differences(bookings, rec.ledger_net_by_booking(ledger)),
        "payment_differences": rec.cancelled_but_open(bookings, ledger).limit(0),
    }).collect()}
    assert summary == {"missing_bookings": 1, "cancelled_but_open": 1, "amount_differences": 1,
                       "payment_differences": 0, "total": 3}
