"""CSV exports with a banner line, read into the declared schemas.

The bookings below are made up for the test.
"""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest

from ledgerspark.sources.readers import MissingColumnError, read_bookings, read_export_csv

LINES = [
    "Bookings",
    "Booking ID,Cancelled?,Paid Status,Contact,Item,# of Pax,Total,Total Paid,Amount Due,Created At Date",
    '#290000001,No,Paid,Ann,Whale,2,"$1,234.50",$1234.50,$0.00,2025-07-01',
    '#290000002, yes ,Unpaid,"Bo, Jr",Whale,x,N/A,,$50.00,not a date',
]


def _write(lines):
    folder = tempfile.mkdtemp(prefix="csv-export-")
    path = os.path.join(folder, "bookings.csv")
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_banner_csv_reads_into_bookings(spark):
    raw = read_export_csv(spark, _write(LINES), "booking_export", banner="Bookings")
    rows = {r.booking_id: r for r in read_bookings(raw).collect()}
    assert set(rows) == {"290000001", "290000002"}
    a, b = rows["290000001"], rows["290000002"]
    assert (a.total, a.total_paid, a.pax, a.is_paid, a.is_cancelled) == (
        Decimal("1234.50"), Decimal("1234.50"), 2, True, False)
    assert (b.total, b.total_paid, b.pax, b.is_cancelled, b.contact, b.created_at_date) == (
        None, None, None, True, "Bo, Jr", None)


def test_missing_required_column_fails(spark):
    lines = [LINES[0], "Booking ID,Paid Status,Total,Total Paid", "#1,Paid,$1.00,$1.00"]
    with pytest.raises(MissingColumnError):
        read_export_csv(spark, _write(lines), "booking_export", banner="Bookings")


def test_payments_export_with_sales_banner(spark):
    from ledgerspark.sources.readers import read_payments
    lines = [
        "Sales",
        "Payment or Refund ID,Booking ID,Payment or Refund,Cancelled?,Gross,Net,Processing Fee,Created At Date",
        '7001,#4100000001,Payment,No,"$1,050.00","$1,018.50",-$31.50,2025-07-01',
        '7002,#4100000001, refund ,No,-$50.00,-$50.92,$0.92,2025-07-02',
        '7003,4100000002,Payment,No,N/A,,$0.00,',
    ]
    raw = read_export_csv(spark, _write(lines), "txn_export", banner="Sales")
    rows = {r.payment_or_refund_id: r for r in read_payments(raw).collect()}
    assert (rows["7001"].gross, rows["7001"].net, rows["7001"].processing_fee) == (
        Decimal("1050.00"), Decimal("1018.50"), Decimal("-31.50"))
    assert rows["7002"].is_refund and not rows["7002"].is_payment and rows["7002"].net == Decimal("-50.92")
    assert (rows["7003"].gross, rows["7003"].net, rows["7003"].booking_id) == (None, None, "4100000002")


def test_files_of_a_folder_share_one_header(spark):
    folder = os.path.dirname(_write(LINES))
    with open(os.path.join(folder, "later.csv"), "w") as f:
        f.write("\n".join([*LINES[:2], LINES[2].replace("290000001", "290000003")]) + "\n")
    raw = read_export_csv(spark, folder, "booking_export", banner="Bookings")
    assert sorted(r.booking_id for r in raw.select("booking_id").collect()) == ["#290000001", "#290000002", "#290000003"]


def test_a_file_with_other_columns_fails(spark):
    folder = os.path.dirname(_write(LINES))
    swapped = LINES[1].replace("Total,Total Paid", "Total Paid,Total")
    with open(os.path.join(folder, "later.csv"), "w") as f:
        f.write("\n".join([LINES[0], swapped, LINES[2]]) + "\n")
    raw = read_export_csv(spark, folder, "booking_export", banner="Bookings")
    with pytest.raises(Exception, match="other columns"):
        raw.select("total").collect()
