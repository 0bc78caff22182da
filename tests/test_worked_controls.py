"""Worked cases of the control reports: three-way match, export audit, card clearing, fees and proration."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerspark.operators import audit
from ledgerspark.operators import fees as fee_ops
from ledgerspark.operators import journal as jr
from ledgerspark.operators import reconcile as rec
from ledgerspark.sources.readers import read_sales

from .builders import dims, txn_rows


def test_three_way_match(spark):
    bookings = spark.createDataFrame([("1", D("10.00")), ("2", None), ("", D("5.00"))], "booking_id string, total_paid decimal(14,2)")
    payments = spark.createDataFrame([("1", D("9.00"), D("1.01")), ("3", D("7.00"), None)],
                                     "booking_id string, subtotal_paid decimal(14,2), tax_paid decimal(14,2)")
    ledger = spark.createDataFrame([("1", D("12.00"), D("2.00")), ("2", D("0.02"), None)],
                                   "booking_id string, amount decimal(14,2), open_balance decimal(14,2)")
    got = {r.booking_id: tuple(r)[1:] for r in rec.three_way(bookings, payments, ledger).collect()}
    assert got == {
        "1": (True, True, True, D("10.00"), D("10.01"), D("10.00"), True),
        "2": (True, False, True, D("0.00"), D("0.00"), D("0.02"), False),
        "3": (False, True, False, D("0.00"), D("7.00"), D("0.00"), False),
    }


def test_export_audit_counts_copies_and_keeps_bad_rows(spark):
    good = {"payment_or_refund_id": "A", "booking_id": "#41"}
    bad = {"payment_or_refund_id": "B", "booking_id": " # ", "item": "nan", "total": "N/A", "net": " "}
    rows = audit.bad_rows(txn_rows(spark, [good, good, good, bad, bad]), audit.row_problems("txn_export"))
    assert {(r.row.payment_or_refund_id, r.copies) for r in rows.collect()} == {("A", 3), ("B", 2)}
    got = {tuple(r)[1:] for r in audit.problem_counts(rows, "txn_export").collect()}
    assert got == {("", "repeated_row", 3), ("booking_id", "missing_key", 2), ("item", "missing_item", 2),
                   ("total", "unreadable_money", 2)}


def test_card_clearing_balance_runs_over_all_days(spark):
    third = {"created_at": dt.datetime(2025, 7, 3, 12), "created_at_date": None}
    sale = {"payment_or_refund_id": "A", "subtotal_paid": 100, "tax_paid": 5, "processing_fee": -3}
    sales = read_sales(txn_rows(spark, [
        sale, sale, {"subtotal_paid": 50, "payment_type": "Cash"},
        {"payment_or_refund": "Refund", "subtotal_paid": -20, "tax_paid": -1, **third}]))
    payouts = spark.createDataFrame([(dt.date(2025, 7, 2), D("60.00"), "paid"), (dt.date(2025, 7, 2), D("9.00"), " FAILED ")],
                                    "period_end_date date, net_payout_amount decimal(14,2), status string")
    got = [tuple(r) for r in jr.card_clearing_balance(sales, payouts).orderBy("day").collect()]
    assert got == [(dt.date(2025, 7, 1), D("102.00"), D("0.00"), D("102.00")),
                   (dt.date(2025, 7, 2), D("0.00"), D("60.00"), D("42.00")),
                   (dt.date(2025, 7, 3), D("-21.00"), D("0.00"), D("21.00"))]


def test_proration_rules(spark):
    tours, fees, tour_fees, _ = dims(spark)
    schedule = fee_ops.fee_schedule(tours, fees, tour_fees)
    sales = read_sales(txn_rows(spark, [
        {"pax": 2, "subtotal": 100, "subtotal_paid": 150},  # 16.00 of fees, 1.5 times paid
        {"pax": 1, "subtotal": 30, "subtotal_paid": -10},  # 8.00, a negative payment of a third
        {"payment_or_refund": "Refund", "pax": -1, "subtotal": -100, "subtotal_paid": -50},  # 8.00, half
        {"item": "Walk", "pax": 1, "subtotal": 20, "subtotal_paid": 20}]))
    got = {(r.rule, r.kind): (r.fees, r.ex_fee) for r in fee_ops.proration_impact(sales, schedule).collect()}
    assert got == {
        ("application", "Payment"): (D("18.666667"), D("141.333333")),
        ("application", "Refund"): (D("-4.000000"), D("-46.000000")),
        ("capped", "Payment"): (D("13.333333"), D("146.666667")),
        ("capped", "Refund"): (D("-4.000000"), D("-46.000000")),
        ("uncapped", "Payment"): (D("21.333333"), D("138.666667")),
        ("uncapped", "Refund"): (D("-4.000000"), D("-46.000000")),
    }
    empty = fee_ops.proration_impact(sales.limit(0), schedule).collect()
    assert len(empty) == 6 and {(r.fees, r.ex_fee) for r in empty} == {(D(0), D(0))}


def test_fee_details_and_columns(spark):
    tours, fees, tour_fees, _ = dims(spark)
    schedule = fee_ops.fee_schedule(tours, fees, tour_fees)
    sales = read_sales(txn_rows(spark, [{"payment_or_refund_id": "A", "pax": 3}, {"payment_or_refund_id": "B", "pax": 0},
                                        {"payment_or_refund_id": "C", "pax": 1, "item": "Walk"}]))
    got = {(r.payment_or_refund_id, r.fee_name, r.amount) for r in fee_ops.fee_details(sales, schedule).collect()}
    assert got == {("A", "Park", D("15.00")), ("A", "Fuel", D("9.00"))}
    wide = fee_ops.with_fee_columns(sales.selectExpr("payment_or_refund_id as fuel", "item", "pax"), schedule)
    assert wide.columns == ["fuel", "item", "pax", "Fuel 2", "Park"]
    assert {tuple(r)[0:1] + tuple(r)[3:] for r in wide.collect()} == {
        ("A", D("9.00"), D("15.00")), ("B", D("0.00"), D("0.00")), ("C", D("0.00"), D("0.00"))}
