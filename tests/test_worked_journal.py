"""The worked journal: six transactions, prorated fees, a balanced journal and a close payout."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.operators import fees as fee_ops
from ledgerspark.operators import journal as jr
from ledgerspark.sources.readers import read_active_mappings, read_sales

from .builders import dims, txn_rows

FIRST = dt.date(2025, 7, 1)
LATER = dt.date(2025, 7, 2)

ROWS = [
    dict(item="Whale", payment_type="Credit Card", pax=2, subtotal=200, subtotal_paid=200, tax_paid=10,
         processing_fee=-6.30, created_at_date=LATER),
    dict(item="Whale", payment_type="Cash", pax=4, subtotal=400, subtotal_paid=100, tax_paid=5,
         created_at_date=LATER),
    dict(item="Bear", payment_type="Credit Card", pax=1, subtotal=100, subtotal_paid=120, tax_paid=6,
         processing_fee=-3.78, created_at_date=LATER),
    dict(item="Whale", payment_or_refund="Refund", payment_type="Credit Card", pax=2, subtotal=200,
         subtotal_paid=-50, tax_paid=-2.50, processing_fee=1.58, refund_net=-50.92, created_at_date=FIRST),
    dict(item="Walk", payment_type="Gift Card", pax=1, subtotal=0, subtotal_paid=30, tax_paid=1.50,
         created_at_date=LATER),
    dict(item="Bear", payment_type="Affiliate", pax=2, subtotal=200, subtotal_paid=200, tax_paid=10,
         receivable_from_affiliate=170, affiliate="Harbour Desk", created_at_date=LATER),
]


def _inputs(spark):
    tours, fees, tour_fees, mappings = dims(spark)
    sales = read_sales(txn_rows(spark, ROWS))
    schedule = fee_ops.fee_schedule(tours, fees, tour_fees)
    return sales, schedule, read_active_mappings(mappings)


def test_prorated_fees(spark):
    sales, schedule, _ = _inputs(spark)
    got = [r.fee for r in fee_ops.with_prorated_fees(sales, schedule).orderBy("payment_or_refund_id").collect()]
    assert got == [Decimal("16"), Decimal("8"), Decimal("5"), Decimal("4"), Decimal("0"), Decimal("10")]


def test_allocations_sum_to_the_prorated_fee(spark):
    sales, schedule, _ = _inputs(spark)
    alloc = fee_ops.allocations(sales, schedule).groupBy("payment_or_refund_id").agg(F.sum("amount").alias("a"))
    fees = fee_ops.with_prorated_fees(sales, schedule).filter(F.col("fee") > 0)
    j = fees.join(alloc, "payment_or_refund_id")
    assert j.filter(F.abs(F.col("a") - F.col("fee")) > Decimal("0.00001")).count() == 0
    assert j.count() == fees.count()


def test_journal_balances_at_481(spark):
    sales, schedule, mappings = _inputs(spark)
    lines = jr.journal_lines(sales, schedule, mappings)
    bal = jr.journal_balance(lines).first()
    assert bal.debits == Decimal("481.00") and bal.credits == Decimal("481.00") and bal.balanced
    got = {(r.section, r.line_key, r.side): r.amount for r in lines.collect()}
    assert got[("tour_revenue", "Whale", "credit")] == Decimal("276.00")
    assert got[("tour_revenue", "Whale", "debit")] == Decimal("46.00")
    assert got[("fee_revenue", "Fuel", "credit")] == Decimal("9.00")
    assert got[("fee_revenue", "Park", "debit")] == Decimal("2.50")
    assert got[("tax", "", "credit")] == Decimal("22.50")
    assert got[("processing_fee", "Credit Card", "debit")] == Decimal("8.50")
    assert got[("clearing", "Credit Card", "debit")] == Decimal("283.50")
    assert got[("clearing", "Gift Card", "debit")] == Decimal("31.50")
    assert not any(k[0] == "rounding" for k in got)
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == list(range(1, len(got) + 1))


def test_payout_gap_is_close(spark):
    sales, _, _ = _inputs(spark)
    payouts = spark.createDataFrame(
        [("po1", "m", FIRST, LATER, Decimal("330.00"), Decimal("10.00"), Decimal("320.00"), "paid")],
        "payout_id string, merchant_account string, period_start_date date, period_end_date date, "
        "gross_amount decimal(14,2), processing_fee_amount decimal(14,2), net_payout_amount decimal(14,2), "
        "status string")
    row = jr.payout_check(sales, payouts).first()
    assert row.card_net == Decimal("275.00")
    assert row.first_day_refunds == Decimal("50.92")
    assert row.gap == Decimal("5.92") and row.gap_status == "close"


def test_rounding_line_and_absorption_thresholds(spark):
    mappings = read_active_mappings(dims(spark)[3])

    def lines(diff):
        rows = [("tour_revenue", "A", 1, "credit", "tour_revenue", "A", "Tour Revenue - A", Decimal("100.00")),
                ("clearing", "Cash", 1, "debit", "payment_type", "Cash", "Cash - Operating",
                 Decimal("100.00") + Decimal(diff))]
        df = spark.createDataFrame(rows, "section string, line_key string, leg int, side string, "
                                         "mapping_type string, map_item string, fallback string, "
                                         "amount decimal(24,2)")
        return jr.resolve(df, jr.account_lookup(mappings))

    for diff, expect_line in (("0.01", False), ("0.02", True), ("5.00", True), ("5.01", False)):
        assert (jr.rounding_lines(lines(diff), mappings, []).count() == 1) == expect_line, diff
    for diff, balanced in (("0.01", True), ("0.05", True), ("0.06", False)):
        absorbed = jr.absorb_rounding(jr.number_lines(lines(diff), []), [])
        assert all(r.balanced == balanced for r in absorbed.collect()), diff
        assert absorbed.filter("changed").count() == (1 if diff == "0.05" else 0)


def test_export_order_and_posting_drops(spark):
    sales, schedule, _ = _inputs(spark)
    mappings = read_active_mappings(spark.createDataFrame([
        ("tour_revenue", "Whale", "Tours:Whale", "revenue", "101", True, None),
        ("payment_type", "Credit Card", "Card Clearing", "asset", "201", True, None),
        ("payment_type", "Cash", "Cash - Operating", "asset", "202", True, None),
    ], "mapping_type string, item string, account string, account_type string, account_id string, "
       "is_active boolean, updated_at timestamp"))
    lines = jr.journal_lines(sales, schedule, mappings).orderBy("line_no").collect()
    order = [jr.SECTION_ORDER[r.section] for r in lines]
    assert order == sorted(order)
    tour = [(r.side, r.line_key) for r in lines if r.section == "tour_revenue"]
    assert tour == sorted(tour, key=lambda t: (t[0] != "credit", t[1]))
    posting, dropped = jr.posting_lines(sales, schedule, mappings)
    kept = posting.orderBy("line_no").collect()
    assert [r.line_no for r in kept] == list(range(1, len(kept) + 1))
    assert all(r.account_id is not None for r in kept)
    assert {(r.section, r.leg) for r in dropped.filter("section = 'processing_fee'").collect()} == {
        ("processing_fee", 1), ("processing_fee", 2)}
    assert {r.account for r in kept} == {"Tours:Whale", "Card Clearing", "Cash - Operating"}
