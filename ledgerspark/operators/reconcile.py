"""Booking reconciliation: bookings and payments against the ledger.

Inputs are the typed tables of :mod:`ledgerspark.sources.readers`:
``bookings`` (read_bookings), ``payments`` (read_payments) and ``ledger``
rows with a mined ``booking_id`` (matchable ledger rows unless noted).

The ledger is aggregated to one row per booking before it meets the
bookings, so each fact join is booking-keyed on both sides and partial
aggregation happens map-side.  Two amounts differ when they are more than one
cent apart; exact decimals make a one-cent gap never a difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import SUM, zero_sum
from ..functions.planning import typed
from ..functions.text import flag_in, strip

TOLERANCE = 0.01


def _gap(c) -> "F.Column":
    return F.abs(c) > F.lit(TOLERANCE)


def _has_key(c: str = "booking_id"):
    return F.col(c).isNotNull() & (F.col(c) != "")


# ---------------------------------------------------------------- reports

def missing_bookings(bookings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Bookings, cancelled ones included, whose ID is on no matchable ledger row."""
    ids = ledger.select("booking_id").distinct()
    out = bookings.filter(_has_key()).join(ids, "booking_id", "left_anti")
    return typed(out, "booking_id string, is_cancelled boolean, contact string, item string, "
                      "total decimal(14,2), total_paid decimal(14,2)")


def cancelled_but_open(bookings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each cancelled booking row paired with each of its open ledger rows."""
    open_rows = ledger.filter(F.col("open_balance") > 0).select(
        "booking_id", "export_file", "sheet_row", "txn_number", "open_balance")
    cancelled = bookings.filter(F.col("is_cancelled") & _has_key()).select(
        "booking_id", "contact", "item", "total", "total_paid", "amount_due")
    out = cancelled.join(open_rows, "booking_id", "inner")
    return typed(out, "booking_id string, contact string, item string, total decimal(14,2), "
                      "total_paid decimal(14,2), amount_due decimal(14,2), export_file string, "
                      "sheet_row int, txn_number string, open_balance decimal(14,2)")


def ledger_net_by_booking(ledger: DataFrame) -> DataFrame:
    """Per booking: summed amount, tax and open balance (nulls as 0) and row count."""
    out = ledger.groupBy("booking_id").agg(
        zero_sum(F.col("amount")).alias("ledger_amount"),
        zero_sum(F.col("tax_amount")).alias("ledger_tax"),
        zero_sum(F.col("open_balance")).alias("ledger_open_balance"),
        F.count(F.lit(1)).alias("ledger_rows"),
    )
    return typed(out, "booking_id string, ledger_amount decimal(24,2), ledger_tax decimal(24,2), "
                      "ledger_open_balance decimal(24,2), ledger_rows bigint")


def adjust_cancelled(df: DataFrame) -> DataFrame:
    """Cancelled bookings owe nothing; their total becomes what was kept.

    amount due -> 0; paid > 0 -> total = paid; paid null or 0 -> total, paid
    and tax -> 0; paid < 0 -> total unchanged.
    """
    c = F.col("is_cancelled")
    paid = F.col("total_paid")
    zero = F.lit(0).cast("decimal(14,2)")
    no_paid = paid.isNull() | (paid == 0)
    return df.withColumns({
        "amount_due": F.when(c, zero).otherwise(F.col("amount_due")),
        "total": F.when(c & (paid > 0), paid).when(c & no_paid, zero).otherwise(F.col("total")),
        "total_tax": F.when(c & no_paid, zero).otherwise(F.col("total_tax")),
        "total_paid": F.when(c & no_paid, zero).otherwise(paid),
    })


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def _amount_gaps(bookings: DataFrame, ledger_net: DataFrame) -> DataFrame:
    """Adjusted bookings joined to the netted ledger, rows with any gap over a cent."""
    joined = adjust_cancelled(bookings.filter(_has_key()).join(ledger_net, "booking_id", "inner"))
    return joined.withColumns({
        "total_difference": (_zero("total") - _zero("ledger_amount")).cast(SUM),
        "tax_difference": (_zero("total_tax") - _zero("ledger_tax")).cast(SUM),
        "due_difference": (_zero("amount_due") - _zero("ledger_open_balance")).cast(SUM),
    }).withColumns({
        "has_total_difference": _gap(F.col("total_difference")),
        "has_tax_difference": _gap(F.col("tax_difference")),
        "has_due_difference": _gap(F.col("due_difference")),
    }).filter(F.col("has_total_difference") | F.col("has_tax_difference") | F.col("has_due_difference"))


def amount_differences(bookings: DataFrame, ledger_net: DataFrame) -> DataFrame:
    """Booking totals, tax and due against the netted ledger; rows with any gap."""
    return typed(_amount_gaps(bookings, ledger_net), AMOUNT_DIFFERENCES)


AMOUNT_DIFFERENCES = (
    "booking_id string, is_cancelled boolean, total decimal(14,2), ledger_amount decimal(24,2), "
    "total_difference decimal(24,2), total_tax decimal(14,2), ledger_tax decimal(24,2), "
    "tax_difference decimal(24,2), amount_due decimal(14,2), ledger_open_balance decimal(24,2), "
    "due_difference decimal(24,2), has_total_difference boolean, has_tax_difference boolean, "
    "has_due_difference boolean"
)


def cancelled_not_refunded(bookings: DataFrame, ledger_net: DataFrame) -> DataFrame:
    """Cancelled rows of the amount report whose ledger still nets beyond a cent."""
    diffs = _amount_gaps(bookings, ledger_net)
    out = diffs.filter(F.col("is_cancelled") & _gap(F.col("ledger_amount")))
    return typed(out, "booking_id string, total decimal(14,2), total_paid decimal(14,2), "
                      "ledger_amount decimal(24,2)")


def payments_by_kind(payments: DataFrame) -> DataFrame:
    """Every payment measure per (booking, kind as exported), in one pass.

    Both the per-booking summary and the per-kind report are sums of this
    aggregate, so a job needing both parses the export once.
    """
    return payments.groupBy("booking_id", "kind").agg(
        *[F.sum(c).alias(c) for c in ("gross", "net", "processing_fee", "payment_gross", "payment_net",
                                      "payment_processing_fee", "refund_gross", "refund_net",
                                      "refund_processing_fee", "tax_paid")],
        F.count("payment_gross").alias("payment_count"),
        F.count("refund_gross").alias("refund_count"),
        F.count(F.lit(1)).alias("rows"),
        F.min("created_at_date").alias("first_date"),
        F.max("created_at_date").alias("last_date"),
    ).withColumns({"is_payment": flag_in("kind", "payment"), "is_refund": flag_in("kind", "refund")})


def _payment_measures(payments: DataFrame) -> DataFrame:
    """Single payments in the columns of :func:`payments_by_kind`, for sums that don't need the kinds."""
    one = F.lit(1).cast("bigint")
    return payments.withColumns({
        "payment_count": F.when(F.col("payment_gross").isNotNull(), one).otherwise(0),
        "refund_count": F.when(F.col("refund_gross").isNotNull(), one).otherwise(0),
        "rows": one, "first_date": F.col("created_at_date"), "last_date": F.col("created_at_date"),
        "is_payment": flag_in("kind", "payment"), "is_refund": flag_in("kind", "refund")})


def payments_by_booking(payments: DataFrame, by_kind: DataFrame | None = None) -> DataFrame:
    """Per booking: gross, net and fee overall and per kind, tax, counts, dates, activity."""
    k = _payment_measures(payments) if by_kind is None else by_kind
    out = k.groupBy("booking_id").agg(
        zero_sum(F.col("gross")).alias("total_gross"),
        zero_sum(F.col("net")).alias("total_net"),
        zero_sum(F.col("processing_fee")).alias("total_fee"),
        zero_sum(F.col("payment_gross")).alias("payment_gross"),
        zero_sum(F.col("payment_net")).alias("payment_net"),
        zero_sum(F.col("payment_processing_fee")).alias("payment_fee"),
        F.abs(zero_sum(F.col("refund_gross"))).alias("refund_gross"),
        F.abs(zero_sum(F.col("refund_net"))).alias("refund_net"),
        F.abs(zero_sum(F.col("refund_processing_fee"))).alias("refund_fee"),
        zero_sum(F.col("tax_paid")).alias("tax_paid"),
        F.sum("payment_count").alias("payment_count"),
        F.sum("refund_count").alias("refund_count"),
        F.coalesce(F.sum(F.when(F.col("is_payment"), F.col("rows"))), F.lit(0)).alias("payment_rows"),
        F.coalesce(F.sum(F.when(F.col("is_refund"), F.col("rows"))), F.lit(0)).alias("refund_rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ).withColumns({
        "activity": F.col("payment_gross") + F.col("refund_gross"),
        "net_amount": F.col("payment_net") - F.col("refund_net"),
        "net_fee": F.col("total_fee"),
    })
    return typed(out, PAYMENTS_BY_BOOKING)


PAYMENTS_BY_BOOKING = (
    "booking_id string, total_gross decimal(24,2), total_net decimal(24,2), "
    "total_fee decimal(24,2), payment_gross decimal(24,2), payment_net decimal(24,2), "
    "payment_fee decimal(24,2), refund_gross decimal(24,2), refund_net decimal(24,2), "
    "refund_fee decimal(24,2), tax_paid decimal(24,2), payment_count bigint, refund_count bigint, "
    "payment_rows bigint, refund_rows bigint, first_date date, last_date date, "
    "activity decimal(24,2), net_amount decimal(24,2), net_fee decimal(24,2)"
)


def ledger_activity_by_booking(ledger: DataFrame) -> DataFrame:
    """Per booking: positive and negative ledger amounts, totals, dates and rows."""
    amt = F.col("amount")
    out = ledger.groupBy("booking_id").agg(
        zero_sum(F.when(amt > 0, amt)).alias("ledger_payments"),
        zero_sum(F.when(amt < 0, -amt)).alias("ledger_refunds"),
        zero_sum(amt).alias("ledger_amount"),
        zero_sum(F.col("net_amount")).alias("ledger_net_amount"),
        zero_sum(F.col("tax_amount")).alias("ledger_tax"),
        zero_sum(F.col("open_balance")).alias("ledger_open_balance"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.count(F.lit(1)).alias("ledger_rows"),
    ).withColumn("ledger_activity", F.col("ledger_payments") + F.col("ledger_refunds"))
    return typed(out, "booking_id string, ledger_payments decimal(24,2), "
                      "ledger_refunds decimal(24,2), ledger_activity decimal(24,2), "
                      "ledger_amount decimal(24,2), ledger_net_amount decimal(24,2), "
                      "ledger_tax decimal(24,2), ledger_open_balance decimal(24,2), "
                      "first_date date, last_date date, ledger_rows bigint")


def _gap_label(payment_gross, pd, refund_gross, rd):
    missing_payment = (payment_gross > 0) & (pd > TOLERANCE)
    missing_refund = (refund_gross > 0) & (rd > TOLERANCE)
    return (F.when(rd < -TOLERANCE, "Extra Refund in QB")
            .when(pd < -TOLERANCE, "Extra Payment in QB")
            .when(missing_payment & missing_refund, "Missing Payment & Refund in QB")
            .when(missing_refund, "Missing Refund in QB")
            .when(missing_payment, "Missing Payment in QB")
            .otherwise("None"))


def _payments_vs_ledger(by_payment: DataFrame, by_ledger: DataFrame) -> DataFrame:
    p = by_payment.select("booking_id", "activity", "payment_gross", "refund_gross", "tax_paid",
                          "payment_rows", "refund_rows")
    led = by_ledger.select("booking_id", "ledger_activity", "ledger_payments", "ledger_refunds",
                           "ledger_tax", "ledger_rows")
    j = p.join(led, "booking_id", "inner")
    return j.withColumns({
        "activity_difference": F.col("activity") - F.col("ledger_activity"),
        "payment_difference": F.col("payment_gross") - F.col("ledger_payments"),
        "refund_difference": F.col("refund_gross") - F.col("ledger_refunds"),
        "tax_difference": F.col("tax_paid") - F.col("ledger_tax"),
        "count_difference": F.col("payment_rows") + F.col("refund_rows") - F.col("ledger_rows"),
    }).withColumn("gap_type", _gap_label(F.col("payment_gross"), F.col("payment_difference"),
                                         F.col("refund_gross"), F.col("refund_difference")))


def classify_payment_gaps(by_payment: DataFrame, by_ledger: DataFrame) -> DataFrame:
    """Every booking present on both sides, labelled with its missing or extra kind."""
    return typed(_payments_vs_ledger(by_payment, by_ledger),
                 "booking_id string, payment_difference decimal(24,2), "
                 "refund_difference decimal(24,2), gap_type string")


def payment_differences(by_payment: DataFrame, by_ledger: DataFrame) -> DataFrame:
    """Bookings whose payment activity and ledger activity disagree."""
    j = _payments_vs_ledger(by_payment, by_ledger).withColumns({
        "has_activity_difference": _gap(F.col("activity_difference")),
        "has_payment_difference": _gap(F.col("payment_difference")),
        "has_refund_difference": _gap(F.col("refund_difference")),
        "has_tax_difference": _gap(F.col("tax_difference")),
        "has_count_difference": F.col("count_difference") != 0,
    })
    out = j.filter(F.col("has_activity_difference") | F.col("has_payment_difference")
                   | F.col("has_refund_difference") | F.col("has_tax_difference")
                   | F.col("has_count_difference") | (F.col("gap_type") != "None"))
    return typed(out, PAYMENT_DIFFERENCES)


PAYMENT_DIFFERENCES = (
    "booking_id string, activity_difference decimal(24,2), payment_difference decimal(24,2), "
    "refund_difference decimal(24,2), tax_difference decimal(24,2), count_difference bigint, "
    "has_activity_difference boolean, has_payment_difference boolean, "
    "has_refund_difference boolean, has_tax_difference boolean, has_count_difference boolean, "
    "gap_type string"
)


def attach_notes(report: DataFrame, notes: DataFrame, report_label: str,
                 key: str = "booking_id") -> DataFrame:
    """Left-join a report's latest notes; a booking without one gets ''."""
    n = notes.filter(F.col("report") == report_label).select(
        F.col("booking_id").alias("_note_key"), F.col("notes"))
    out = report.join(n, report[key] == n["_note_key"], "left").drop("_note_key")
    return out.withColumn("notes", F.coalesce(F.col("notes"), F.lit("")))


def three_way(bookings: DataFrame, payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every booking of the three sources: where it is found, and whether the money collected agrees.

    Inputs hold each source row once.  The sources are stacked and summed by
    booking, so one shuffle of partial sums serves all three.
    """
    def side(df: DataFrame, name: str, amount) -> DataFrame:
        return df.filter(_has_key()).select("booking_id", F.lit(name).alias("side"), amount.cast(SUM).alias("amount"))

    stacked = (side(bookings, "booking", _zero("total_paid"))
               .unionByName(side(payments, "payments", _zero("subtotal_paid") + _zero("tax_paid")))
               .unionByName(side(ledger, "ledger", _zero("amount") - _zero("open_balance"))))
    sides = {"in_bookings": "booking", "in_payments": "payments", "in_ledger": "ledger"}
    out = stacked.groupBy("booking_id").agg(
        *[F.max(F.col("side") == s).alias(flag) for flag, s in sides.items()],
        *[zero_sum(F.when(F.col("side") == s, F.col("amount"))).alias(f"{s}_paid") for s in sides.values()])
    paid = [F.col(f"{s}_paid") for s in sides.values()]
    out = out.withColumn("agrees", ~_gap(F.greatest(*paid) - F.least(*paid)))
    return typed(out, "booking_id string, in_bookings boolean, in_payments boolean, in_ledger boolean, "
                      "booking_paid decimal(24,2), payments_paid decimal(24,2), ledger_paid decimal(24,2), "
                      "agrees boolean")


# --------------------------------------------------------------- summaries

def payment_totals(payments: DataFrame) -> DataFrame:
    out = payments.agg(
        zero_sum(F.when(F.col("is_payment"), F.col("net"))).alias("payments_net"),
        F.abs(zero_sum(F.when(F.col("is_refund"), F.col("net")))).alias("refunds_net"),
    ).withColumn("balance", F.col("payments_net") - F.col("refunds_net"))
    return typed(out, "payments_net decimal(24,2), refunds_net decimal(24,2), balance decimal(24,2)")


def payments_by_booking_kind(payments: DataFrame, by_kind: DataFrame | None = None) -> DataFrame:
    k = payments_by_kind(payments) if by_kind is None else by_kind
    out = k.select("booking_id", "kind",
                   *[F.coalesce(F.col(c), F.lit(0)).cast(SUM).alias(c) for c in ("net", "gross", "processing_fee",
                                                                                 "tax_paid")])
    return typed(out, "booking_id string, kind string, net decimal(24,2), gross decimal(24,2), "
                      "processing_fee decimal(24,2), tax_paid decimal(24,2)")


def status_counts(raw_bookings: DataFrame, raw_ledger: DataFrame) -> DataFrame:
    """Bookings per raw paid and cancelled text; ledger rows open or closed."""
    stacked = raw_bookings.select(
        F.explode(F.array(
            F.struct(F.lit("paid_status").alias("field"), F.col("paid_status").alias("value")),
            F.struct(F.lit("cancelled").alias("field"), F.col("cancelled").alias("value")),
        )).alias("s")).select("s.field", "s.value").filter(F.col("value").isNotNull())
    books = stacked.groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows"))
    ledger = (raw_ledger.select(F.when(F.col("open_balance") > 0, "open").otherwise("closed").alias("value"))
              .groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit("ledger_open").alias("field"), "value", "rows"))
    return typed(books.unionByName(ledger), "field string, value string, rows bigint")


def source_overview(bookings: DataFrame, ledger_with_ids: DataFrame, payments: DataFrame) -> DataFrame:
    """Headline counts and sums of each source, one row per (source, metric)."""
    def dec(c):
        return c.cast(SUM)

    b = bookings.agg(
        dec(F.count(F.lit(1))).alias("rows"),
        dec(F.count_if(F.col("is_paid"))).alias("paid"),
        dec(F.count_if(F.col("is_cancelled"))).alias("cancelled"),
        dec(F.count_if(_has_key())).alias("with_id"),
        zero_sum(F.col("total_paid")).alias("total_paid"),
    )
    l_ = ledger_with_ids.agg(
        dec(F.count(F.lit(1))).alias("rows"),
        dec(F.count_if(F.col("booking_id").isNotNull())).alias("with_id"),
        zero_sum(F.col("net_amount")).alias("net_amount"),
        zero_sum(F.col("open_balance")).alias("open_balance"),
    )
    p = payments.agg(
        dec(F.count(F.lit(1))).alias("rows"),
        dec(F.count_if(F.col("is_payment"))).alias("payments"),
        dec(F.count_if(F.col("is_refund"))).alias("refunds"),
        zero_sum(F.col("net")).alias("net"),
    )

    def melt(df, source):
        return df.unpivot([], df.columns, "metric", "value").select(
            F.lit(source).alias("source"), "metric", "value")

    out = melt(b, "bookings").unionByName(melt(l_, "ledger")).unionByName(melt(p, "payments"))
    return typed(out, "source string, metric string, value decimal(24,2)")


def amount_difference_stats(diffs: DataFrame) -> DataFrame:
    out = diffs.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_difference").alias("total_gap_sum"),
        F.avg(F.col("total_difference").cast("double")).alias("total_gap_mean"),
        F.max(F.abs("total_difference")).alias("total_gap_max_abs"),
        F.count_if(F.col("has_total_difference")).alias("total_flags"),
        F.count_if(F.col("has_tax_difference")).alias("tax_flags"),
        F.count_if(F.col("has_due_difference")).alias("due_flags"),
    )
    return typed(out, "rows bigint, total_gap_sum decimal(24,2), total_gap_mean double, "
                      "total_gap_max_abs decimal(24,2), total_flags bigint, tax_flags bigint, "
                      "due_flags bigint")


def payment_issue_stats(diffs: DataFrame) -> DataFrame:
    out = diffs.groupBy("gap_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("activity_difference").alias("activity_gap_sum"),
        F.max(F.abs("activity_difference")).alias("activity_gap_max_abs"),
        F.count_if(F.col("has_payment_difference")).alias("payment_flags"),
        F.count_if(F.col("has_refund_difference")).alias("refund_flags"),
        F.count_if(F.col("has_tax_difference")).alias("tax_flags"),
        F.count_if(F.col("has_count_difference")).alias("count_flags"),
        F.count_if(F.col("has_activity_difference")).alias("activity_flags"),
    )
    return typed(out, "gap_type string, rows bigint, activity_gap_sum decimal(24,2), "
                      "activity_gap_max_abs decimal(24,2), payment_flags bigint, refund_flags bigint, "
                      "tax_flags bigint, count_flags bigint, activity_flags bigint")


REPORT_NAMES = ("missing_bookings", "cancelled_but_open", "amount_differences", "payment_differences")


def reconciliation_summary(reports: dict[str, DataFrame]) -> DataFrame:
    """Row count of each discrepancy report (0 when empty) and their total.

    Each report contributes one partial count; the four counts meet in one
    small union, so no report is collected.
    """
    counts = None
    for name in REPORT_NAMES:
        c = reports[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    total = counts.agg(F.sum("rows").alias("rows")).select(F.lit("total").alias("report"), "rows")
    return typed(counts.unionByName(total), "report string, rows bigint")


def notes_coverage(with_notes: DataFrame) -> DataFrame:
    out = with_notes.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(strip("notes") != "").alias("with_notes"),
    )
    return typed(out, "rows bigint, with_notes bigint")
