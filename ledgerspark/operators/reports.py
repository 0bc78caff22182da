"""Sales reports: tour summary, fee split, KPIs, revenue rollups, breakdowns.

Inputs are sales rows from :func:`ledgerspark.sources.readers.read_sales`
(money zero-on-bad, items present).  Every report is one grouped aggregation
with conditional sums, so partial aggregation runs map-side and a hot tour
costs no more than any other.  Booking-level amounts (``subtotal``,
``total``) repeat on each of a booking's transactions and are summed once per
transaction, as the reports have always shown them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.formatting import count_text, dollars
from ..functions.money import SUM, zero_sum
from ..functions.planning import broadcast_small, typed
from ..functions.text import contains_ci, strip
from .fees import FEE

PAYMENT = "Payment"
REFUND = "Refund"


def is_direct(affiliate: Column | None = None) -> Column:
    """No named affiliate: null or exactly ''."""
    a = F.col("affiliate") if affiliate is None else affiliate
    return a.isNull() | (a == "")


def exclude_affiliate_collected(sales: DataFrame, rule: str = "any") -> DataFrame:
    """Rows whose money the operator collected itself.

    ``any`` keeps a row when receivable and received from the affiliate are
    both <= 0; ``sum`` keeps it when their sum is <= 0.
    """
    rec, got = F.col("receivable_from_affiliate"), F.col("received_from_affiliate")
    if rule == "any":
        return sales.filter((rec <= 0) & (got <= 0))
    if rule == "sum":
        return sales.filter(rec + got <= 0)
    raise ValueError(f"unknown affiliate rule {rule!r}")


def tag_sales_channel(txns: DataFrame) -> DataFrame:
    out = txns.select(
        "payment_or_refund_id",
        F.coalesce(strip("affiliate") != "", F.lit(False)).alias("has_named_affiliate"),
        contains_ci("payment_type", "affiliate").alias("is_affiliate_type"),
        F.coalesce(F.col("payment_or_refund") == PAYMENT, F.lit(False)).alias("is_payment"),
        F.coalesce(F.col("payment_or_refund") == REFUND, F.lit(False)).alias("is_refund"),
    )
    return out


def tour_summary(sales: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Per item with a direct row: direct-row sums, and all rows as ``bookings``."""
    direct = is_direct()

    def dsum(c):
        return zero_sum(F.when(direct, F.col(c)))

    out = sales.groupBy(*group, "item").agg(
        F.coalesce(F.sum(F.when(direct, F.col("pax"))), F.lit(0)).cast("bigint").alias("pax"),
        dsum("subtotal_paid").alias("subtotal_paid"),
        dsum("tax_paid").alias("tax_paid"),
        dsum("payment_gross").alias("gross_payments"),
        dsum("refund_gross").alias("total_refunds"),
        dsum("receivable_from_affiliate").alias("receivable_from_affiliate"),
        dsum("received_from_affiliate").alias("received_from_affiliate"),
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(direct).alias("_direct_rows"),
    ).filter(F.col("_direct_rows") > 0).drop("_direct_rows")
    return out


TOUR_SUMMARY = (
    "item string, pax bigint, subtotal_paid decimal(24,2), tax_paid decimal(24,2), "
    "gross_payments decimal(24,2), total_refunds decimal(24,2), "
    "receivable_from_affiliate decimal(24,2), received_from_affiliate decimal(24,2), bookings bigint"
)


def format_report(summary: DataFrame) -> DataFrame:
    money = ("subtotal_paid", "tax_paid", "gross_payments", "total_refunds",
             "receivable_from_affiliate", "received_from_affiliate")
    return summary.select(
        "item", count_text(F.col("pax")).alias("pax"),
        *[dollars(F.col(c)).alias(c) for c in money],
        count_text(F.col("bookings")).alias("bookings"))


def tour_fee_split(summary: DataFrame, schedule: DataFrame) -> DataFrame:
    """Fee revenue (fees per person x guests) and tour revenue net of fees per tour."""
    per_tour = (schedule.groupBy("tour_name").agg(
        F.sum("per_person_amount").cast("decimal(24,2)").alias("fees_per_person"),
        F.array_sort(F.collect_list(F.struct("fee_name", "per_person_amount"))).alias("fees")))
    j = summary.join(broadcast_small(per_tour, from_dimensions=True), summary["item"] == per_tour["tour_name"], "left")
    has = F.col("tour_name").isNotNull()
    fee_rev = (F.col("fees_per_person") * F.col("pax")).cast(SUM)
    positive = F.filter("fees", lambda x: x["per_person_amount"] * F.col("pax") > 0)
    details = F.array_join(F.transform(positive, lambda x: F.concat(
        x["fee_name"], F.lit(": $"), (x["per_person_amount"] * F.col("pax")).cast(SUM).cast("string"))),
        "; ")
    out = j.select(
        "item", "pax", "subtotal_paid",
        F.when(has, F.col("fees_per_person")).otherwise(F.lit(0)).cast(SUM).alias("fees_per_person"),
        F.when(has, fee_rev).otherwise(F.lit(0)).cast(SUM).alias("fee_revenue"),
        F.when(has, F.greatest(F.lit(0), F.col("subtotal_paid") - fee_rev))
        .otherwise(F.col("subtotal_paid")).cast(SUM).alias("tour_revenue_net"),
        F.when(~has, F.lit("No fees mapped"))
        .when(F.size(positive) == 0, F.lit("No fees")).otherwise(details).alias("fee_details"),
    )
    return typed(out, "item string, pax bigint, subtotal_paid decimal(24,2), "
                      "fees_per_person decimal(24,2), fee_revenue decimal(24,2), "
                      "tour_revenue_net decimal(24,2), fee_details string")


def tour_kpis(summary: DataFrame) -> DataFrame:
    """Revenue, net after refunds, revenue per guest and a dense revenue rank.

    The rank runs over the per-tour summary (one row per tour), never over
    transactions.
    """
    guests = F.when(F.col("pax") == 0, F.lit(1)).otherwise(F.col("pax"))
    out = summary.select(
        "item", "pax", F.col("subtotal_paid").alias("revenue"),
        (F.col("gross_payments") - F.abs("total_refunds")).alias("net_after_refunds"),
        (F.col("subtotal_paid").cast("double") / guests).alias("revenue_per_guest"),
    ).withColumn("revenue_rank", F.dense_rank().over(Window.orderBy(F.desc("revenue"))))
    return typed(out, "item string, pax bigint, revenue decimal(24,2), "
                      "net_after_refunds decimal(24,2), revenue_per_guest double, revenue_rank int")


def tour_kpi_totals(summary: DataFrame) -> DataFrame:
    return summary.agg(F.count(F.lit(1)).alias("tours"), F.sum("pax").alias("guests"),
                       F.sum("subtotal_paid").alias("revenue"),
                       F.sum("total_refunds").alias("refunds"))


# ---------------------------------------------------------------- rollups

def _signed_amounts() -> tuple[Column, Column]:
    """(what a transaction paid without its fees, its fees), both negative for refunds."""
    paid, fee, payment = F.col("subtotal_paid"), F.col("fee"), F.col("payment_or_refund") == PAYMENT
    return F.when(payment, paid - fee).otherwise(paid + fee), F.when(payment, fee).otherwise(-fee)


def _kind_rollup(with_fees: DataFrame, extra: bool) -> DataFrame:
    kind = F.col("payment_or_refund")
    ex_fee, signed_fee = _signed_amounts()
    rows = with_fees.filter(kind.isin(PAYMENT, REFUND))
    aggs = [F.sum(ex_fee).cast(FEE).alias("ex_fee"), F.sum(signed_fee).cast(FEE).alias("fees")]
    if extra:
        aggs += [F.count(F.lit(1)).alias("rows"), F.sum("subtotal_paid").cast(SUM).alias("subtotal_paid")]
    by_item = rows.groupBy(kind.alias("kind"), "item").agg(*aggs)

    # Totals come from the per-item rows (one row per kind and item), so an
    # absent kind still yields a zero total.
    def tot(c, k, dtype):
        return F.coalesce(F.sum(F.when(F.col("kind") == k, F.col(c))), F.lit(0)).cast(dtype)

    cols = [("ex_fee", FEE), ("fees", FEE)] + ([("rows", "bigint"), ("subtotal_paid", SUM)] if extra else [])
    totals = by_item.agg(*[tot(c, k, t).alias(f"{k}_{c}") for c, t in cols for k in (PAYMENT, REFUND)])
    lines = []
    for label, parts in (("Payment Total", (PAYMENT,)), ("Refund Total", (REFUND,)),
                         ("Grand Total", (PAYMENT, REFUND))):
        lines.append(totals.select(
            F.lit(label).alias("kind"), F.lit("").alias("item"),
            *[sum((F.col(f"{k}_{c}") for k in parts[1:]), F.col(f"{parts[0]}_{c}")).cast(t).alias(c)
              for c, t in cols]))
    out = by_item
    for line in lines:
        out = out.unionByName(line)
    return out


def revenue_rollup(with_fees: DataFrame) -> DataFrame:
    return typed(_kind_rollup(with_fees, extra=False),
                 "kind string, item string, ex_fee decimal(28,6), fees decimal(28,6)")


def revenue_audit(with_fees: DataFrame) -> DataFrame:
    out = _kind_rollup(with_fees, extra=True).withColumn("tie_out", F.col("ex_fee") + F.col("fees"))
    return typed(out, REVENUE_AUDIT)


REVENUE_AUDIT = ("kind string, item string, rows bigint, subtotal_paid decimal(24,2), "
                 "ex_fee decimal(28,6), fees decimal(28,6), tie_out decimal(28,6)")


def affiliate_filter_impact(with_fees: DataFrame) -> DataFrame:
    """Grand totals of the revenue audit with and without the affiliate filter, in one pass over the rows."""
    ex_fee, fees = _signed_amounts()
    kept = F.col("receivable_from_affiliate") + F.col("received_from_affiliate") <= 0
    measures = {"rows": F.lit(1), "subtotal_paid": F.col("subtotal_paid"), "ex_fee": ex_fee, "fees": fees}

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast(FEE)

    totals = with_fees.filter(F.col("payment_or_refund").isin(PAYMENT, REFUND)).agg(*[
        F.struct(total(c).alias("unfiltered"), total(F.when(kept, c)).alias("filtered")).alias(m)
        for m, c in measures.items()])
    tie_out = F.struct(*[(F.col(f"ex_fee.{side}") + F.col(f"fees.{side}")).cast(FEE).alias(side)
                         for side in ("unfiltered", "filtered")])
    lines = F.array(*[F.struct(F.lit(m).alias("metric"), c["unfiltered"].alias("unfiltered"),
                               c["filtered"].alias("filtered"))
                      for m, c in [*((m, F.col(m)) for m in measures), ("tie_out", tie_out)]])
    out = totals.select(F.inline(lines)).withColumn("difference", F.col("unfiltered") - F.col("filtered"))
    return typed(out, "metric string, unfiltered decimal(28,6), filtered decimal(28,6), "
                      "difference decimal(28,6)")


# ------------------------------------------------------------- breakdowns

def affiliate_revenue(sales: DataFrame) -> DataFrame:
    rows = sales.filter(contains_ci("payment_type", "affiliate"))
    out = rows.groupBy("item").agg(
        *[zero_sum(F.col(c)).alias(c) for c in ("subtotal", "total", "total_paid",
                                                "receivable_from_affiliate", "received_from_affiliate")],
        F.sum("pax").cast("bigint").alias("pax"),
    ).withColumn("position", F.col("received_from_affiliate") - F.col("receivable_from_affiliate"))
    return typed(out, "item string, subtotal decimal(24,2), total decimal(24,2), "
                      "total_paid decimal(24,2), receivable_from_affiliate decimal(24,2), "
                      "received_from_affiliate decimal(24,2), pax bigint, position decimal(24,2)")


def non_affiliate_revenue(sales: DataFrame) -> DataFrame:
    rows = sales.filter(~contains_ci("payment_type", "affiliate"))
    out = rows.groupBy("item").agg(
        zero_sum(F.col("subtotal")).alias("subtotal"), zero_sum(F.col("total")).alias("total"),
        F.sum("pax").cast("bigint").alias("pax"), F.count(F.lit(1)).alias("rows"))
    return typed(out, "item string, subtotal decimal(24,2), total decimal(24,2), pax bigint, rows bigint")


def payment_type_revenue(sales: DataFrame) -> DataFrame:
    kind = F.col("payment_or_refund")
    rows = sales.filter(F.col("payment_type").isNotNull())
    out = rows.groupBy("item", "payment_type").agg(
        zero_sum(F.when(kind == PAYMENT, F.col("subtotal"))).alias("revenue_subtotal"),
        zero_sum(F.when(kind == PAYMENT, F.col("total"))).alias("revenue_total"),
        F.abs(zero_sum(F.when(kind == REFUND, F.col("subtotal")))).alias("refund_subtotal"),
        F.abs(zero_sum(F.when(kind == REFUND, F.col("total")))).alias("refund_total"),
        F.count_if(kind == PAYMENT).alias("_payments"),
    ).filter(F.col("_payments") > 0).withColumns({
        "net_subtotal": F.col("revenue_subtotal") - F.col("refund_subtotal"),
        "net_total": F.col("revenue_total") - F.col("refund_total"),
    })
    return typed(out, "item string, payment_type string, revenue_subtotal decimal(24,2), "
                      "revenue_total decimal(24,2), refund_subtotal decimal(24,2), "
                      "refund_total decimal(24,2), net_subtotal decimal(24,2), net_total decimal(24,2)")


def non_affiliate_refunds(sales: DataFrame) -> DataFrame:
    rows = sales.filter((F.col("payment_or_refund") == REFUND) & ~contains_ci("payment_type", "affiliate"))
    out = rows.groupBy("item").agg(
        F.abs(zero_sum(F.col("subtotal"))).alias("refund_subtotal"),
        F.abs(zero_sum(F.col("total"))).alias("refund_total"),
        F.count(F.lit(1)).alias("refunds"))
    return typed(out, "item string, refund_subtotal decimal(24,2), refund_total decimal(24,2), refunds bigint")


def payment_breakdown(sales: DataFrame) -> DataFrame:
    out = (sales.filter(F.col("payment_type").isNotNull())
           .groupBy("item", "payment_type").agg(zero_sum(F.col("total_paid")).alias("total_paid"))
           .filter(F.col("total_paid") > 0))
    return typed(out, "item string, payment_type string, total_paid decimal(24,2)")


def payment_type_shares(sales: DataFrame, fee_split: DataFrame) -> DataFrame:
    """Each tour's net tour revenue and fee revenue split by payment-type share."""
    by_type = (sales.filter(F.col("payment_type").isNotNull())
               .groupBy("item", "payment_type").agg(zero_sum(F.col("total_paid")).alias("paid")))
    split = fee_split.select("item", "tour_revenue_net", "fee_revenue")
    j = by_type.join(split, "item", "inner")
    w = Window.partitionBy("item")
    total = F.sum("paid").over(w)
    types = F.count(F.lit(1)).over(w)
    share = F.when(total > 0, F.col("paid").cast("double") / total.cast("double")).otherwise(
        F.lit(1.0) / types)
    out = j.withColumn("share", share).withColumns({
        "tour_revenue": F.col("tour_revenue_net").cast("double") * F.col("share"),
        "fee_revenue": F.col("fee_revenue").cast("double") * F.col("share"),
    })
    return typed(out, "item string, payment_type string, paid decimal(24,2), share double, "
                      "tour_revenue double, fee_revenue double")


def flag_partial_payments(sales: DataFrame) -> DataFrame:
    rows = sales.filter(F.col("payment_or_refund") == PAYMENT)
    out = rows.select(
        "payment_or_refund_id", "booking_id", "subtotal", "subtotal_paid",
        (F.abs(F.col("subtotal_paid") - F.col("subtotal")) > 0.01).alias("is_partial"),
        F.when(F.col("subtotal") != 0,
               F.col("subtotal_paid").cast("double") / F.col("subtotal").cast("double")).alias("paid_ratio"))
    return typed(out, "payment_or_refund_id string, booking_id string, subtotal decimal(14,2), "
                      "subtotal_paid decimal(14,2), is_partial boolean, paid_ratio double")


def affiliate_commissions(sales: DataFrame) -> DataFrame:
    """Per named affiliate: commission expense, collections and payables."""
    rows = sales.filter(F.col("affiliate").isNotNull() & (F.col("affiliate") != ""))
    rec, got = F.col("receivable_from_affiliate"), F.col("received_from_affiliate")
    pay, paid = F.col("payable_to_affiliate"), F.col("paid_to_affiliate")
    collects = (rec > 0) | (got > 0)
    owes = ~collects & ((pay > 0) | (paid > 0))
    collection = F.when(collects, rec + got)
    payable = F.when(owes, pay + paid)
    commission = (F.when(collects, F.col("total_paid") - (rec + got))
                  .when(owes, pay + paid).otherwise(F.lit(0)))
    out = rows.groupBy("affiliate").agg(
        zero_sum(F.when(commission > 0, commission)).alias("commission"),
        zero_sum(collection).alias("receivable"),
        zero_sum(payable).alias("payable"))
    return typed(out, "affiliate string, commission decimal(24,2), receivable decimal(24,2), "
                      "payable decimal(24,2)")


def journal_details(collected_with_full_fees: DataFrame) -> DataFrame:
    kind = F.col("payment_or_refund")
    zero = F.lit(0).cast("decimal(14,2)")
    out = collected_with_full_fees.select(
        "payment_or_refund_id", "item", "pax", "total_fees",
        (F.col("subtotal_paid") - F.col("total_fees")).alias("subtotal_ex_fees"),
        (F.col("subtotal_paid") + F.col("tax_paid")).alias("total_amount"),
        F.when(kind == PAYMENT, F.col("tax_paid")).otherwise(zero).alias("vat_payments"),
        F.when(kind == REFUND, F.abs("tax_paid")).otherwise(zero).alias("vat_refunds"),
        F.when(kind == PAYMENT, "Revenue").when(kind == REFUND, "Refund").otherwise("Unknown")
        .alias("transaction_type"))
    return typed(out, "payment_or_refund_id string, item string, pax int, total_fees decimal(24,2), "
                      "subtotal_ex_fees decimal(24,2), total_amount decimal(24,2), "
                      "vat_payments decimal(14,2), vat_refunds decimal(14,2), transaction_type string")

