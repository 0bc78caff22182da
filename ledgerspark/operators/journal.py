"""Double-entry journals from sales, their balance checks, and the payout check.

A journal is built from the sales rows the operator collected itself:

* tour revenue: per tour, credit ex-fee payments, debit ex-fee refunds;
* fee revenue: per fee name, credit allocated payment fees, debit refund fees;
* sales tax: credit tax on payments, debit tax returned on refunds;
* processing fees: per payment type, expense against the type's clearing account;
* clearing: per payment type, debit the gross collected;
* rounding: a balancing line for an imbalance over a cent and at most $5.

Every group-by carries the ``group`` columns, so one job can build a journal per
month, company or upload at once; with no group columns there is one journal.
Lines are aggregates (one per tour, fee or payment type and side), so a
journal has as many lines as the business has distinct keys, whatever the
number of transactions.  Amounts are summed exactly and rounded to cents once
per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.accounts import default_payment_account
from ..functions.formatting import utc_date
from ..functions.money import SUM, zero_sum
from ..functions.planning import broadcast_small, materialize, typed
from ..functions.text import contains_ci, flag_in, strip
from .fees import FEE, full_share, prorated, with_prorated_fees
from .reports import PAYMENT, REFUND, exclude_affiliate_collected, is_direct

SECTIONS = ("tour_revenue", "fee_revenue", "tax", "processing_fee", "clearing", "affiliate", "rounding")
SECTION_ORDER = {name: i + 1 for i, name in enumerate(SECTIONS)}

# The three special accounts: mapping type, the key under which the journal
# asks for it, and the account used when no mapping exists.
SPECIAL_ACCOUNTS = {
    "processing_fee_expense": ("Processing Fees", "Processing Fee Expense"),
    "sales_vat_liability": ("Sales VAT", "Sales Tax Payable"),
    "rounding_difference_expense": ("Rounding Difference", "Rounding Difference"),
}
ROUNDING_LIMIT = 5.00
ABSORB_LIMIT = 0.05
PREFERRED_ABSORB_ACCOUNTS = ("Cash - Operating", "Credit Card Clearing", "PayPal Clearing",
                             "Bank Transfer Clearing")

LINE_COLUMNS = ("section", "line_key", "leg", "side", "mapping_type", "map_item", "fallback", "amount")


def _cents(c: Column) -> Column:
    return F.round(c, 2).cast(SUM)


def _line(section: str, key: Column, leg: int, side: Column | str, mapping_type: str,
          map_item: Column, fallback: Column, amount: Column) -> list[Column]:
    return [F.lit(section).alias("section"), key.alias("line_key"), F.lit(leg).alias("leg"),
            (F.lit(side) if isinstance(side, str) else side).alias("side"),
            F.lit(mapping_type).alias("mapping_type"), map_item.alias("map_item"),
            fallback.alias("fallback"), amount.alias("amount")]


def _two_sided(df: DataFrame, group: list[str], section: str, key: str, mapping_type: str,
               fallback: Column) -> DataFrame:
    """Turn per-key ``credit`` / ``debit`` sums into up to two lines each."""
    legs = F.explode(F.array(
        F.struct(F.lit("credit").alias("side"), F.col("credit").alias("amount")),
        F.struct(F.lit("debit").alias("side"), F.col("debit").alias("amount"))))
    out = df.select(*group, F.col(key).alias("_key"), legs.alias("l")).filter(F.col("l.amount") > 0)
    return out.select(*group, *_line(section, F.col("_key"), 1, F.col("l.side"), mapping_type,
                                     F.col("_key"), fallback_of(fallback, "_key"), _cents(F.col("l.amount"))))


def fallback_of(prefix: Column, key: str) -> Column:
    return F.concat(prefix, F.col(key))


def collected_with_fees(sales: DataFrame, schedule: DataFrame) -> DataFrame:
    """Collected rows (affiliate rule 'any') with their prorated fees."""
    return with_prorated_fees(exclude_affiliate_collected(sales, "any"), schedule)


_FEE_ELEMENT = "struct<fee_name:string,amount:decimal(28,6)>"


def journal_cube(rows: DataFrame, schedule: DataFrame, group: list[str], full: bool = False) -> DataFrame:
    """Every journal measure, pre-aggregated in one pass over the transactions.

    ``rows`` are the journal's sales rows with their ``fee`` (prorated, or
    whole with ``full``).  Each row also yields one element per named fee of
    its tour (the allocation, rounded per row and fee), so tour, fee, tax and
    payment-type lines all come from a single scan and a single shuffle.  The
    result has one row per (group, item, payment type, kind, fee name) and is
    as small as the business's distinct keys; every journal section is an
    aggregate of it.
    """
    fee_lists = schedule.groupBy("tour_name").agg(
        F.collect_list(F.struct("fee_name", "per_person_amount")).alias("_fees"))
    j = rows.join(broadcast_small(fee_lists, from_dimensions=True), rows["item"] == fee_lists["tour_name"], "left")
    pax, sp, sub = F.col("pax"), F.col("subtotal_paid"), F.col("subtotal")
    share = (lambda f: full_share(f["per_person_amount"], pax)) if full else (
        lambda f: prorated(f["per_person_amount"], pax, sp, sub))
    eligible = (pax > 0) & (F.col("fees_per_person") > 0)
    fee_elements = F.when(eligible, F.filter(F.transform(F.coalesce(F.col("_fees"), F.array()), lambda f: F.struct(
        f["fee_name"].alias("fee_name"), share(f).cast(FEE).alias("amount"))), lambda e: e["amount"] > 0)
    ).otherwise(F.array().cast(f"array<{_FEE_ELEMENT}>"))
    base = F.struct(F.lit(None).cast("string").alias("fee_name"), F.lit(None).cast(FEE).alias("amount"))
    kind, fee = F.col("payment_or_refund"), F.col("fee")
    kind_key = F.when(kind == PAYMENT, PAYMENT).when(kind == REFUND, REFUND).otherwise("other")
    exploded = j.select(
        *group, "item", F.coalesce(F.col("payment_type"), F.lit("Unknown")).alias("payment_type"),
        kind_key.alias("kind"), is_direct().alias("_direct"),
        F.when((kind == PAYMENT) & (sp - fee > 0), sp - fee).alias("_credit"),
        F.when((kind == REFUND) & (sp + fee < 0), sp + fee).alias("_debit"),
        F.col("tax_paid"), (sp + F.col("tax_paid")).alias("_gross"), F.col("processing_fee"),
        F.explode(F.concat(F.array(base), fee_elements)).alias("e"))
    is_base = F.col("e.fee_name").isNull()

    def base_sum(c):
        return F.sum(F.when(is_base, F.col(c)))

    return exploded.groupBy(*group, "item", "payment_type", "kind", F.col("e.fee_name").alias("fee_name")).agg(
        base_sum("_credit").alias("credit"), base_sum("_debit").alias("debit"),
        base_sum("tax_paid").alias("tax"), base_sum("_gross").alias("gross"),
        base_sum("processing_fee").alias("processing_fee"),
        F.count_if(is_base & F.col("_direct")).alias("direct_rows"),
        F.sum(F.col("e.amount")).alias("fee_amount"))


def _base(cube: DataFrame) -> DataFrame:
    return cube.filter(F.col("fee_name").isNull())


def tour_revenue_lines(cube: DataFrame, group: list[str]) -> DataFrame:
    """Per tour: credit ex-fee payments (rows > 0), debit ex-fee refunds (rows < 0)."""
    sums = _base(cube).groupBy(*group, "item").agg(
        F.sum("credit").alias("credit"), (-F.sum("debit")).alias("debit"))
    return _two_sided(sums, group, "tour_revenue", "item", "tour_revenue", F.lit("Tour Revenue - "))


def fee_revenue_lines(cube: DataFrame, group: list[str]) -> DataFrame:
    """Per fee name across tours: credit allocated payment fees, debit refund fees."""
    kind, amt = F.col("kind"), F.col("fee_amount")
    sums = cube.filter(F.col("fee_name").isNotNull()).groupBy(*group, "fee_name").agg(
        F.sum(F.when(kind == PAYMENT, amt)).alias("credit"),
        F.sum(F.when(kind == REFUND, amt)).alias("debit"))
    return _two_sided(sums, group, "fee_revenue", "fee_name", "fee_revenue", F.lit("Fee Revenue - "))


def tax_lines(cube: DataFrame, group: list[str]) -> DataFrame:
    kind, tax = F.col("kind"), F.col("tax")
    sums = _base(cube).groupBy(*group).agg(
        F.sum(F.when(kind == PAYMENT, tax)).alias("credit"),
        F.abs(F.sum(F.when(kind == REFUND, tax))).alias("debit"))
    legs = F.explode(F.array(
        F.struct(F.lit("credit").alias("side"), F.col("credit").alias("amount")),
        F.struct(F.lit("debit").alias("side"), F.col("debit").alias("amount"))))
    out = sums.select(*group, legs.alias("l")).filter(F.col("l.amount") > 0)
    item, fallback = SPECIAL_ACCOUNTS["sales_vat_liability"]
    return out.select(*group, *_line("tax", F.lit(""), 1, F.col("l.side"), "sales_vat_liability",
                                     F.lit(None).cast("string"), F.lit(fallback),
                                     _cents(F.col("l.amount"))))


def payment_type_totals(cube: DataFrame, group: list[str], include_processing_fees: bool = True
                        ) -> DataFrame:
    """Per payment type: gross (paid + tax), processing fee and net, over summarised tours.

    Only items with a direct row count (the tours of the tour summary).
    """
    base = _base(cube)
    w = Window.partitionBy(*group, "item")
    rows = base.withColumn("_item_direct", F.sum("direct_rows").over(w)).filter(F.col("_item_direct") > 0)
    fee = zero_sum(F.col("processing_fee")) if include_processing_fees else F.lit(0).cast(SUM)
    out = rows.groupBy(*group, "payment_type").agg(zero_sum(F.col("gross")).alias("gross"), fee.alias("fee"))
    return out.withColumn("net", (F.col("gross") + F.col("fee")).cast(SUM))


def processing_fee_lines(totals: DataFrame, group: list[str]) -> DataFrame:
    rows = totals.filter(F.col("fee") != 0)
    neg = F.col("fee") < 0
    amt = F.abs(F.col("fee")).cast(SUM)
    item, fallback = SPECIAL_ACCOUNTS["processing_fee_expense"]
    legs = F.explode(F.array(
        F.struct(F.lit(1).alias("leg"), F.when(neg, "debit").otherwise("credit").alias("side"),
                 F.lit("processing_fee_expense").alias("mapping_type"),
                 F.lit(None).cast("string").alias("map_item"), F.lit(fallback).alias("fallback")),
        F.struct(F.lit(2).alias("leg"), F.when(neg, "credit").otherwise("debit").alias("side"),
                 F.lit("payment_type").alias("mapping_type"),
                 F.col("payment_type").alias("map_item"),
                 default_payment_account("payment_type").alias("fallback"))))
    out = rows.select(*group, "payment_type", amt.alias("amount"), legs.alias("l"))
    return out.select(*group, F.lit("processing_fee").alias("section"),
                      F.col("payment_type").alias("line_key"), F.col("l.leg").alias("leg"),
                      F.col("l.side").alias("side"), F.col("l.mapping_type").alias("mapping_type"),
                      F.col("l.map_item").alias("map_item"), F.col("l.fallback").alias("fallback"),
                      F.col("amount"))


def clearing_lines(totals: DataFrame, group: list[str]) -> DataFrame:
    rows = totals.filter(F.col("gross") > 0)
    return rows.select(*group, *_line("clearing", F.col("payment_type"), 1, "debit", "payment_type",
                                      F.col("payment_type"), default_payment_account("payment_type"),
                                      F.col("gross").cast(SUM)))


def account_lookup(mappings: DataFrame) -> DataFrame:
    """Active mapping per (mapping_type, item), plus one per special type under item ``*``.

    A special type takes its smallest item's mapping.  The result is a small
    dimension and is broadcast after a size check.
    """
    active = mappings.select("mapping_type", "item", "account", "account_id")
    special = (active.filter(F.col("mapping_type").isin(*SPECIAL_ACCOUNTS))
               .groupBy("mapping_type").agg(F.min_by(F.struct("account", "account_id"), F.col("item"))
                                            .alias("m"))
               .select("mapping_type", F.lit("*").alias("item"), "m.account", "m.account_id"))
    return active.unionByName(special)


def resolve(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach account, account_id (blank as null) and source to journal lines."""
    lk = lookup.select(F.col("mapping_type").alias("_mt"), F.col("item").alias("_mi"),
                       F.col("account").alias("_acct"), F.col("account_id").alias("_aid"))
    lk = broadcast_small(lk, from_dimensions=True)
    key = F.coalesce(F.col("map_item"), F.lit("*"))
    j = lines.join(lk, (lines["mapping_type"] == lk["_mt"]) & (key == lk["_mi"]), "left")
    found = F.col("_mt").isNotNull()
    aid = F.when(found & (strip("_aid") != ""), F.col("_aid"))
    return j.withColumns({
        "account": F.when(found, F.col("_acct")).otherwise(F.col("fallback")),
        "account_id": aid,
        "source": F.when(found, "mapping").otherwise("fallback"),
    }).drop("_mt", "_mi", "_acct", "_aid")


def base_lines(sales: DataFrame, schedule: DataFrame, mappings: DataFrame, group: list[str],
               include_processing_fees: bool = True) -> DataFrame:
    """All journal lines except rounding, with accounts resolved."""
    cube = materialize(journal_cube(collected_with_fees(sales, schedule), schedule, group))
    return resolve(section_lines(cube, group, include_processing_fees), account_lookup(mappings))


def section_lines(cube: DataFrame, group: list[str], include_processing_fees: bool = True) -> DataFrame:
    """Tour, fee, tax, processing-fee and clearing lines, all from one journal cube."""
    totals = payment_type_totals(cube, group, include_processing_fees)
    return (tour_revenue_lines(cube, group)
            .unionByName(fee_revenue_lines(cube, group))
            .unionByName(tax_lines(cube, group))
            .unionByName(processing_fee_lines(totals, group))
            .unionByName(clearing_lines(totals, group)))


def rounding_lines(lines: DataFrame, mappings: DataFrame, group: list[str]) -> DataFrame:
    """A balancing line when 0.01 < |debits - credits| <= 5.00."""
    d = lines.groupBy(*group).agg(
        zero_sum(F.when(F.col("side") == "debit", F.col("amount"))).alias("debits"),
        zero_sum(F.when(F.col("side") == "credit", F.col("amount"))).alias("credits"))
    d = d.withColumn("d", F.col("debits") - F.col("credits"))
    rows = d.filter((F.abs("d") > 0.01) & (F.abs("d") <= ROUNDING_LIMIT))
    item, fallback = SPECIAL_ACCOUNTS["rounding_difference_expense"]
    out = rows.select(*group, *_line("rounding", F.lit(""), 1,
                                     F.when(F.col("d") > 0, "credit").otherwise("debit"),
                                     "rounding_difference_expense", F.lit(None).cast("string"),
                                     F.lit(fallback), F.abs("d").cast(SUM)))
    return resolve(out, account_lookup(mappings))


def journal_lines(sales: DataFrame, schedule: DataFrame, mappings: DataFrame, group: list[str] | None = None,
                  include_processing_fees: bool = True) -> DataFrame:
    """Every line of the export journal, numbered in section order per journal."""
    group = list(group or [])
    lines = base_lines(sales, schedule, mappings, group, include_processing_fees)
    lines = lines.unionByName(rounding_lines(lines, mappings, group))
    return number_lines(lines, group)


def _order_columns() -> list[Column]:
    section = F.col("section")
    section_no = F.lit(0)
    expr = None
    for name, i in SECTION_ORDER.items():
        expr = F.when(section == name, i) if expr is None else expr.when(section == name, i)
    section_no = expr
    side_no = F.when(section.isin("tour_revenue", "fee_revenue", "tax"),
                     F.when(F.col("side") == "credit", 0).otherwise(1)).otherwise(0)
    return [section_no, side_no, F.col("line_key"), F.col("leg")]


def number_lines(lines: DataFrame, group: list[str]) -> DataFrame:
    """``line_no`` from 1 per journal, in section, side, key and leg order."""
    w = Window.partitionBy(*group).orderBy(*_order_columns()) if group else \
        Window.orderBy(*_order_columns())
    return lines.withColumn("line_no", F.row_number().over(w))


def journal_balance(lines: DataFrame, group: list[str] | None = None) -> DataFrame:
    group = list(group or [])
    out = lines.groupBy(*group).agg(
        zero_sum(F.when(F.col("side") == "debit", F.col("amount"))).alias("debits"),
        zero_sum(F.when(F.col("side") == "credit", F.col("amount"))).alias("credits"),
        F.count(F.lit(1)).alias("lines"))
    return out.withColumn("difference", F.col("debits") - F.col("credits")).withColumn(
        "balanced", F.abs(F.col("difference")) <= 0.01)


def export_rows(lines: DataFrame, entry_number: str, entry_date, group: list[str] | None = None) -> DataFrame:
    """Lines as report rows: debit or credit column, description, entry number and date."""
    group = list(group or [])
    debit = F.when(F.col("side") == "debit", F.col("amount"))
    credit = F.when(F.col("side") == "credit", F.col("amount"))
    desc = F.concat_ws(" - ", F.initcap(F.regexp_replace("section", "_", " ")),
                       F.when(F.col("line_key") != "", F.col("line_key")))
    return lines.select(*group, "line_no", F.lit(entry_number).alias("entry_number"),
                        F.lit(entry_date).cast("date").alias("entry_date"), "section", "line_key",
                        "account", debit.cast(SUM).alias("debit"), credit.cast(SUM).alias("credit"),
                        desc.alias("description"))


# ----------------------------------------------------------- posting journal

def posting_lines(sales: DataFrame, schedule: DataFrame, mappings: DataFrame, group: list[str] | None = None,
                  include_processing_fees: bool = True) -> tuple[DataFrame, DataFrame]:
    """Posting lines (with account IDs, renumbered, rounding absorbed) and dropped lines."""
    group = list(group or [])
    lines = number_lines(base_lines(sales, schedule, mappings, group, include_processing_fees), group)
    pair = Window.partitionBy(*group, "section", "line_key")
    pair_ok = F.bool_and(F.col("account_id").isNotNull()).over(pair)
    keep = F.when(F.col("section") == "processing_fee", pair_ok).otherwise(F.col("account_id").isNotNull())
    marked = lines.withColumn("_keep", keep)
    dropped = marked.filter(~F.col("_keep")).drop("_keep")
    kept = marked.filter(F.col("_keep")).drop("_keep", "line_no")
    return absorb_rounding(number_lines(kept, group), group), dropped


def absorb_rounding(lines: DataFrame, group: list[str]) -> DataFrame:
    """Fold an imbalance of 0.02 to 0.05 into one line, preferring cash or clearing accounts."""
    w = Window.partitionBy(*group) if group else Window.partitionBy()
    d = (F.sum(F.when(F.col("side") == "debit", F.col("amount")).otherwise(F.lit(0))).over(w)
         - F.sum(F.when(F.col("side") == "credit", F.col("amount")).otherwise(F.lit(0))).over(w))
    df = lines.withColumn("_d", d)
    new_amount = F.when(F.col("side") == "debit", F.col("amount") - F.col("_d")).otherwise(
        F.col("amount") + F.col("_d"))
    in_range = (F.abs("_d") > 0.01) & (F.abs("_d") <= ABSORB_LIMIT)
    eligible = in_range & (new_amount >= 0)
    preferred = F.lit(False)
    for name in PREFERRED_ABSORB_ACCOUNTS:
        preferred = preferred | F.coalesce(F.col("account").contains(name), F.lit(False))
    df = df.withColumns({"_elig": eligible, "_pref": eligible & preferred})
    first_pref = F.min(F.when(F.col("_pref"), F.col("line_no"))).over(w)
    first_any = F.min(F.when(F.col("_elig"), F.col("line_no"))).over(w)
    chosen = F.coalesce(first_pref, first_any)
    df = df.withColumn("changed", F.coalesce(F.col("line_no") == chosen, F.lit(False)))
    df = df.withColumn("amount", F.when(F.col("changed"), new_amount).otherwise(F.col("amount")).cast(SUM))
    bal = (F.sum(F.when(F.col("side") == "debit", F.col("amount")).otherwise(F.lit(0))).over(w)
           - F.sum(F.when(F.col("side") == "credit", F.col("amount")).otherwise(F.lit(0))).over(w))
    return df.withColumn("balanced", F.abs(bal) <= 0.01).drop("_d", "_elig", "_pref")


def journal_requests(posting: DataFrame, doc_number: str, txn_date, group: list[str] | None = None,
                     generated_at: str = "") -> DataFrame:
    """One nested journal request per balanced journal, as JSON text."""
    group = list(group or [])
    line = F.struct(
        F.col("line_no").alias("LineNum"),
        F.lit("JournalEntryLineDetail").alias("DetailType"),
        F.struct(F.initcap("side").alias("PostingType"),
                 F.struct(F.col("account_id").alias("value"), F.col("account").alias("name"))
                 .alias("AccountRef")).alias("JournalEntryLineDetail"),
        F.col("amount").alias("Amount"),
        F.concat_ws(" - ", F.col("section"), F.col("line_key")).alias("Description"))
    agg = posting.groupBy(*group).agg(
        F.array_sort(F.collect_list(line)).alias("Line"),
        F.bool_and("balanced").alias("balanced"),
        F.count(F.lit(1)).alias("total_lines"),
        F.max(F.when(F.col("changed"), F.col("line_no"))).alias("absorbed_line"))
    body = F.struct(
        F.struct(F.lit(doc_number).alias("DocNumber"), F.lit(txn_date).cast("date").alias("TxnDate"),
                 F.lit(False).alias("Adjustment"), F.col("Line")).alias("journal_entry"),
        F.struct(F.lit("ledgerspark").alias("source"), F.lit(generated_at).alias("generated_at"),
                 F.col("total_lines"), F.lit("balanced").alias("balance_status"),
                 F.when(F.col("absorbed_line").isNotNull(),
                        F.concat(F.lit("absorbed on line "), F.col("absorbed_line").cast("string")))
                 .otherwise(F.lit("none")).alias("rounding_adjustment")).alias("metadata"))
    return agg.filter(F.col("balanced")).select(*group, F.to_json(body).alias("request"))


# ------------------------------------------------------------- payout check

CARD_WORDS = ("credit", "card", "visa", "mastercard", "amex")


def is_card(c: str = "payment_type") -> Column:
    hit = F.lit(False)
    for w in CARD_WORDS:
        hit = hit | contains_ci(c, w)
    return hit & ~contains_ci(c, "gift")


def is_credit_not_gift(c: str = "payment_type") -> Column:
    return contains_ci(c, "credit") & ~contains_ci(c, "gift")


def is_direct_card() -> Column:
    """Paid by card to the operator itself, not to an affiliate."""
    return is_card() & (F.col("receivable_from_affiliate") <= 0) & (F.col("received_from_affiliate") <= 0)


def _daily(sales: DataFrame) -> DataFrame:
    direct_card = is_direct_card()
    return sales.groupBy("created_at_date").agg(
        zero_sum(F.when(direct_card, F.col("subtotal_paid") + F.col("tax_paid") + F.col("processing_fee")))
        .alias("card_net"),
        zero_sum(F.when(direct_card, F.col("processing_fee"))).alias("card_fee"),
        F.count_if(direct_card).alias("card_rows"),
        zero_sum(F.when(is_credit_not_gift(), F.col("refund_net"))).alias("credit_refunds"))


def first_day_card_refunds(sales: DataFrame) -> DataFrame:
    """Credit-card refunds on the earliest sales date (not yet in that period's payouts)."""
    daily = _daily(sales).filter(F.col("created_at_date").isNotNull())
    out = daily.agg(F.min("created_at_date").alias("first_date"),
                    F.min_by("credit_refunds", "created_at_date").alias("r"))
    out = out.select("first_date", F.abs(F.coalesce(F.col("r"), F.lit(0))).cast(SUM).alias("refunds"))
    return typed(out, "first_date date, refunds decimal(24,2)")


def gap_status(gap: str) -> Column:
    """How well takings and payouts agree."""
    return F.when(F.abs(gap) < 10, "close").when(F.abs(gap) < 100, "reasonable").otherwise("significant")


def payout_check(sales: DataFrame, payouts: DataFrame, period_from=None, period_to=None) -> DataFrame:
    """Card net revenue plus first-day card refunds against processor payouts."""
    daily = _daily(sales)
    dated = F.col("created_at_date").isNotNull()
    card = daily.agg(
        F.sum("card_net").cast(SUM).alias("card_net"),
        F.abs(F.sum("card_fee")).cast(SUM).alias("card_fees"),
        F.sum("card_rows").alias("card_rows"),
        F.abs(F.coalesce(F.min_by(F.when(dated, F.col("credit_refunds")),
                                  F.when(dated, F.col("created_at_date"))), F.lit(0)))
        .cast(SUM).alias("first_day_refunds"))
    sel = payouts
    if period_from is not None:
        sel = sel.filter(F.col("period_end_date") >= F.lit(period_from).cast("date"))
    if period_to is not None:
        sel = sel.filter(F.col("period_end_date") <= F.lit(period_to).cast("date"))
    pay = sel.agg(zero_sum(F.col("net_payout_amount")).alias("payout_net"),
                  zero_sum(F.abs("processing_fee_amount")).alias("payout_fees"))
    # Both sides are single-row aggregates; joining them pairs one row with one row.
    j = card.withColumn("_k", F.lit(1)).join(pay.withColumn("_k", F.lit(1)), "_k").drop("_k")
    j = j.filter(F.col("card_rows") > 0)
    gap = (F.col("card_net") + F.col("first_day_refunds") - F.col("payout_net")).cast(SUM)
    out = j.withColumn("gap", gap).withColumn("gap_status", gap_status("gap"))
    return typed(out, "card_net decimal(24,2), first_day_refunds decimal(24,2), "
                      "payout_net decimal(24,2), gap decimal(24,2), gap_status string, "
                      "card_fees decimal(24,2), payout_fees decimal(24,2)")


def card_clearing_balance(sales: DataFrame, payouts: DataFrame) -> DataFrame:
    """Per day: card takings, the processor's payouts, and what it still owes after that day.

    Copies of a transaction count once and failed payouts don't count.  The
    running balance is taken over one row per calendar day.
    """
    day = F.coalesce(F.col("created_at_date"), utc_date(F.col("created_at")))
    taken = (sales.filter(is_direct_card())
             .select("payment_or_refund_id", day.alias("day"),
                     (F.col("subtotal_paid") + F.col("tax_paid") + F.col("processing_fee")).alias("takings"))
             .dropDuplicates(["payment_or_refund_id"]))
    paid = payouts.filter(~flag_in("status", "failed")).select(
        F.col("period_end_date").alias("day"), F.col("net_payout_amount").alias("payouts"))
    days = (taken.select("day", "takings").unionByName(paid, allowMissingColumns=True).groupBy("day")
            .agg(zero_sum(F.col("takings")).alias("takings"), zero_sum(F.col("payouts")).alias("payouts")))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = days.withColumn("balance", F.sum(F.col("takings") - F.col("payouts")).over(so_far))
    return typed(out, "day date, takings decimal(24,2), payouts decimal(24,2), balance decimal(28,2)")


# ------------------------------------------------------- full-fee variant

AFFILIATE_EXPENSE = "Affiliate Commission Expense"


def affiliate_lines(direct_and_named: DataFrame, group: list[str]) -> DataFrame:
    """Commission expense, payable and receivable lines per named affiliate."""
    rows = direct_and_named.filter(F.col("affiliate").isNotNull() & (F.col("affiliate") != ""))
    rec, got = F.col("receivable_from_affiliate"), F.col("received_from_affiliate")
    pay, paid = F.col("payable_to_affiliate"), F.col("paid_to_affiliate")
    collects = (rec > 0) | (got > 0)
    owes = ~collects & ((pay > 0) | (paid > 0))
    commission = F.when(collects, F.col("total_paid") - (rec + got)).when(owes, pay + paid).otherwise(F.lit(0))
    per = rows.groupBy(*group, "affiliate").agg(
        F.sum(F.when(commission > 0, commission)).alias("commission"),
        F.sum(F.when(collects, rec + got)).alias("receivable"),
        F.sum(F.when(owes, pay + paid)).alias("payable"))
    legs = F.explode(F.array(
        F.struct(F.lit(1).alias("leg"), F.lit("debit").alias("side"), F.col("commission").alias("amount"),
                 F.lit(AFFILIATE_EXPENSE).alias("fallback")),
        F.struct(F.lit(2).alias("leg"),
                 F.when(F.coalesce(F.col("payable"), F.lit(0)) > 0, "credit").otherwise("debit").alias("side"),
                 F.col("commission").alias("amount"),
                 F.when(F.coalesce(F.col("payable"), F.lit(0)) > 0,
                        F.concat(F.lit("Affiliate Payable - "), F.col("affiliate")))
                 .otherwise(F.concat(F.lit("Affiliate Receivable - "), F.col("affiliate"))).alias("fallback")),
        F.struct(F.lit(3).alias("leg"), F.lit("debit").alias("side"), F.col("receivable").alias("amount"),
                 F.concat(F.lit("Affiliate Receipts - "), F.col("affiliate")).alias("fallback"))))
    out = per.select(*group, "affiliate", legs.alias("l")).filter(F.col("l.amount") > 0)
    return out.select(*group, F.lit("affiliate").alias("section"), F.col("affiliate").alias("line_key"),
                      F.col("l.leg").alias("leg"), F.col("l.side").alias("side"),
                      F.lit("affiliate").alias("mapping_type"), F.col("affiliate").alias("map_item"),
                      F.col("l.fallback").alias("fallback"), _cents(F.col("l.amount")).alias("amount"))


def full_fee_journal_lines(sales: DataFrame, schedule: DataFrame, mappings: DataFrame,
                           group: list[str] | None = None, include_processing_fees: bool = True) -> DataFrame:
    """The older journal: full fees (ratio 1) on direct rows, plus affiliate lines.

    An affiliate's commission is debited to expense and credited to its payable
    (or debited to its receivable), and its collections are debited as
    receipts, so a journal with affiliate collections does not balance; the
    balance check reports it.
    """
    group = list(group or [])
    direct = sales.filter(is_direct())
    cube = materialize(journal_cube(with_prorated_fees(direct, schedule, full=True), schedule, group, full=True))
    lines = section_lines(cube, group, include_processing_fees)
    lines = lines.unionByName(affiliate_lines(sales, group))
    lines = resolve(lines, account_lookup(mappings))
    lines = lines.unionByName(rounding_lines(lines, mappings, group))
    return number_lines(lines, group)
