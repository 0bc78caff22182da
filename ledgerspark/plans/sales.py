"""Sales reporting, fee and journal jobs over the exports under one base folder.

Each function takes ``(spark, base_dir)`` and returns its result DataFrame;
the whole jobs also write their outputs to a fresh run folder (or ``out_dir``).
"""

from __future__ import annotations

import datetime as _dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.accounts import default_payment_account
from ..functions.planning import materialize, typed
from ..operators import fees as fee_ops
from ..operators import journal as jr
from ..operators import reports as rp
from ..session import new_run_dir
from ..sinks import writers
from ..sources import schemas
from ..sources.export_folder import read_export_folder
from ..sources.readers import (Tables, read_active_mappings, read_fees, read_payouts, read_sales,
                               read_tours, read_active_accounts)

DEFAULT_ENTRY_NUMBER = "SALES-JOURNAL"
DEFAULT_ENTRY_DATE = _dt.date(2025, 12, 31)


class SalesInputs:
    """Typed sales rows and the dimensions the sales jobs join to."""

    def __init__(self, spark: SparkSession, base: str):
        self.tables = Tables(spark, base)

    @property
    def txns(self) -> DataFrame:
        return self.tables["txn_export"]

    @property
    def sales(self) -> DataFrame:
        return read_sales(self.txns)

    @property
    def schedule(self) -> DataFrame:
        t = self.tables
        return fee_ops.fee_schedule(t["tours"], t["fees"], t["tour_fees"])

    @property
    def mappings(self) -> DataFrame:
        return read_active_mappings(self.tables["account_mappings"])


def _summary(i: SalesInputs) -> DataFrame:
    return typed(rp.tour_summary(i.sales), rp.TOUR_SUMMARY)


# ----------------------------------------------------------------- readers

SALES_ROWS = ("payment_or_refund_id string, booking_id string, payment_or_refund string, item string, payment_type string, "
              "affiliate string, created_at timestamp, created_at_date date, pax int, "
              + ", ".join(f"{c} decimal(14,2)" for c in schemas.TXN_MONEY_COLUMNS))


def read_sales_job(spark: SparkSession, base: str) -> DataFrame:
    return typed(SalesInputs(spark, base).sales, SALES_ROWS)


def read_payouts_job(spark: SparkSession, base: str) -> DataFrame:
    return read_payouts(Tables(spark, base)["payouts"])


def read_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Tours with missing prices as 0; active accounts, active mappings and fees load alongside."""
    t = Tables(spark, base)
    dims = load_dimensions(t)
    return dims["tours"]


def load_dimensions(t: Tables) -> dict[str, DataFrame]:
    return {
        "tours": read_tours(t["tours"]),
        "accounts": read_active_accounts(t["gl_accounts"]),
        "mappings": read_active_mappings(t["account_mappings"]),
        "fees": read_fees(t["fees"]),
    }


# ------------------------------------------------------------ column jobs

FILTERED_SALES = ("payment_or_refund_id string, booking_id string, item string, payment_type string, "
                  "subtotal_paid decimal(14,2), tax_paid decimal(14,2), "
                  "receivable_from_affiliate decimal(14,2), received_from_affiliate decimal(14,2)")


def exclude_affiliate_collected(spark: SparkSession, base: str, rule: str = "any") -> DataFrame:
    return typed(rp.exclude_affiliate_collected(SalesInputs(spark, base).sales, rule), FILTERED_SALES)


def tag_sales_channel(spark: SparkSession, base: str) -> DataFrame:
    return rp.tag_sales_channel(SalesInputs(spark, base).txns)


def default_payment_accounts(spark: SparkSession, base: str) -> DataFrame:
    types = SalesInputs(spark, base).txns.select("payment_type").filter(
        F.col("payment_type").isNotNull()).distinct()
    return typed(types.withColumn("account", default_payment_account("payment_type")),
                 "payment_type string, account string")


def flag_partial_payments(spark: SparkSession, base: str) -> DataFrame:
    return rp.flag_partial_payments(SalesInputs(spark, base).sales)


# ----------------------------------------------------------------- fees

def fee_schedule(spark: SparkSession, base: str) -> DataFrame:
    return SalesInputs(spark, base).schedule


def fees_by_tour(spark: SparkSession, base: str) -> DataFrame:
    return fee_ops.fees_by_tour(SalesInputs(spark, base).schedule)


def prorate_fees(spark: SparkSession, base: str) -> DataFrame:
    i = SalesInputs(spark, base)
    return fee_ops.prorate_fees(i.sales, i.schedule)


def allocate_fees(spark: SparkSession, base: str) -> DataFrame:
    i = SalesInputs(spark, base)
    return fee_ops.allocate_fees(i.sales, i.schedule)


# --------------------------------------------------------------- reports

def tour_summary(spark: SparkSession, base: str) -> DataFrame:
    return _summary(SalesInputs(spark, base))


def format_report(spark: SparkSession, base: str) -> DataFrame:
    return rp.format_report(_summary(SalesInputs(spark, base)))


def tour_fee_split(spark: SparkSession, base: str) -> DataFrame:
    i = SalesInputs(spark, base)
    return rp.tour_fee_split(_summary(i), i.schedule)


def tour_kpis(spark: SparkSession, base: str) -> DataFrame:
    return rp.tour_kpis(_summary(SalesInputs(spark, base)))


def revenue_rollup(spark: SparkSession, base: str) -> DataFrame:
    i = SalesInputs(spark, base)
    return rp.revenue_rollup(fee_ops.with_prorated_fees(i.sales, i.schedule))


def revenue_audit(spark: SparkSession, base: str) -> DataFrame:
    i = SalesInputs(spark, base)
    rows = rp.exclude_affiliate_collected(i.sales, "sum")
    return rp.revenue_audit(fee_ops.with_prorated_fees(rows, i.schedule))


def affiliate_filter_impact(spark: SparkSession, base: str) -> DataFrame:
    i = SalesInputs(spark, base)
    return rp.affiliate_filter_impact(fee_ops.with_prorated_fees(i.sales, i.schedule))


def affiliate_revenue(spark: SparkSession, base: str) -> DataFrame:
    return rp.affiliate_revenue(SalesInputs(spark, base).sales)


def non_affiliate_revenue(spark: SparkSession, base: str) -> DataFrame:
    return rp.non_affiliate_revenue(SalesInputs(spark, base).sales)


def payment_type_revenue(spark: SparkSession, base: str) -> DataFrame:
    return rp.payment_type_revenue(SalesInputs(spark, base).sales)


def non_affiliate_refunds(spark: SparkSession, base: str) -> DataFrame:
    return rp.non_affiliate_refunds(SalesInputs(spark, base).sales)


def payment_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return rp.payment_breakdown(SalesInputs(spark, base).sales)


def payment_type_shares(spark: SparkSession, base: str) -> DataFrame:
    i = SalesInputs(spark, base)
    split = rp.tour_fee_split(_summary(i), i.schedule)
    return rp.payment_type_shares(i.sales, split)


def affiliate_commissions(spark: SparkSession, base: str) -> DataFrame:
    return rp.affiliate_commissions(SalesInputs(spark, base).sales)


def journal_details(spark: SparkSession, base: str) -> DataFrame:
    i = SalesInputs(spark, base)
    collected = rp.exclude_affiliate_collected(i.sales, "any")
    return rp.journal_details(fee_ops.full_fees(collected, i.schedule))


# --------------------------------------------------------------- journals

def _cube(i: SalesInputs) -> DataFrame:
    return materialize(jr.journal_cube(jr.collected_with_fees(i.sales, i.schedule), i.schedule, []))


def _resolved(i: SalesInputs, lines: DataFrame) -> DataFrame:
    return jr.resolve(lines, jr.account_lookup(i.mappings))


def tour_revenue_lines(spark: SparkSession, base: str) -> DataFrame:
    i = SalesInputs(spark, base)
    out = _resolved(i, jr.tour_revenue_lines(_cube(i), []))
    return typed(out.withColumnRenamed("line_key", "item"),
                 "item string, side string, account string, amount decimal(24,2)")


def fee_revenue_lines(spark: SparkSession, base: str) -> DataFrame:
    i = SalesInputs(spark, base)
    out = _resolved(i, jr.fee_revenue_lines(_cube(i), []))
    return typed(out.withColumnRenamed("line_key", "fee_name"),
                 "fee_name string, side string, account string, amount decimal(24,2)")


def tax_lines(spark: SparkSession, base: str) -> DataFrame:
    i = SalesInputs(spark, base)
    return typed(_resolved(i, jr.tax_lines(_cube(i), [])),
                 "side string, account string, amount decimal(24,2)")


def _totals(i: SalesInputs, include_processing_fees: bool = True) -> DataFrame:
    return jr.payment_type_totals(_cube(i), [], include_processing_fees)


def payment_type_totals(spark: SparkSession, base: str, include_processing_fees: bool = True) -> DataFrame:
    return typed(_totals(SalesInputs(spark, base), include_processing_fees),
                 "payment_type string, gross decimal(24,2), fee decimal(24,2), net decimal(24,2)")


def processing_fee_lines(spark: SparkSession, base: str) -> DataFrame:
    i = SalesInputs(spark, base)
    out = _resolved(i, jr.processing_fee_lines(_totals(i), []))
    return typed(out.withColumnRenamed("line_key", "payment_type"),
                 "payment_type string, leg int, side string, account string, amount decimal(24,2)")


def clearing_lines(spark: SparkSession, base: str) -> DataFrame:
    i = SalesInputs(spark, base)
    out = _resolved(i, jr.clearing_lines(_totals(i), []))
    return typed(out.withColumnRenamed("line_key", "payment_type"),
                 "payment_type string, account string, amount decimal(24,2)")


def rounding_line(spark: SparkSession, base: str) -> DataFrame:
    i = SalesInputs(spark, base)
    lines = jr.base_lines(i.sales, i.schedule, i.mappings, [])
    return typed(jr.rounding_lines(lines, i.mappings, []), "side string, account string, amount decimal(24,2)")


def journal_balance(spark: SparkSession, base: str) -> DataFrame:
    i = SalesInputs(spark, base)
    lines = jr.journal_lines(i.sales, i.schedule, i.mappings)
    return typed(jr.journal_balance(lines), JOURNAL_BALANCE)


JOURNAL_BALANCE = ("debits decimal(24,2), credits decimal(24,2), difference decimal(24,2), "
                   "lines bigint, balanced boolean")


def resolve_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Account and account ID for every key the journal can ask for."""
    i = SalesInputs(spark, base)
    sales = i.sales
    keys = (sales.select(F.lit("tour_revenue").alias("mapping_type"), F.col("item"),
                         F.concat(F.lit("Tour Revenue - "), F.col("item")).alias("fallback"))
            .unionByName(i.schedule.select(F.lit("fee_revenue").alias("mapping_type"),
                                           F.col("fee_name").alias("item"),
                                           F.concat(F.lit("Fee Revenue - "), F.col("fee_name")).alias("fallback")))
            .unionByName(sales.select(F.lit("payment_type").alias("mapping_type"),
                                      F.coalesce(F.col("payment_type"), F.lit("Unknown")).alias("item"))
                         .withColumn("fallback", default_payment_account("item")))
            .distinct())
    spark_ = sales.sparkSession
    special = spark_.createDataFrame(
        [(t, item, fb) for t, (item, fb) in jr.SPECIAL_ACCOUNTS.items()],
        "mapping_type string, item string, fallback string")
    keys = keys.withColumn("map_item", F.col("item")).unionByName(
        special.withColumn("map_item", F.lit(None).cast("string")))
    out = jr.resolve(keys, jr.account_lookup(i.mappings))
    return typed(out, "mapping_type string, item string, account string, account_id string, source string")


def _export(i: SalesInputs, entry_number: str, entry_date, group=None) -> DataFrame:
    lines = jr.journal_lines(i.sales, i.schedule, i.mappings, group)
    return jr.export_rows(lines, entry_number, entry_date, group)


EXPORT_ROWS = ("line_no int, entry_number string, entry_date date, section string, line_key string, "
               "account string, debit decimal(24,2), credit decimal(24,2), description string")


def sales_journal_export(spark: SparkSession, base: str, entry_number: str = DEFAULT_ENTRY_NUMBER,
                         entry_date=DEFAULT_ENTRY_DATE, out_dir: str | None = None) -> DataFrame:
    """Build the export journal from collected sales, check its balance and write it.

    The lines are written once, as Parquet; the CSV report, the balance and the
    result come from there.  An unbalanced journal is logged as a warning.
    """
    i = SalesInputs(spark, base)
    lines = jr.journal_lines(i.sales, i.schedule, i.mappings)
    rows = typed(jr.export_rows(lines, entry_number, entry_date), EXPORT_ROWS)
    out_dir = out_dir or new_run_dir(spark, "sales_journal_export")
    rows.write.parquet(os.path.join(out_dir, "lines"))
    saved = spark.read.schema(rows.schema).parquet(os.path.join(out_dir, "lines"))
    total = saved.agg(F.coalesce(F.sum("debit"), F.lit(0)).alias("debits"),
                      F.coalesce(F.sum("credit"), F.lit(0)).alias("credits"), F.count(F.lit(1)).alias("lines"))
    total = total.withColumn("difference", F.col("debits") - F.col("credits")).withColumn(
        "balanced", F.abs("difference") <= 0.01)
    balance = materialize(typed(total, JOURNAL_BALANCE))
    writers.run_concurrently(lambda job: writers.write_csv_report(*job), [
        (saved.orderBy("line_no"), os.path.join(out_dir, "journal")),
        (balance, os.path.join(out_dir, "balance"))])
    checked = balance.first()
    if not checked["balanced"]:
        logging.getLogger(__name__).warning("journal %s is out of balance by %s", entry_number, checked["difference"])
    return saved


POSTING = "line_no int, side string, account string, account_id string, amount decimal(24,2), balanced boolean"


def sales_journal_posting(spark: SparkSession, base: str, doc_number: str = DEFAULT_ENTRY_NUMBER,
                          txn_date=DEFAULT_ENTRY_DATE, out_dir: str | None = None) -> DataFrame:
    """Posting journal with account IDs; only a balanced journal goes to the outbox."""
    i = SalesInputs(spark, base)
    posting, dropped = jr.posting_lines(i.sales, i.schedule, i.mappings)
    out_dir = out_dir or new_run_dir(spark, "sales_journal_posting")
    writers.run_concurrently(lambda job: job[0].write.parquet(job[1]), [
        (posting, os.path.join(out_dir, "lines")),
        (dropped.select("section", "line_key", "leg", "side", "account", "amount"),
         os.path.join(out_dir, "dropped_lines"))])
    saved = spark.read.parquet(os.path.join(out_dir, "lines"))
    writers.write_outbox(jr.journal_requests(saved, doc_number, txn_date), os.path.join(out_dir, "outbox"))
    return typed(saved, POSTING)


def absorb_rounding(spark: SparkSession, base: str) -> DataFrame:
    i = SalesInputs(spark, base)
    posting, _ = jr.posting_lines(i.sales, i.schedule, i.mappings)
    return typed(posting, "line_no int, side string, account string, amount decimal(24,2), changed boolean")


def accounts_used(spark: SparkSession, base: str) -> DataFrame:
    i = SalesInputs(spark, base)
    posting, _ = jr.posting_lines(i.sales, i.schedule, i.mappings)
    out = posting.groupBy("account_id").agg(F.min_by("account", "line_no").alias("account"))
    return typed(out, "account_id string, account string")


def monthly_journals(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One journal per calendar month of transaction dates, each built on its own rows."""
    i = SalesInputs(spark, base)
    out_dir = out_dir or new_run_dir(spark, "monthly_journals")
    return write_month_lines(i, i.sales, os.path.join(out_dir, "lines"))


def write_month_lines(i: SalesInputs, sales: DataFrame, folder: str) -> DataFrame:
    """Write the journal lines of every month of ``sales``, partitioned by month, and return the months' balances."""
    sales = sales.withColumn("month", F.trunc("created_at_date", "month"))
    lines = jr.journal_lines(sales, i.schedule, i.mappings, ["month"])
    rows = jr.export_rows(lines, DEFAULT_ENTRY_NUMBER, F.col("month"), ["month"])
    rows.write.partitionBy("month").parquet(folder)
    saved = sales.sparkSession.read.schema(rows.schema).parquet(folder)
    bal = saved.groupBy("month").agg(
        F.coalesce(F.sum("debit"), F.lit(0)).cast("decimal(24,2)").alias("debits"),
        F.coalesce(F.sum("credit"), F.lit(0)).cast("decimal(24,2)").alias("credits"),
        F.count(F.lit(1)).alias("lines"))
    # A month whose rows yield no line still has a journal: empty, zero and balanced.
    months = sales.select("month").distinct()
    bal = months.join(bal, months["month"].eqNullSafe(bal["month"]), "left").select(
        months["month"],
        F.coalesce(bal["debits"], F.lit(0).cast("decimal(24,2)")).alias("debits"),
        F.coalesce(bal["credits"], F.lit(0).cast("decimal(24,2)")).alias("credits"),
        F.coalesce(bal["lines"], F.lit(0).cast("bigint")).alias("lines"))
    bal = bal.withColumn("difference", F.col("debits") - F.col("credits")).withColumn(
        "balanced", F.abs(F.col("difference")) <= 0.01)
    return typed(bal, "month date, " + JOURNAL_BALANCE)


def first_day_card_refunds(spark: SparkSession, base: str) -> DataFrame:
    return jr.first_day_card_refunds(SalesInputs(spark, base).sales)


def payout_check(spark: SparkSession, base: str, period_from=None, period_to=None) -> DataFrame:
    """Card revenue plus first-day card refunds against processor payouts, graded."""
    i = SalesInputs(spark, base)
    payouts = read_payouts(i.tables["payouts"])
    return jr.payout_check(i.sales, payouts, period_from, period_to)


def card_clearing_balance(spark: SparkSession, base: str) -> DataFrame:
    """What the card processor still owes, day by day."""
    i = SalesInputs(spark, base)
    return jr.card_clearing_balance(i.sales, read_payouts(i.tables["payouts"]))


def proration_impact(spark: SparkSession, base: str) -> DataFrame:
    """How much the rule of fee proration matters to fees and revenue."""
    i = SalesInputs(spark, base)
    return fee_ops.proration_impact(i.sales, i.schedule)


def journal_fee_details(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Full fees by name per collected transaction; also writes the journal details with a column per fee."""
    i = SalesInputs(spark, base)
    schedule = i.schedule
    collected = rp.exclude_affiliate_collected(i.sales, "any")
    details = fee_ops.with_fee_columns(rp.journal_details(fee_ops.full_fees(collected, schedule)), schedule)
    out_dir = out_dir or new_run_dir(spark, "journal_fee_details")
    writers.write_csv_report(details, os.path.join(out_dir, "journal_details"))
    return fee_ops.fee_details(collected, schedule)


def sales_report_exports(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the tour summary, filtered sales, journal, details and four breakdowns, with a manifest."""
    i = SalesInputs(spark, base)
    sales = i.sales
    collected = rp.exclude_affiliate_collected(sales, "any")
    lines = jr.journal_lines(sales, i.schedule, i.mappings)
    datasets = {
        "tour_summary": typed(rp.tour_summary(sales), rp.TOUR_SUMMARY),
        "filtered_sales": typed(collected, FILTERED_SALES),
        "journal": typed(jr.export_rows(lines, DEFAULT_ENTRY_NUMBER, DEFAULT_ENTRY_DATE), EXPORT_ROWS),
        "journal_details": rp.journal_details(fee_ops.full_fees(collected, i.schedule)),
        "affiliate_revenue": rp.affiliate_revenue(sales),
        "non_affiliate_revenue": rp.non_affiliate_revenue(sales),
        "payment_type_revenue": rp.payment_type_revenue(sales),
        "non_affiliate_refunds": rp.non_affiliate_refunds(sales),
    }
    out_dir = out_dir or new_run_dir(spark, "sales_report_exports")
    return writers.write_bundle(datasets, out_dir, fmt="csv")


def journal_full_fee(spark: SparkSession, base: str, entry_number: str = DEFAULT_ENTRY_NUMBER,
                     entry_date=DEFAULT_ENTRY_DATE) -> DataFrame:
    """The older journal variant: full fees on direct rows plus affiliate lines."""
    i = SalesInputs(spark, base)
    lines = jr.full_fee_journal_lines(i.sales, i.schedule, i.mappings)
    return typed(jr.export_rows(lines, entry_number, entry_date), EXPORT_ROWS)


def tour_kpi_totals(spark: SparkSession, base: str) -> DataFrame:
    """The KPI report's totals row: tours, guests, revenue and refunds over the tour summary."""
    return typed(rp.tour_kpi_totals(_summary(SalesInputs(spark, base))),
                 "tours bigint, guests bigint, revenue decimal(24,2), refunds decimal(24,2)")


def export_folder_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load a folder of CSV sales exports, whatever the order of their columns; report files that lack required ones."""
    rows, rejected = read_export_folder(spark, folder, "txn_export")
    out_dir = out_dir or new_run_dir(spark, "export_folder_load")
    rejected.select("file", F.concat_ws(", ", "missing").alias("missing")).coalesce(1).write.options(
        **writers.CSV_OPTIONS).csv(os.path.join(out_dir, "rejected"))
    return typed(read_sales(rows), SALES_ROWS)
