"""Reconciliation jobs over the exports under one base folder.

Each function takes ``(spark, base_dir)``, reads the landed tables under
``base_dir`` and returns the job's result DataFrame.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.planning import materialize, materialize_all, typed
from ..functions.text import flag_in, is_cancelled, strip
from ..operators import audit
from ..operators import notes as notes_ops
from ..operators import reconcile as rec
from ..sinks import writers
from ..sources import schemas
from ..sources.readers import (Tables, matchable, read_bookings, read_ledger, read_payments,
                               with_mined_ids)
from ..session import new_run_dir, output_root


class ReconciliationInputs:
    """The typed inputs of the reconciliation jobs, built once per run."""

    def __init__(self, spark: SparkSession, base: str):
        self.tables = Tables(spark, base)

    @property
    def bookings(self) -> DataFrame:
        return read_bookings(self.tables["booking_export"])

    @property
    def payments(self) -> DataFrame:
        return read_payments(self.tables["txn_export"])

    @property
    def ledger_ids(self) -> DataFrame:
        return with_mined_ids(self.tables["ledger_export"])

    @property
    def ledger(self) -> DataFrame:
        return matchable(self.ledger_ids)

    @property
    def notes(self) -> DataFrame:
        return notes_ops.latest_notes(self.tables["booking_notes"])


def read_bookings_job(spark: SparkSession, base: str) -> DataFrame:
    return read_bookings(Tables(spark, base)["booking_export"])


def read_payments_job(spark: SparkSession, base: str) -> DataFrame:
    return typed(read_payments(Tables(spark, base)["txn_export"]),
                 "payment_or_refund_id string, booking_id string, is_payment boolean, "
                 "is_refund boolean, is_cancelled boolean, gross decimal(14,2), net decimal(14,2), "
                 "processing_fee decimal(14,2), payment_gross decimal(14,2), "
                 "payment_processing_fee decimal(14,2), payment_net decimal(14,2), "
                 "refund_gross decimal(14,2), refund_processing_fee decimal(14,2), "
                 "refund_net decimal(14,2), subtotal_paid decimal(14,2), tax_paid decimal(14,2), "
                 "created_at timestamp, created_at_date date")


def read_ledger_job(spark: SparkSession, base: str) -> DataFrame:
    return read_ledger(Tables(spark, base)["ledger_export"])


def read_notes_job(spark: SparkSession, base: str) -> DataFrame:
    return ReconciliationInputs(spark, base).notes


def extract_booking_ids(spark: SparkSession, base: str) -> DataFrame:
    return typed(ReconciliationInputs(spark, base).ledger_ids,
                 "export_file string, sheet_row int, booking_id string")


def matchable_ledger(spark: SparkSession, base: str) -> DataFrame:
    return typed(ReconciliationInputs(spark, base).ledger,
                 "export_file string, sheet_row int, booking_id string, amount decimal(14,2), "
                 "tax_amount decimal(14,2), open_balance decimal(14,2)")


def missing_bookings(spark: SparkSession, base: str) -> DataFrame:
    i = ReconciliationInputs(spark, base)
    return rec.missing_bookings(i.bookings, i.ledger)


def cancelled_but_open(spark: SparkSession, base: str) -> DataFrame:
    i = ReconciliationInputs(spark, base)
    return rec.cancelled_but_open(i.bookings, i.ledger)


def ledger_net_by_booking(spark: SparkSession, base: str) -> DataFrame:
    return rec.ledger_net_by_booking(ReconciliationInputs(spark, base).ledger)


def amount_differences(spark: SparkSession, base: str) -> DataFrame:
    i = ReconciliationInputs(spark, base)
    return rec.amount_differences(i.bookings, rec.ledger_net_by_booking(i.ledger))


def cancelled_not_refunded(spark: SparkSession, base: str) -> DataFrame:
    i = ReconciliationInputs(spark, base)
    return rec.cancelled_not_refunded(i.bookings, rec.ledger_net_by_booking(i.ledger))


def payments_by_booking(spark: SparkSession, base: str) -> DataFrame:
    return rec.payments_by_booking(ReconciliationInputs(spark, base).payments)


def ledger_activity_by_booking(spark: SparkSession, base: str) -> DataFrame:
    return rec.ledger_activity_by_booking(ReconciliationInputs(spark, base).ledger)


def _payment_sides(i: ReconciliationInputs):
    return rec.payments_by_booking(i.payments), rec.ledger_activity_by_booking(i.ledger)


def payment_differences(spark: SparkSession, base: str) -> DataFrame:
    return rec.payment_differences(*_payment_sides(ReconciliationInputs(spark, base)))


def classify_payment_gaps(spark: SparkSession, base: str) -> DataFrame:
    return rec.classify_payment_gaps(*_payment_sides(ReconciliationInputs(spark, base)))


def attach_notes(spark: SparkSession, base: str) -> DataFrame:
    i = ReconciliationInputs(spark, base)
    missing = rec.missing_bookings(i.bookings, i.ledger)
    out = rec.attach_notes(missing, i.notes, notes_ops.NOTE_LABELS["missing_bookings"])
    return typed(out, "booking_id string, is_cancelled boolean, total decimal(14,2), notes string")


def notes_coverage(spark: SparkSession, base: str) -> DataFrame:
    return rec.notes_coverage(attach_notes(spark, base))


def all_notes(spark: SparkSession, base: str) -> DataFrame:
    return notes_ops.all_notes(ReconciliationInputs(spark, base).notes)


def payment_totals(spark: SparkSession, base: str) -> DataFrame:
    return rec.payment_totals(ReconciliationInputs(spark, base).payments)


def payments_by_booking_kind(spark: SparkSession, base: str) -> DataFrame:
    return rec.payments_by_booking_kind(ReconciliationInputs(spark, base).payments)


def status_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rec.status_counts(t["booking_export"], t["ledger_export"])


def source_overview(spark: SparkSession, base: str) -> DataFrame:
    i = ReconciliationInputs(spark, base)
    return rec.source_overview(i.bookings, i.ledger_ids, i.payments)


def amount_difference_stats(spark: SparkSession, base: str) -> DataFrame:
    return rec.amount_difference_stats(amount_differences(spark, base))


def payment_issue_stats(spark: SparkSession, base: str) -> DataFrame:
    return rec.payment_issue_stats(payment_differences(spark, base))


def _read_once(i: ReconciliationInputs) -> dict[str, DataFrame]:
    """The keyed bookings, mined ledger rows, payments by kind and latest notes, each written once and read by all reports."""
    return materialize_all({
        "bookings": i.bookings.filter(F.col("booking_id").isNotNull() & (F.col("booking_id") != "")),
        "ledger": i.ledger.select("booking_id", "export_file", "sheet_row", "txn_number", "amount",
                                  "net_amount", "tax_amount", "open_balance", "txn_date"),
        "by_kind": rec.payments_by_kind(i.payments),
        "notes": i.notes,
    })


def _reports(shared: dict[str, DataFrame]) -> dict[str, DataFrame]:
    bookings, ledger = shared["bookings"], shared["ledger"]
    # Two reports read the ledger's sums by booking.
    sums = materialize(rec.ledger_activity_by_booking(ledger))
    net = sums.select("booking_id", "ledger_amount", "ledger_tax", "ledger_open_balance")
    return {
        "missing_bookings": rec.missing_bookings(bookings, ledger),
        "cancelled_but_open": rec.cancelled_but_open(bookings, ledger),
        "amount_differences": rec.amount_differences(bookings, net),
        "payment_differences": rec.payment_differences(rec.payments_by_booking(None, shared["by_kind"]), sums),
    }


def reconciliation_summary(spark: SparkSession, base: str) -> DataFrame:
    return rec.reconciliation_summary(_reports(_read_once(ReconciliationInputs(spark, base))))


def clean_keys_and_flags(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct raw flag text with the boolean it normalises to."""
    t = Tables(spark, base)
    b, x = t["booking_export"], t["txn_export"]
    parts = [
        b.select(F.lit("cancelled").alias("field"), F.col("cancelled").alias("raw")),
        x.select(F.lit("cancelled").alias("field"), F.col("cancelled").alias("raw")),
        b.select(F.lit("paid").alias("field"), F.col("paid_status").alias("raw")),
        x.select(F.lit("payment").alias("field"), F.col("payment_or_refund").alias("raw")),
        x.select(F.lit("refund").alias("field"), F.col("payment_or_refund").alias("raw")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    distinct = stacked.distinct()
    field = F.col("field")
    flag = (F.when(field == "cancelled", is_cancelled("raw"))
            .when(field == "paid", flag_in("raw", "paid"))
            .when(field == "payment", flag_in("raw", "payment"))
            .otherwise(flag_in("raw", "refund")))
    return typed(distinct.withColumn("flag", flag), "field string, raw string, flag boolean")


def clean_money(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct raw money text with its null-mode and zero-mode values."""
    from ..functions.money import money_or_null, money_or_zero
    t = Tables(spark, base)
    x, b = t["txn_export"], t["booking_export"]
    raws = x.select(F.explode(F.array(*[F.col(c) for c in schemas.TXN_MONEY_COLUMNS])).alias("raw"))
    raws = raws.unionByName(
        b.select(F.explode(F.array(*[F.col(c) for c in schemas.BOOKING_MONEY_COLUMNS])).alias("raw")))
    distinct = raws.filter(F.col("raw").isNotNull()).distinct()
    return typed(distinct.select("raw", money_or_null("raw").alias("null_mode"),
                                 money_or_zero("raw").alias("zero_mode")),
                 "raw string, null_mode decimal(14,2), zero_mode decimal(14,2)")


# ------------------------------------------------------------- whole jobs

def booking_reconciliation(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load the exports, build the four discrepancy reports with notes, write the bundle.

    The bundle holds one dataset per report (with its latest note attached),
    the status counts, payments by booking and kind and all current notes, plus
    a manifest of row counts.  Returns the reports' row-count summary, read
    from the manifest.

    The keyed bookings, the matchable ledger rows, the per-booking payment
    aggregate and the latest notes are each computed once into the shared
    checkpoint folder; the seven outputs read those instead of re-parsing the
    exports.
    """
    # Each run writes the bundle's next version, so it can run again on the same folder.
    out_dir = writers.next_version_dir(spark, out_dir or os.path.join(output_root(spark), "booking_reconciliation"))
    i = ReconciliationInputs(spark, base)
    shared = _read_once(i)
    by_kind, notes = shared["by_kind"], shared["notes"]
    reports = _reports(shared)
    bundle = {name: rec.attach_notes(df, notes, notes_ops.NOTE_LABELS[name])
              for name, df in reports.items()}
    bundle["status_counts"] = rec.status_counts(i.tables["booking_export"], i.tables["ledger_export"])
    bundle["payments_by_booking_kind"] = rec.payments_by_booking_kind(None, by_kind)
    bundle["all_notes"] = notes_ops.all_notes(notes)
    manifest = writers.write_bundle(bundle, out_dir)
    counts = manifest.filter(F.col("dataset").isin(*rec.REPORT_NAMES)).select(
        F.col("dataset").alias("report"), "rows")
    total = counts.agg(F.sum("rows").alias("rows")).select(F.lit("total").alias("report"), "rows")
    return typed(counts.unionByName(total), "report string, rows bigint")


def three_way_reconciliation(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Match every booking across bookings, payments and ledger; write those that disagree as a report.

    Exactly repeated rows count once.  A hash of the whole row stands for the
    columns that aren't summed, so that only a few travel.
    """
    t = Tables(spark, base)

    def once(table: str, read, *columns: str) -> DataFrame:
        raw = t[table]
        whole = F.xxhash64(*raw.columns, *[F.col(c).isNull() for c in raw.columns])
        keyed = read(raw.withColumn("whole_row", whole))
        return keyed.select("booking_id", *columns, "whole_row").distinct()

    bookings = once("booking_export", lambda raw: read_bookings(raw, ["whole_row"]), "total_paid")
    payments = once("txn_export", lambda raw: read_payments(raw, ["whole_row"]), "subtotal_paid", "tax_paid")
    ledger = once("ledger_export", lambda raw: matchable(with_mined_ids(raw)), "amount", "open_balance")
    out_dir = out_dir or new_run_dir(spark, "three_way_reconciliation")
    result = materialize(rec.three_way(bookings, payments, ledger))
    writers.write_csv_report(result.filter(~F.col("agrees")), os.path.join(out_dir, "disagreements"))
    return result


def export_audit(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Count the rows that reports would drop, read as zero or count twice, and quarantine them."""
    t = Tables(spark, base)
    out_dir = out_dir or new_run_dir(spark, "export_audit")
    names = ("txn_export", "booking_export", "ledger_export")

    def quarantine(name: str) -> DataFrame:
        bad = audit.bad_rows(t[name], audit.row_problems(name))
        path = os.path.join(out_dir, "quarantine", name)
        bad.write.parquet(path)
        return audit.problem_counts(spark.read.schema(bad.schema).parquet(path), name)

    first, *others = writers.run_concurrently(quarantine, names)
    for other in others:
        first = first.unionByName(other)
    return first


def void_requests(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One void request per distinct open document of a cancelled booking.

    Requests are written as JSON documents to an outbox folder; nothing is sent.
    """
    i = ReconciliationInputs(spark, base)
    pairs = rec.cancelled_but_open(i.bookings, i.ledger)
    docs = (pairs.select(strip("txn_number").alias("doc_number"))
            .filter(F.col("doc_number").isNotNull() & (F.col("doc_number") != "")).distinct())
    docs = materialize(docs)
    out_dir = out_dir or new_run_dir(spark, "void_requests")
    requests = docs.select("doc_number", F.to_json(F.struct(
        F.lit("void_invoice").alias("action"), F.col("doc_number").alias("doc_number"))).alias("request"))
    writers.write_outbox(requests, out_dir)
    return typed(docs, "doc_number string")


def notes_save(spark: SparkSession, base: str, save_time: _dt.datetime | None = None,
               out_dir: str | None = None) -> DataFrame:
    """Save each report's trimmed, latest notes, replacing that report's partition."""
    save_time = save_time or _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)
    notes = Tables(spark, base)["booking_notes"]
    saved = notes_ops.notes_to_save(notes, save_time)
    table_dir = out_dir or new_run_dir(spark, "notes")
    # A report whose notes are all blank now is replaced too, by nothing.
    reports = notes.select("report").distinct()
    writers.replace_partitions(saved, table_dir, "report", reports)
    return writers.read_latest(spark, table_dir, saved.schema).join(reports, "report", "left_semi").select(*saved.columns)

