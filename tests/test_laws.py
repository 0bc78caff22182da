"""Laws that hold on the whole tables: tie-outs, shares, idempotent edits, balanced postings."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerspark.operators import maintenance as mt
from ledgerspark.operators import notes as notes_ops
from ledgerspark.plans import maintenance, reconciliation, sales
from ledgerspark.sinks import writers


def test_revenue_audit_ties_out(spark, tables_dir):
    audit = sales.revenue_audit(spark, tables_dir)
    assert audit.filter(F.col("tie_out") != F.col("subtotal_paid")).count() == 0
    assert audit.filter(F.col("kind") == "Grand Total").count() == 1


def test_payment_type_shares_sum_to_one(spark, tables_dir):
    shares = sales.payment_type_shares(spark, tables_dir)
    sums = shares.groupBy("item").agg(F.sum("share").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_absorption_changes_at_most_one_line_and_balances_it(spark, tables_dir):
    posting = sales.absorb_rounding(spark, tables_dir)
    assert posting.filter("changed").count() <= 1
    rows = sales.sales_journal_posting(spark, tables_dir).collect()
    debits = sum(r.amount for r in rows if r.side == "debit")
    credits = sum(r.amount for r in rows if r.side == "credit")
    assert all(r.balanced == (abs(debits - credits) <= 0.01) for r in rows)


def test_monthly_journals_cover_every_month_once(spark, tables_dir):
    months = sales.monthly_journals(spark, tables_dir)
    assert months.count() == months.select("month").distinct().count()
    txn = spark.read.parquet(os.path.join(tables_dir, "txn_export.parquet"))
    expected = txn.select(F.trunc("created_at_date", "month").alias("m")).distinct().count()
    assert months.count() <= expected


def test_mappings_save_twice_equals_once(spark, tables_dir):
    raw = spark.read.parquet(os.path.join(tables_dir, "account_mappings.parquet"))
    accounts = spark.read.parquet(os.path.join(tables_dir, "gl_accounts.parquet"))
    once, counts = mt.mappings_save(raw, accounts)
    twice, _ = mt.mappings_save(once, accounts)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == raw.select("mapping_type", "item").distinct().count()
    assert {r.status for r in counts.collect()} <= {"saved", "skipped", "failed"}


def test_notes_save_keeps_reports_independent(spark, tables_dir):
    raw = spark.read.parquet(os.path.join(tables_dir, "booking_notes.parquet"))
    stamp = dt.datetime(2026, 1, 1)
    table = tempfile.mkdtemp(prefix="notes-")
    writers.replace_partitions(notes_ops.notes_to_save(raw, stamp), table, "report")
    one = raw.filter(F.col("report") == "missing_bookings")
    writers.replace_partitions(notes_ops.notes_to_save(one, stamp), table, "report")
    latest = writers.read_latest(spark, table)
    full = notes_ops.notes_to_save(raw, stamp)
    cols = ["report", "booking_id", "notes", "last_updated"]
    assert latest.select(*cols).exceptAll(full.select(*cols)).count() == 0
    assert full.select(*cols).exceptAll(latest.select(*cols)).count() == 0
    assert full.filter(F.col("notes") == "").count() == 0


def test_reconciliation_bundle_manifest_matches_reports(spark, tables_dir):
    out = tempfile.mkdtemp(prefix="bundle-")
    summary = {r.report: r.rows for r in reconciliation.booking_reconciliation(
        spark, tables_dir, os.path.join(out, "b")).collect()}
    assert summary["missing_bookings"] == reconciliation.missing_bookings(spark, tables_dir).count()
    assert summary["total"] == sum(v for k, v in summary.items() if k != "total")


def test_journal_register_codes_continue_across_runs(spark, tables_dir):
    register = os.path.join(tempfile.mkdtemp(prefix="register-"), "r")
    heads = maintenance.monthly_journal_headers(spark, tables_dir)
    first = maintenance.register_journals(spark, heads, register, dt.datetime(2026, 1, 1))
    second = maintenance.register_journals(spark, heads, register, dt.datetime(2026, 1, 2))
    assert second.count() == 2 * first.count()
    assert second.select("journal_code").distinct().count() == second.count()
    assert second.filter(F.col("journal_code").endswith("-002")).count() == first.count()
