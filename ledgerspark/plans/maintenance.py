"""Table maintenance jobs: accounts, mappings, the tour catalogue, the journal register."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.planning import typed
from ..operators import journal as jr
from ..operators import maintenance as mt
from ..session import new_run_dir
from ..sinks import writers
from ..sources.readers import Tables, read_sales
from .sales import SalesInputs

DEFAULT_RUN_TIME = _dt.datetime(2025, 12, 31, 23, 0, tzinfo=_dt.timezone.utc)


def read_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Every account object of the landed account lists."""
    return mt.read_accounts(Tables(spark, base)["account_lists"])


def sync_accounts(spark: SparkSession, base: str, scope=None) -> DataFrame:
    """The stored accounts after the landed account lists."""
    return mt.sync_accounts(Tables(spark, base)["gl_accounts"], read_accounts(spark, base), scope)


def classify_accounts(spark: SparkSession, base: str) -> DataFrame:
    return mt.classify_accounts(Tables(spark, base)["gl_accounts"])


def account_counts(spark: SparkSession, base: str) -> DataFrame:
    return mt.account_counts(Tables(spark, base)["gl_accounts"])


def enrich_mappings(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return mt.enrich_mappings(t["account_mappings"], t["gl_accounts"])


def mapping_status(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return mt.mapping_status(read_sales(t["txn_export"]), t["fees"], t["account_mappings"])


def mapping_coverage(spark: SparkSession, base: str) -> DataFrame:
    return mt.mapping_coverage(Tables(spark, base)["account_mappings"])


def mappings_save(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Re-save the active mappings as the next version of the mappings table."""
    t = Tables(spark, base)
    nxt, counts = mt.mappings_save(t["account_mappings"], t["gl_accounts"])
    table_dir = table_dir or new_run_dir(spark, "account_mappings")
    path = writers.write_version(nxt, table_dir)
    counts.write.option("header", True).csv(path + "_grades")
    return spark.read.parquet(path)


def tour_fee_matrix(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return mt.tour_fee_matrix(t["tours"], t["fees"], t["tour_fees"])


# --------------------------------------------------------- journal register

def monthly_journal_headers(spark: SparkSession, base: str) -> DataFrame:
    """One row per monthly journal: date, totals, rounding and the raw lines as JSON."""
    i = SalesInputs(spark, base)
    sales = i.sales.withColumn("month", F.trunc("created_at_date", "month"))
    lines = jr.journal_lines(sales, i.schedule, i.mappings, ["month"])
    line = F.struct("line_no", "section", "line_key", "side", "account", "account_id", "amount")
    signed_rounding = F.when(F.col("section") == "rounding",
                             F.when(F.col("side") == "debit", F.col("amount")).otherwise(-F.col("amount")))
    heads = lines.groupBy("month").agg(
        F.coalesce(F.sum(F.when(F.col("side") == "debit", F.col("amount"))), F.lit(0)).alias("debits"),
        F.coalesce(F.sum(F.when(F.col("side") == "credit", F.col("amount"))), F.lit(0)).alias("credits"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(signed_rounding), F.lit(0)).alias("rounding"),
        F.to_json(F.array_sort(F.collect_list(line))).alias("raw_data"))
    return heads.select(F.col("month").alias("journal_date"), "debits", "credits",
                        (F.col("debits") - F.col("credits")).alias("difference"), "lines", "rounding", "raw_data")


def register_journals(spark: SparkSession, journals: DataFrame, register_dir: str,
                      created_at: _dt.datetime, journal_type: str = "V1") -> DataFrame:
    """Append journals to the register: the next version holds the old rows plus the new ones."""
    existing = writers.read_latest(spark, register_dir, mt.REGISTER_DDL)
    new_rows = mt.register_entries(journals, existing, created_at, journal_type)
    nxt = new_rows if existing is None else existing.unionByName(new_rows)
    path = writers.write_version(nxt, register_dir)
    return spark.read.schema(mt.REGISTER_DDL).parquet(path)


def journal_register(spark: SparkSession, base: str, register_dir: str | None = None,
                     created_at: _dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Register every monthly journal built from the transactions."""
    register_dir = register_dir or new_run_dir(spark, "journal_register")
    return register_journals(spark, monthly_journal_headers(spark, base), register_dir, created_at)


def search_journals(spark: SparkSession, base: str, status: str | None = "draft", date_from=None,
                    date_to=None, journal_type: str | None = "V1") -> DataFrame:
    """Search the register built from the transactions (draft V1 journals by default)."""
    return mt.search_journals(journal_register(spark, base), status, date_from, date_to, journal_type)


def review_updates(register: DataFrame) -> DataFrame:
    """Approve balanced journals; send the others back for review."""
    ok = F.abs(F.col("balance_difference")) <= 0.01
    return register.select(
        "journal_code",
        F.when(ok, "approved").otherwise("needs_review").alias("status"),
        F.when(ok, F.lit(None).cast("string")).otherwise(
            F.concat(F.lit("out of balance by "), F.col("balance_difference").cast("string"))).alias("notes"))


def update_journal_status(spark: SparkSession, base: str, updated_at: _dt.datetime = DEFAULT_RUN_TIME
                          ) -> DataFrame:
    """Set each registered journal's review status and notes, as the register's next version."""
    register_dir = new_run_dir(spark, "journal_register")
    register = journal_register(spark, base, register_dir)
    nxt = mt.update_journal_status(register, review_updates(register), updated_at)
    path = writers.write_version(nxt, register_dir)
    return spark.read.schema(mt.REGISTER_DDL).parquet(path)


# ------------------------------------------------------------- whole jobs

def accounts_refresh(spark: SparkSession, base: str, table_dir: str | None = None, scope=None) -> DataFrame:
    """Read the landed account lists, deactivate stored accounts in scope, upsert the landed ones, classify.

    All landed responses count as one list, in landing order.  Returns the next
    accounts snapshot with the category of each active account.
    """
    nxt = sync_accounts(spark, base, scope)
    cats = mt.classify_accounts(nxt).select("account_id", "category")
    out = nxt.join(cats, "account_id", "left")
    table_dir = table_dir or new_run_dir(spark, "gl_accounts")
    path = writers.write_version(out, table_dir)
    return spark.read.parquet(path)


def catalog_edits(t: Tables) -> DataFrame:
    """What staff typed into the catalogue's editor, tours and fees alike, in the order of the edit IDs."""
    tours = t["tour_edits"].select(F.lit("tour").alias("entity"), F.col("action").alias("op"), F.col("tour_id").alias("id"), "name",
                                   "adult_price", "senior_price", "youth_price", "child_price", F.col("edit_id").alias("seq"))
    fees = t["fee_edits"].select(F.lit("fee").alias("entity"), F.col("action").alias("op"), F.col("fee_id").alias("id"), "name",
                                 "per_person_amount", F.col("edit_id").alias("seq"))
    return typed(tours.unionByName(fees, allowMissingColumns=True), mt.CHANGE_DDL)


def edited_matrix(t: Tables) -> DataFrame:
    """The stored tour-fee pairs with the last edit of each box applied; edits of unknown tours or fees are left out."""
    edits = (t["tour_fee_edits"].join(t["tours"].select(F.col("id").alias("tour_id")), "tour_id", "left_semi")
             .join(t["fees"].select(F.col("id").alias("fee_id")), "fee_id", "left_semi")
             .groupBy("tour_id", "fee_id").agg(F.max_by("assigned", "edit_id").alias("edited")))
    stored = t["tour_fees"].select("tour_id", "fee_id").distinct().withColumn("stored", F.lit(True))
    both = stored.join(edits, ["tour_id", "fee_id"], "full")
    return both.select("tour_id", "fee_id", F.coalesce("edited", "stored").alias("assigned"))


def apply_catalog_changes(spark: SparkSession, base: str) -> DataFrame:
    """Which catalogue edits apply and which are rejected."""
    t = Tables(spark, base)
    return mt.apply_catalog_changes(t["tours"], t["fees"], catalog_edits(t))[2]


def diff_fee_assignments(spark: SparkSession, base: str) -> DataFrame:
    """The tour-fee pairs that the edited matrix adds and removes."""
    t = Tables(spark, base)
    return mt.diff_fee_assignments(edited_matrix(t), t["tour_fees"])[0]


def catalog_update(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Apply all catalogue edits and write the next versions of tours, fees and their pairs."""
    t = Tables(spark, base)
    return update_catalog(spark, t["tours"], t["fees"], t["tour_fees"], catalog_edits(t), edited_matrix(t), table_dir)


def update_catalog(spark: SparkSession, tours: DataFrame, fees: DataFrame, tour_fees: DataFrame,
                   changes: DataFrame, edited_matrix: DataFrame, table_dir: str | None = None) -> DataFrame:
    """Apply tour and fee changes, then replace the bridge from the edited matrix.

    Bridge pairs whose tour or fee no longer exists are dropped.  Writes the
    next versions of tours, fees and tour_fees; returns one row per change
    (catalogue changes with their status, then added and removed pairs).
    """
    next_tours, next_fees, statuses = mt.apply_catalog_changes(tours, fees, changes)
    pair_changes, wanted = mt.diff_fee_assignments(edited_matrix, tour_fees)
    bridge = (wanted.join(next_tours.select(F.col("id").alias("tour_id")), "tour_id", "left_semi")
              .join(next_fees.select(F.col("id").alias("fee_id")), "fee_id", "left_semi"))
    table_dir = table_dir or new_run_dir(spark, "catalog")
    writers.write_version(next_tours, os.path.join(table_dir, "tours"))
    writers.write_version(next_fees, os.path.join(table_dir, "fees"))
    writers.write_version(bridge.select("tour_id", "fee_id"), os.path.join(table_dir, "tour_fees"))
    report = statuses.select(F.concat_ws(":", "entity", "op").alias("change"), F.col("id"),
                             F.col("name"), F.col("status"), F.lit(None).cast("bigint").alias("fee_id"))
    pairs = pair_changes.select(F.concat(F.lit("tour_fee:"), F.col("change")).alias("change"),
                                F.col("tour_id").alias("id"), F.lit(None).cast("string").alias("name"),
                                F.lit("applied").alias("status"), "fee_id")
    return report.unionByName(pairs)
