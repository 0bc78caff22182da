"""Tables that are edited again and again: codes, catalogue IDs, notes and invoices stay consistent."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from ledgerspark.operators import maintenance as mt
from ledgerspark.sinks import writers

from .builders import dims


def test_more_than_999_journals_of_a_day_get_their_own_codes(spark):
    journals = spark.range(1002).select(
        F.lit(dt.date(2025, 7, 1)).alias("journal_date"), *[F.lit(0).cast("decimal(24,2)").alias(c) for c in
                                                           ("debits", "credits", "difference", "rounding")],
        F.lit(2).cast("bigint").alias("lines"), F.col("id").cast("string").alias("raw_data"))
    codes = mt.register_entries(journals, None, dt.datetime(2025, 7, 2)).select("journal_code").distinct()
    assert codes.count() == 1002
    assert {r[0] for r in codes.filter("journal_code like '%-001' or journal_code like '%-1002'").collect()} == {
        "V1-20250701-001", "V1-20250701-1002"}


def test_catalogue_inserts_keep_their_rows_and_missing_ids_are_not_updated(spark):
    tours, fees, _, _ = dims(spark)
    changes = spark.createDataFrame(
        [("tour", "insert", 4, "Given ID", 1), ("tour", "insert", None, "Free ID", 2),
         ("tour", "update", 99, "No such tour", 3), ("tour", "update", 4, "Renamed", 4)],
        "entity string, op string, id bigint, name string, seq bigint")
    for c in ("adult_price", "senior_price", "youth_price", "child_price", "per_person_amount"):
        changes = changes.withColumn(c, F.lit(1).cast("decimal(14,2)"))
    after, _, statuses = mt.apply_catalog_changes(tours, fees, changes)
    names = {r["id"]: r["name"] for r in after.collect()}
    assert names == {1: "Whale", 2: "Bear", 3: "Walk", 4: "Renamed", 5: "Free ID"}
    assert {r["seq"]: r["status"] for r in statuses.collect()} == {1: "applied", 2: "applied", 3: "rejected", 4: "applied"}


def test_clearing_a_reports_notes_empties_it(spark, tmp_path):
    schema = "report string, booking_id string, notes string"
    first = spark.createDataFrame([("a", "1", "x"), ("b", "2", "y")], schema)
    reports = first.select("report")
    writers.replace_partitions(first, str(tmp_path / "notes"), "report", reports)
    writers.replace_partitions(first.limit(0), str(tmp_path / "notes"), "report", reports.filter("report = 'a'"))
    left = writers.read_latest(spark, str(tmp_path / "notes"), first.schema)
    assert [tuple(r) for r in left.select("report", "booking_id", "notes").collect()] == [("b", "2", "y")]


def test_coverage_without_active_mappings(spark):
    none = spark.createDataFrame([("tour_revenue", "Whale", "", False)],
                                 "mapping_type string, item string, account_id string, is_active boolean")
    assert [tuple(r) for r in mt.mapping_coverage(none).collect()] == [("all", 0, 0, None)]


def test_csv_reports_keep_outer_spaces(spark, tmp_path):
    path = writers.write_csv_report(spark.createDataFrame([("Whale ",), ("Whale",)], "item string"), str(tmp_path / "r"))
    assert {r[0] for r in spark.read.option("header", True).csv(path).collect()} == {"Whale ", "Whale"}
