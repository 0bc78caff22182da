"""Table maintenance with hand-built inputs; all accounts, mappings and tours are made up."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import maintenance as mt
from ledgerspark.plans import maintenance as plans

ACC = '{"Id": "%s", "Name": "%s", "Classification": "Asset", "AccountType": "Bank", "Active": %s}'


def _docs(spark, docs):
    """Responses that landed one after the other."""
    lists = spark.createDataFrame(list(enumerate(docs, 1)), "landing_id long, body string")
    return lists.withColumn("landed_at", F.timestamp_seconds("landing_id"))


def test_read_accounts_every_response_shape(spark):
    docs = [
        '{"QueryResponse": {"Account": [%s, %s]}}' % (ACC % ("1", "Cash", "true"), ACC % ("2", "Bank", "true")),
        '{"QueryResponse": {"Account": %s}}' % (ACC % ("3", "Till", "false")),
        '{"accounts": [%s]}' % (ACC % ("4", "Card Clearing", "true")),
        '[%s, 5, "text"]' % (ACC % ("5", "Savings", "true")),
        ACC % ("6", "Payroll", "true"),
        '[{"QueryResponse": {"Account": [%s]}}]' % (ACC % ("7", "Petty Cash", "true")),
    ]
    got = {r.account_id: r.name for r in mt.read_accounts(_docs(spark, docs)).collect()}
    assert got == {"1": "Cash", "2": "Bank", "3": "Till", "4": "Card Clearing", "5": "Savings",
                   "6": "Payroll", "7": "Petty Cash"}


def test_responses_without_accounts_give_no_rows(spark):
    cut_off = '{"accounts": [%s, {"Id": "9", "Na' % (ACC % ("8", "Cash", "true"))  # made up for the test
    docs = [None, "", "  ", "null", "[]", "[null, 3]", '{"accounts": []}', '[{"accounts": null}]',
            '[{"QueryResponse": {}}]', '{"QueryResponse": null}', cut_off]
    assert mt.read_accounts(_docs(spark, docs)).count() == 0


def test_account_fields_of_other_types_and_missing_keys(spark):
    docs = ['\n[{"Id": 12, "Name": "Caf\\u00e9 ", "Active": null, "CurrentBalance": 3.5}, {"Name": "No id"}]\n']
    got = [(r.position, r.account_id, r.name, r.active) for r in mt.read_accounts(_docs(spark, docs)).collect()]
    assert sorted(got) == [(0, "12", "Caf\u00e9 ", None), (1, None, "No id", None)]


def test_sync_last_duplicate_wins_and_scope_limits_deactivation(spark):
    current = spark.createDataFrame(
        [("1", "Cash", None, "Asset", "Bank", None, True), ("9", "Old Income", None, "Revenue", "Income", None, True)],
        mt.ACCOUNT_DDL)
    docs = ['[%s]' % (ACC % ("1", "Cash (old)", "true")), '[%s]' % ('{"Id": "1", "Name": "Cash (new)"}'),
            '[%s]' % ('{"Id": "", "Name": "No id"}')]
    landed = mt.read_accounts(_docs(spark, docs))
    everything = {r.account_id: r for r in mt.sync_accounts(current, landed).collect()}
    assert everything["1"].name == "Cash (new)" and everything["1"].active is True
    assert everything["9"].active is False and "" not in everything
    assets_only = {r.account_id: r for r in mt.sync_accounts(
        current, landed, scope=F.lower(F.col("classification")) == "asset").collect()}
    assert assets_only["9"].active is True


def test_catalog_edits_applied_twice_equal_once(spark):
    tours = spark.createDataFrame([(1, "Whale", 100.0), (2, "Bear", 90.0)], "id long, name string, adult_price double"
                                  ).selectExpr("id", "name", *[f"cast({c} as decimal(14,2)) as {c}" for c in (
                                      "adult_price",)], *[f"cast(null as decimal(14,2)) as {c}" for c in (
                                          "senior_price", "youth_price", "child_price")])
    fees = spark.createDataFrame([(10, "Park", Decimal("5.00"), False)],
                                 "id long, name string, per_person_amount decimal(14,2), apply_to_all boolean")
    changes = spark.createDataFrame([
        ("tour", "update", 1, "  Whale Watch ", Decimal("110.00"), None, None, None, None, 1),
        ("tour", "delete", 2, None, None, None, None, None, None, 2),
        ("fee", "update", 10, "Park", None, None, None, None, Decimal("-1.00"), 3),
    ], mt.CHANGE_DDL)
    t1, f1, status = mt.apply_catalog_changes(tours, fees, changes)
    t2, f2, _ = mt.apply_catalog_changes(t1, f1, changes)
    assert {(r.id, r.name, r.adult_price) for r in t1.collect()} == {(1, "Whale Watch", Decimal("110.00"))}
    assert t1.exceptAll(t2).count() == 0 and t2.exceptAll(t1).count() == 0
    assert {r.status for r in status.filter("entity = 'fee'").collect()} == {"rejected"}
    assert f1.first().per_person_amount == Decimal("5.00")


def test_blank_account_id_is_not_coverage(spark):
    mappings = spark.createDataFrame([
        ("tour_revenue", "Whale", "Tour Revenue - Whale", "revenue", "101", True, None),
        ("tour_revenue", "Bear", "Tour Revenue - Bear", "revenue", "  ", True, None),
        ("tour_revenue", "Walk", "Tour Revenue - Walk", "revenue", None, True, None),
    ], "mapping_type string, item string, account string, account_type string, account_id string, "
       "is_active boolean, updated_at timestamp")
    rows = {r.mapping_type: r for r in mt.mapping_coverage(mappings).collect()}
    assert (rows["all"].mappings, rows["all"].with_id, rows["all"].coverage_pct) == (3, 1, Decimal("33.3"))


def test_register_search_and_status_update(spark):
    import datetime as dt
    journals = spark.createDataFrame([
        (dt.date(2025, 7, 1), Decimal("10.00"), Decimal("10.00"), Decimal("0.00"), 2, Decimal("0"), "[1]"),
        (dt.date(2025, 8, 1), Decimal("12.00"), Decimal("10.00"), Decimal("2.00"), 3, Decimal("0"), "[2]"),
        (dt.date(2025, 8, 1), None, None, None, 0, None, "[3]"),
    ], "journal_date date, debits decimal(24,2), credits decimal(24,2), difference decimal(24,2), "
       "lines bigint, rounding decimal(24,2), raw_data string")
    reg = mt.register_entries(journals, None, dt.datetime(2026, 1, 1))
    assert sorted(r.journal_code for r in reg.collect()) == ["V1-20250701-001", "V1-20250801-001", "V1-20250801-002"]
    august = mt.search_journals(reg, status="draft", date_from="2025-08-01", date_to="2025-08-01").collect()
    assert [r.journal_date for r in august] == [dt.date(2025, 8, 1)] * 2
    assert all(r.total_debits is not None for r in august)
    updates = spark.createDataFrame([("V1-20250801-001", "approved", None)],
                                    "journal_code string, status string, notes string")
    after = {r.journal_code: r for r in mt.update_journal_status(reg, updates, dt.datetime(2026, 1, 2)).collect()}
    assert after["V1-20250801-001"].status == "approved" and after["V1-20250801-001"].notes is None
    assert after["V1-20250801-001"].updated_at == dt.datetime(2026, 1, 2)
    assert after["V1-20250701-001"].status == "draft" and after["V1-20250701-001"].updated_at is None


def _accounts_by_hand(table):
    """The accounts of a folder's landed lists, read with the json module in landing order."""
    found = []
    for row in sorted(table.collect(), key=lambda r: (r.landed_at, r.landing_id)):
        try:
            value = json.loads(row.body)
        except ValueError:
            continue
        head = value[0] if isinstance(value, list) and value else value
        if isinstance(head, dict) and "QueryResponse" in head:
            value = (head["QueryResponse"] or {}).get("Account")
        elif isinstance(head, dict) and "accounts" in head:
            value = head["accounts"]
        found += [a for a in (value if isinstance(value, list) else [value]) if isinstance(a, dict)]
    return found


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_accounts_refresh_over_landed_lists(spark, request, folder):
    base = request.getfixturevalue(folder)
    landed = _accounts_by_hand(spark.read.parquet(f"{base}/account_lists.parquet"))
    rows = plans.read_accounts(spark, base).collect()
    assert landed and Counter((a.get("Id") and str(a["Id"]), a.get("Name"), a.get("Active")) for a in landed) == Counter(
        (r.account_id, r.name, r.active) for r in rows)
    last = {str(a["Id"]): a for a in landed if str(a.get("Id") or "").strip() and (a.get("Name") or "").strip()}
    stored = {r.account_id for r in spark.read.parquet(f"{base}/gl_accounts.parquet").collect()}
    got = {r.account_id: r for r in plans.accounts_refresh(spark, base).collect()}
    assert got.keys() == stored | last.keys()
    for key, row in got.items():
        wanted = last.get(key)
        assert row.active is (wanted is not None and wanted.get("Active") is not False)
        assert wanted is None or row.name == wanted["Name"]
        assert (row.category is not None) == row.active


def test_catalogue_edits_of_the_tables(spark, tables_dir, odd_dir):
    from ledgerspark.plans import maintenance as jobs
    from ledgerspark.sources.readers import Tables
    for base in (tables_dir, odd_dir):
        t = Tables(spark, base)
        statuses = jobs.apply_catalog_changes(spark, base).collect()
        edits = {r.edit_id: r for name in ("tour_edits", "fee_edits") for r in t[name].collect()}
        assert sorted(r.seq for r in statuses) == sorted(edits)
        for r in statuses:
            edit = edits[r.seq].asDict()
            amounts = [v for k, v in edit.items() if "price" in k or "amount" in k]
            wrong = edit["action"] != "delete" and not (edit["name"] or "").strip() or any(v is not None and v < 0 for v in amounts)
            assert r.status == "rejected" or not wrong
        boxes = {(r.tour_id, r.fee_id) for r in t["tour_fees"].collect()}
        stored, tours, fees = set(boxes), {r.id for r in t["tours"].collect()}, {r.id for r in t["fees"].collect()}
        for r in sorted(t["tour_fee_edits"].collect(), key=lambda r: r.edit_id):
            if r.tour_id in tours and r.fee_id in fees:
                (boxes.add if r.assigned else boxes.discard)((r.tour_id, r.fee_id))
        changes = {tuple(r) for r in jobs.diff_fee_assignments(spark, base).collect()}
        assert changes == {(*p, "added") for p in boxes - stored} | {(*p, "removed") for p in stored - boxes}
        report = jobs.catalog_update(spark, base)
        assert report.count() == len(statuses) + len(changes)
