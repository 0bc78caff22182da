"""Maintenance of the small tables the jobs join to.

Accounts, mappings, tours, fees, the tour-fee bridge and the journal register
change by edits.  Each edit is a set-based job ``(current, changes) -> next``:
the next snapshot is computed whole with joins and written as a new table
version (see :mod:`ledgerspark.sinks.writers`), so applying the same change
twice gives the same snapshot as applying it once.  "Last duplicate wins"
rules use an explicit position column with ``max_by``, never row order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.accounts import classify_account
from ..functions.formatting import plain_amount
from ..functions.planning import broadcast_small, typed
from ..functions.text import is_blank, strip

ACCOUNT_COLUMNS = ("account_id", "name", "fully_qualified_name", "classification", "account_type",
                   "account_subtype", "active")
ACCOUNT_DDL = ("account_id string, name string, fully_qualified_name string, classification string, "
               "account_type string, account_subtype string, active boolean")


# ---------------------------------------------------------------- accounts

def read_accounts(lists: DataFrame) -> DataFrame:
    """Landed account-list responses (``account_lists``) to one row per account object.

    A response may be ``{"QueryResponse": {"Account": ...}}``, ``{"accounts": ...}``,
    a plain list of accounts, or one account object; the wrapped value may be a
    list or a bare object, and a list whose first element is such a wrapper is
    unwrapped too.  List entries that are not objects are dropped, and an empty
    wrapper holds no account.  A response that is null, blank or cut off gives
    no rows.  ``landed_at``, ``landing_id`` and ``position`` give the order in
    which accounts landed.
    """
    doc = strip(F.col("body"))
    whole = F.json_array_length(doc).isNotNull() | F.json_object_keys(doc).isNotNull()
    wrapper = F.when(doc.startswith("["), F.get_json_object(doc, "$[0]")).otherwise(doc)
    keys = F.json_object_keys(wrapper)
    value = (F.when(F.array_contains(keys, "QueryResponse"), F.get_json_object(wrapper, "$.QueryResponse.Account"))
             .when(F.array_contains(keys, "accounts"), F.get_json_object(wrapper, "$.accounts"))
             .otherwise(doc))
    elements = F.when(F.col("value").startswith("["), F.from_json("value", "array<string>")).otherwise(F.array("value"))
    objects = (lists.filter(whole).select("landed_at", "landing_id", value.alias("value"))
               .select("landed_at", "landing_id", F.posexplode(elements).alias("position", "element"))
               .filter(F.col("element").startswith("{")))
    parsed = objects.withColumn("a", F.from_json("element", (
        "Id string, Name string, FullyQualifiedName string, Classification string, AccountType string, "
        "AccountSubType string, Active boolean")))
    return parsed.select(
        "landed_at", "landing_id", "position",
        F.col("a.Id").alias("account_id"), F.col("a.Name").alias("name"),
        F.col("a.FullyQualifiedName").alias("fully_qualified_name"),
        F.col("a.Classification").alias("classification"), F.col("a.AccountType").alias("account_type"),
        F.col("a.AccountSubType").alias("account_subtype"), F.col("a.Active").alias("active"))


def classify_accounts(accounts: DataFrame) -> DataFrame:
    """Active accounts with their category; name is the full name, else the name."""
    active = accounts.filter(F.coalesce(F.col("active"), F.lit(False)))
    name = F.coalesce(F.col("fully_qualified_name"), F.col("name"))
    out = active.select("account_id", name.alias("name"),
                        classify_account(F.col("classification"), F.col("account_type"),
                                         F.col("account_subtype"), name).alias("category"))
    return typed(out, "account_id string, name string, category string")


def account_counts(accounts: DataFrame) -> DataFrame:
    cats = classify_accounts(accounts).groupBy(F.col("category").alias("value")).agg(
        F.count(F.lit(1)).alias("accounts")).select(F.lit("category").alias("grouping"), "value", "accounts")
    by_cls = accounts.groupBy(F.col("classification").alias("value")).agg(
        F.count(F.lit(1)).alias("accounts")).select(F.lit("classification").alias("grouping"), "value", "accounts")
    by_type = accounts.groupBy(F.col("account_type").alias("value")).agg(
        F.count(F.lit(1)).alias("accounts")).select(F.lit("account_type").alias("grouping"), "value", "accounts")
    return typed(cats.unionByName(by_cls).unionByName(by_type), "grouping string, value string, accounts bigint")


def sync_accounts(current: DataFrame, landed: DataFrame, scope: Column | None = None) -> DataFrame:
    """Deactivate stored accounts in ``scope`` (all by default), then upsert the landed list.

    Landed rows need an ID and a name; the last landed duplicate of an ID wins
    (by ``landed_at``, ``landing_id`` and ``position``); a missing active flag means active.
    """
    valid = landed.filter(~is_blank("account_id") & ~is_blank("name"))
    order = F.struct("landed_at", "landing_id", "position")
    latest = valid.groupBy("account_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in ACCOUNT_COLUMNS if c != "account_id"]), order).alias("l"))
    latest = latest.select("account_id", *[F.col(f"l.{c}").alias(c) for c in ACCOUNT_COLUMNS if c != "account_id"])
    latest = latest.withColumn("active", F.coalesce(F.col("active"), F.lit(True)))
    in_scope = F.lit(True) if scope is None else F.coalesce(scope, F.lit(False))
    cur = current.select(*ACCOUNT_COLUMNS).withColumn("active", F.when(in_scope, F.lit(False))
                                                     .otherwise(F.col("active")))
    kept = cur.join(latest.select("account_id"), "account_id", "left_anti")
    return typed(latest.unionByName(kept), ACCOUNT_DDL)


# ---------------------------------------------------------------- mappings

MAPPING_DDL = ("mapping_type string, item string, account string, account_type string, account_id string, "
               "is_active boolean")
REVENUE_TYPES = ("tour_revenue", "fee_revenue")


def _by_name(accounts: DataFrame) -> DataFrame:
    """Account name -> greatest account_id and its classification."""
    return accounts.groupBy("name").agg(F.max_by(F.struct("account_id", "classification"),
                                                  F.col("account_id")).alias("m")).select(
        F.col("name").alias("_acct_name"), F.col("m.account_id").alias("_acct_id"),
        F.col("m.classification").alias("_acct_class"))


def _fill(mappings: DataFrame, accounts: DataFrame) -> DataFrame:
    lk = broadcast_small(_by_name(accounts), from_dimensions=True)
    j = mappings.join(lk, mappings["account"] == lk["_acct_name"], "left")
    aid = F.when(~is_blank("account_id"), F.col("account_id")).otherwise(F.coalesce(F.col("_acct_id"), F.lit("")))
    atype = F.when(F.col("mapping_type").isin(*REVENUE_TYPES), F.lit("revenue")).otherwise(
        F.coalesce(F.lower(F.col("_acct_class")), F.lit("other")))
    return j.withColumn("account_id", aid).withColumn("account_type", atype).drop(
        "_acct_name", "_acct_id", "_acct_class")


def enrich_mappings(mappings: DataFrame, accounts: DataFrame) -> DataFrame:
    active_accounts = accounts.filter(F.coalesce(F.col("active"), F.lit(False)))
    rows = mappings.select("mapping_type", "item", "account", "account_type", "account_id", "is_active").distinct()
    return typed(_fill(rows, active_accounts), MAPPING_DDL)


def mappings_save(mappings: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Next mappings snapshot and the grade counts of the edits.

    Edits are the active rows.  Saved edits become the active mapping of their
    (mapping_type, item); every other stored row stays with is_active false.
    """
    stored = mappings.groupBy("mapping_type", "item").agg(
        F.min(F.struct("account", "account_type", "account_id")).alias("s")).select(
        "mapping_type", "item", "s.account", "s.account_type", "s.account_id")
    edits = mappings.filter(F.coalesce(F.col("is_active"), F.lit(False))).select(
        "mapping_type", "item", "account", "account_type", "account_id").distinct()
    edits = _fill(edits, accounts)
    grade = (F.when(is_blank("item"), "failed").when(is_blank("account"), "skipped")
             .when(is_blank("mapping_type"), "failed").otherwise("saved"))
    edits = edits.withColumn("status", grade)
    saved = edits.filter(F.col("status") == "saved").select(
        "mapping_type", "item", "account", "account_type", "account_id", F.lit(True).alias("is_active"))
    rest = stored.join(saved.select("mapping_type", "item"), ["mapping_type", "item"], "left_anti").withColumn(
        "is_active", F.lit(False))
    nxt = typed(saved.unionByName(rest), MAPPING_DDL)
    counts = edits.groupBy("status").agg(F.count(F.lit(1)).alias("edits"))
    return nxt, counts


def mapping_coverage(mappings: DataFrame) -> DataFrame:
    active = mappings.filter(F.coalesce(F.col("is_active"), F.lit(False)))
    has_id = ~is_blank("account_id")

    def counts(df, label):
        return df.agg(F.count(F.lit(1)).alias("mappings"), F.count_if(has_id).alias("with_id")).select(
            label.alias("mapping_type"), "mappings", "with_id")

    per_type = active.groupBy("mapping_type").agg(
        F.count(F.lit(1)).alias("mappings"), F.count_if(has_id).alias("with_id"))
    out = per_type.unionByName(counts(active, F.lit("all")))
    # No active mapping at all: the coverage is null.
    pct = F.round(F.try_divide(F.col("with_id").cast("decimal(20,0)") * 100, F.col("mappings").cast("decimal(20,0)")), 1)
    return typed(out.withColumn("coverage_pct", pct),
                 "mapping_type string, mappings bigint, with_id bigint, coverage_pct decimal(5,1)")


SPECIAL_KEYS = (("processing_fee_expense", "Processing Fees"), ("sales_vat_liability", "Sales VAT"),
                ("rounding_difference_expense", "Rounding Difference"))


def mapping_status(sales: DataFrame, fees: DataFrame, mappings: DataFrame) -> DataFrame:
    """Every key the journal can need, marked Mapped or Unmapped."""
    spark = sales.sparkSession
    keys = (sales.select(F.lit("tour_revenue").alias("mapping_type"), F.col("item"))
            .unionByName(fees.select(F.lit("fee_revenue").alias("mapping_type"), F.col("name").alias("item")))
            .unionByName(sales.filter(F.col("payment_type").isNotNull()).select(
                F.lit("payment_type").alias("mapping_type"), F.col("payment_type").alias("item")))
            .unionByName(spark.createDataFrame(list(SPECIAL_KEYS), "mapping_type string, item string"))
            .distinct())
    active = mappings.filter(F.coalesce(F.col("is_active"), F.lit(False)))
    # A type with no keys from the data takes the items of its active mappings.
    present = keys.select("mapping_type").distinct()
    fallback = active.join(present, "mapping_type", "left_anti").select("mapping_type", "item")
    keys = keys.unionByName(fallback).distinct()
    mapped = (active.filter(~is_blank("account")).groupBy("mapping_type", "item")
              .agg(F.min("account").alias("account")))
    out = keys.join(broadcast_small(mapped, from_dimensions=True), ["mapping_type", "item"], "left").withColumn(
        "status", F.when(F.col("account").isNotNull(), "Mapped").otherwise("Unmapped"))
    return typed(out, "mapping_type string, item string, status string, account string")


# ---------------------------------------------------------- tours and fees

def _price(c: str) -> Column:
    return plain_amount(F.col(c))


def tour_fee_matrix(tours: DataFrame, fees: DataFrame, tour_fees: DataFrame) -> DataFrame:
    """Every tour against every fee (both small dimensions), with assignment flags."""
    t = tours.select(F.col("id").alias("tour_id"), F.col("name").alias("tour_name"), F.concat(
        F.lit("A:$"), _price("adult_price"), F.lit(" S:$"), _price("senior_price"),
        F.lit(" Y:$"), _price("youth_price"), F.lit(" C:$"), _price("child_price")).alias("pricing"))
    f = fees.select(F.col("id").alias("fee_id"), F.concat(
        F.col("name"), F.lit(" ($"), plain_amount(F.col("per_person_amount")), F.lit(")")).alias("fee_label"))
    pairs = broadcast_small(t, from_dimensions=True).crossJoin(broadcast_small(f, from_dimensions=True))
    bridge = tour_fees.select("tour_id", "fee_id").distinct().withColumn("assigned", F.lit(True))
    out = pairs.join(broadcast_small(bridge, from_dimensions=True), ["tour_id", "fee_id"], "left").withColumn(
        "assigned", F.coalesce(F.col("assigned"), F.lit(False)))
    return typed(out, "tour_id bigint, tour_name string, pricing string, fee_id bigint, fee_label string, "
                      "assigned boolean")


def diff_fee_assignments(edited_matrix: DataFrame, bridge: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Added and removed (tour, fee) pairs of an edited matrix, and the next bridge."""
    wanted = edited_matrix.filter(F.col("assigned")).select("tour_id", "fee_id").distinct()
    stored = bridge.select("tour_id", "fee_id").distinct()
    added = wanted.subtract(stored).withColumn("change", F.lit("added"))
    removed = stored.subtract(wanted).withColumn("change", F.lit("removed"))
    changes = typed(added.unionByName(removed), "tour_id bigint, fee_id bigint, change string")
    return changes, typed(wanted, "tour_id bigint, fee_id bigint")


CHANGE_DDL = ("entity string, op string, id bigint, name string, adult_price decimal(14,2), "
              "senior_price decimal(14,2), youth_price decimal(14,2), child_price decimal(14,2), "
              "per_person_amount decimal(14,2), seq bigint")


def apply_catalog_changes(tours: DataFrame, fees: DataFrame, changes: DataFrame
                          ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply tour and fee inserts, updates and deletes; returns next tours, next fees, statuses.

    A change is valid when its stripped name is non-blank (inserts and
    updates) and its amounts are >= 0; invalid changes are rejected and
    reported, and so are updates of an id that neither exists nor was inserted
    by an earlier change.  Per id, the change with the greatest ``seq`` wins.
    Inserts without an id take ids above all current and given ones, in
    ``seq`` order.
    """
    ch = changes.withColumn("name", strip("name"))
    amounts = ["adult_price", "senior_price", "youth_price", "child_price", "per_person_amount"]
    bad_amount = F.lit(False)
    for a in amounts:
        bad_amount = bad_amount | F.coalesce(F.col(a) < 0, F.lit(False))
    needs_name = F.col("op").isin("insert", "update")
    valid = ~(bad_amount | (needs_name & is_blank("name"))) & F.col("op").isin("insert", "update", "delete")
    ch = ch.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    first_seen = (tours.select(F.lit("tour").alias("entity"), "id", F.lit(None).cast("bigint").alias("_since"))
                  .unionByName(fees.select(F.lit("fee").alias("entity"), "id", F.lit(None).cast("bigint").alias("_since")))
                  .unionByName(ch.filter(F.col("_valid") & (F.col("op") == "insert") & F.col("id").isNotNull())
                               .select("entity", "id", F.col("seq").alias("_since")))
                  .groupBy("entity", "id").agg(F.min(F.struct("_since")).alias("_first")))
    ch = ch.join(first_seen, ["entity", "id"], "left")
    # An id of a stored row has no first change; nulls order first.
    known = F.col("_first").isNotNull() & (F.col("_first._since").isNull() | (F.col("_first._since") < F.col("seq")))
    ch = ch.withColumn("status", F.when(F.col("_valid") & ((F.col("op") != "update") | known), "applied")
                       .otherwise("rejected"))
    statuses = ch.select("entity", "op", "id", "name", "seq", "status")
    ok = ch.filter(F.col("status") == "applied")

    def apply(current: DataFrame, entity: str, cols: list[str]) -> DataFrame:
        mine = ok.filter(F.col("entity") == entity)
        max_id = current.select("id").unionByName(mine.select("id")).agg(
            F.coalesce(F.max("id"), F.lit(0)).alias("max_id"))
        new_ids = mine.filter((F.col("op") == "insert") & F.col("id").isNull())
        w = Window.partitionBy("entity").orderBy("seq")
        new_ids = new_ids.crossJoin(max_id).withColumn("id", F.col("max_id") + F.row_number().over(w)).drop("max_id")
        mine = mine.filter(F.col("id").isNotNull()).unionByName(new_ids)
        last = mine.groupBy("id").agg(F.max_by(F.struct("op", *cols), "seq").alias("c")).select(
            "id", "c.op", *[F.col(f"c.{c}").alias(c) for c in cols])
        upserts = last.filter(F.col("op") != "delete").select("id", *cols)
        untouched = current.join(last.select("id"), "id", "left_anti").select("id", *cols)
        return upserts.unionByName(untouched)

    tour_cols = ["name", "adult_price", "senior_price", "youth_price", "child_price"]
    next_tours = apply(tours.select("id", *tour_cols), "tour", tour_cols)
    next_fees = apply(fees.select("id", "name", "per_person_amount"), "fee", ["name", "per_person_amount"])
    fee_flag = fees.select("id", "apply_to_all")
    next_fees = next_fees.join(fee_flag, "id", "left").withColumn(
        "apply_to_all", F.coalesce(F.col("apply_to_all"), F.lit(False)))
    return next_tours, next_fees, statuses


# --------------------------------------------------------- journal register

REGISTER_DDL = ("journal_code string, journal_type string, journal_date date, total_debits decimal(24,2), "
                "total_credits decimal(24,2), balance_difference decimal(24,2), "
                "rounding_adjustment decimal(24,2), line_count bigint, status string, notes string, "
                "raw_data string, created_by string, created_at timestamp, updated_at timestamp")


def register_entries(journals: DataFrame, existing: DataFrame | None, created_at: _dt.datetime,
                     journal_type: str = "V1", status: str = "draft", created_by: str = "system") -> DataFrame:
    """Register rows for new journals, coded ``type-yyyyMMdd-nnn``.

    ``journals`` has one row per journal: journal_date, debits, credits,
    difference, lines, rounding and raw_data.  The number continues after the
    highest number already registered for the same date and type.
    """
    day = F.coalesce(F.date_format("journal_date", "yyyyMMdd"), F.lit("undated"))
    j = journals.withColumn("journal_type", F.lit(journal_type)).withColumn("_day", day)
    if existing is not None:
        seen = (existing.withColumn("_day", F.regexp_extract("journal_code", r"^.*-([^-]+)-[0-9]+$", 1))
                .groupBy("journal_type", "_day")
                .agg(F.max(F.regexp_extract("journal_code", "([0-9]+)$", 1).cast("int")).alias("_max")))
        j = j.join(broadcast_small(seen), ["journal_type", "_day"], "left")
    else:
        j = j.withColumn("_max", F.lit(None).cast("int"))
    w = Window.partitionBy("journal_type", "_day").orderBy("raw_data")
    n = F.coalesce(F.col("_max"), F.lit(0)) + F.row_number().over(w)
    out = j.withColumn("journal_code", F.concat_ws("-", F.col("journal_type"), F.col("_day"),
                                                   F.format_string("%03d", n)))
    out = out.select(
        "journal_code", "journal_type", "journal_date",
        F.coalesce(F.col("debits"), F.lit(0)).alias("total_debits"),
        F.coalesce(F.col("credits"), F.lit(0)).alias("total_credits"),
        F.coalesce(F.col("difference"), F.lit(0)).alias("balance_difference"),
        F.coalesce(F.col("rounding"), F.lit(0)).alias("rounding_adjustment"),
        F.col("lines").alias("line_count"), F.lit(status).alias("status"),
        F.lit(None).cast("string").alias("notes"), "raw_data", F.lit(created_by).alias("created_by"),
        F.lit(created_at).cast("timestamp").alias("created_at"), F.lit(None).cast("timestamp").alias("updated_at"))
    return typed(out, REGISTER_DDL)


def search_journals(register: DataFrame, status: str | None = None, date_from=None, date_to=None,
                    journal_type: str | None = None) -> DataFrame:
    """Register rows matching the filters (inclusive dates), newest date then newest creation first."""
    out = register
    if status is not None:
        out = out.filter(F.col("status") == status)
    if journal_type is not None:
        out = out.filter(F.col("journal_type") == journal_type)
    if date_from is not None:
        out = out.filter(F.col("journal_date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        out = out.filter(F.col("journal_date") <= F.lit(date_to).cast("date"))
    for c in ("total_debits", "total_credits", "balance_difference", "rounding_adjustment"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("decimal(24,2)"))
    return out.orderBy(F.desc_nulls_last("journal_date"), F.desc_nulls_last("created_at"), "journal_code")


def update_journal_status(register: DataFrame, updates: DataFrame, updated_at: _dt.datetime) -> DataFrame:
    """Set status and notes (notes may become null) of the journals named in ``updates``."""
    u = broadcast_small(updates.select(F.col("journal_code").alias("_code"), F.col("status").alias("_status"),
                                       F.col("notes").alias("_notes")))
    j = register.join(u, register["journal_code"] == u["_code"], "left")
    hit = F.col("_code").isNotNull()
    out = j.withColumns({
        "status": F.when(hit, F.col("_status")).otherwise(F.col("status")),
        "notes": F.when(hit, F.col("_notes")).otherwise(F.col("notes")),
        "updated_at": F.when(hit, F.lit(updated_at).cast("timestamp")).otherwise(F.col("updated_at")),
    }).drop("_code", "_status", "_notes")
    return typed(out, REGISTER_DDL)
