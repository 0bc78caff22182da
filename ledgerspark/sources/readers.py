"""Typed readers for the landed exports and dimension tables.

Each ``read_*`` function takes the landed DataFrame (see :class:`Tables`) and
returns the cleaned, typed table the jobs consume.  The exports land as one
Parquet dataset per table under a base folder; CSV exports with a banner line
are read by :func:`read_banner_csv`.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ledger_ids import is_matchable, mine_booking_id
from ..functions.planning import ddl_fields
from ..functions.money import MONEY, money_or_null, money_or_zero
from ..functions.text import booking_key, flag_in, is_blank, is_cancelled, is_missing_item
from . import schemas


class MissingColumnError(ValueError):
    """A landed dataset lacks a column the job needs."""


def require_columns(df: DataFrame, columns, dataset: str) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{dataset} is missing required column(s): {', '.join(missing)}")
    return df


def conform(df: DataFrame, ddl: str, passthrough: bool = False) -> DataFrame:
    """Cast to the declared DDL columns in order; extra columns optionally kept."""
    fields = [f.strip().split(" ", 1) for f in ddl_fields(ddl)]
    current = {f.name: f.dataType for f in df.schema.fields}
    declared = [(n, T._parse_datatype_string(d)) for n, d in fields]
    extra = [c for c in df.columns if c not in dict(declared)] if passthrough else []
    if [n for n, _ in declared] + extra == df.columns and all(current[n] == t for n, t in declared):
        return df
    cols = []
    for name, dtype in declared:
        if name not in current:
            cols.append(F.lit(None).cast(dtype).alias(name))
        elif current[name] == dtype:
            cols.append(F.col(name))
        elif isinstance(current[name], T.StringType):
            # Text exports (CSV): a value that does not parse becomes null.
            cols.append(F.col(name).try_cast(dtype).alias(name))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    return df.select(*cols, *[F.col(c) for c in extra])


class Tables:
    """Landed tables under one base folder, read once per instance.

    ``Tables(spark, base)["txn_export"]`` reads ``base/txn_export.parquet``
    and casts it to the declared schema; unknown columns pass through.
    """

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet"):
        self.spark = spark
        self.base = base
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.base, f"{name}.{self.fmt}")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self.spark.read.format(self.fmt).load(self.path(name))
            require_columns(df, schemas.REQUIRED.get(name, ()), name)
            ddl = schemas.TABLE_SCHEMAS.get(name)
            df = conform(df, ddl, passthrough=True) if ddl else df
            self._cache[name] = df
        return self._cache[name]



def read_banner_csv(spark: SparkSession, path: str, banner: str | None = None,
                    multi_line: bool = False) -> DataFrame:
    """Read a CSV export whose header may follow one banner line.

    The first two lines are inspected on the driver (only those lines); every
    column is read as text, and the banner and header rows are filtered out.
    Headers are normalised to snake_case.  ``multi_line`` allows line breaks in
    quoted text, at the price of reading each file in one task.

    All files under ``path`` must have the same header: a line that starts with
    two column names but is not that header fails the read, instead of letting
    the rows below it land in the wrong columns.
    """
    head = spark.read.text(path).limit(2).collect()
    lines = [r.value for r in head]
    skip_banner = bool(lines) and banner is not None and lines[0].strip().strip('"') == banner
    header_line = lines[1] if skip_banner and len(lines) > 1 else lines[0]
    import csv
    names = next(csv.reader([header_line]))
    schema = ", ".join(f"`c{i}` string" for i in range(len(names)))
    df = (spark.read.schema(schema).option("multiLine", multi_line).option("escape", '"')
          .csv(path))
    first = F.col("c0")
    cells = [F.coalesce(F.col(c), F.lit("")) for c in df.columns]
    is_header = reduce(and_, [c.isin(names) & (c != "") for c in cells[:2]])
    is_same = reduce(and_, [c == n for c, n in zip(cells, names)])
    df = df.filter(F.when(~is_header, True).when(is_same, False).otherwise(
        F.raise_error(F.lit(f"A file under {path} has other columns than the first one"))))
    if skip_banner:
        df = df.filter(~F.coalesce(first == banner, F.lit(False)))
    snake = [_snake(n) for n in names]
    return df.toDF(*snake)


# Export header spellings whose snake_case form differs from the column name.
HEADER_ALIASES = {
    "of_pax": "pax", "memo_description": "memo", "payment_or_refund_id": "payment_or_refund_id",
    "date": "txn_date", "num": "txn_number", "fh_booking_id": "fh_booking_id",
}


def read_export_csv(spark: SparkSession, path: str, table: str, banner: str | None = None,
                    multi_line: bool = False) -> DataFrame:
    """A CSV export (optionally after a banner line) in the declared schema of ``table``.

    Headers become snake_case, required columns are checked, and the text is
    cast to the declared types; unknown columns pass through.
    """
    df = read_banner_csv(spark, path, banner, multi_line)
    df = df.toDF(*[HEADER_ALIASES.get(c, c) for c in df.columns])
    require_columns(df, schemas.REQUIRED.get(table, ()), table)
    return conform(df, schemas.TABLE_SCHEMAS[table], passthrough=True)


def _snake(name: str) -> str:
    import re
    s = re.sub(r"[^0-9a-zA-Z]+", "_", name.strip()).strip("_").lower()
    return s or "unknown"


# ---------------------------------------------------------------- exports

def read_bookings(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bookings with normalised key and flags and null-on-bad money; ``keep`` names further columns to carry."""
    require_columns(raw, schemas.REQUIRED["booking_export"], "booking_export")
    money = {c: money_or_null(c) for c in schemas.BOOKING_MONEY_COLUMNS}
    return raw.select(
        booking_key("booking_id").alias("booking_id"),
        is_cancelled("cancelled").alias("is_cancelled"),
        flag_in("paid_status", "paid").alias("is_paid"),
        F.col("contact"), F.col("item"), F.col("pax").cast("int").alias("pax"),
        *[money[c].alias(c) for c in ("total", "total_paid", "total_tax", "amount_due",
                                     "tax_paid", "subtotal_paid")],
        F.col("created_at_date"), F.col("start_date"), *keep,
    )


PAYMENT_MONEY = ("gross", "net", "processing_fee", "payment_gross", "payment_processing_fee",
                 "payment_net", "refund_gross", "refund_processing_fee", "refund_net",
                 "subtotal_paid", "tax_paid")


def read_payments(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Payments and refunds with kind flags and null-on-bad money; ``keep`` names further columns to carry."""
    require_columns(raw, schemas.REQUIRED["txn_export"], "txn_export")
    return raw.select(
        F.col("payment_or_refund_id"),
        booking_key("booking_id").alias("booking_id"),
        flag_in("payment_or_refund", "payment").alias("is_payment"),
        flag_in("payment_or_refund", "refund").alias("is_refund"),
        is_cancelled("cancelled").alias("is_cancelled"),
        *[money_or_null(c).alias(c) for c in PAYMENT_MONEY],
        F.col("created_at"), F.col("created_at_date"),
        F.col("payment_or_refund").alias("kind"), *keep,
    )


SALES_PASSTHROUGH = ("payment_or_refund_id", "booking_id", "payment_or_refund", "item",
                     "payment_type", "affiliate", "created_at", "created_at_date")


def read_sales(raw: DataFrame) -> DataFrame:
    """Sales rows for reporting: rows without an item dropped, money zero-on-bad."""
    return raw.filter(~is_missing_item("item")).select(
        *[F.col(c) for c in SALES_PASSTHROUGH],
        F.coalesce(F.col("pax").cast("int"), F.lit(0)).alias("pax"),
        *[money_or_zero(c).alias(c) for c in schemas.TXN_MONEY_COLUMNS],
    )


LEDGER_TEXT = ("txn_number", "fh_booking_id", "name", "memo", "account", "split")


def read_ledger(raw: DataFrame) -> DataFrame:
    """Ledger rows that carry any text or amount; empty sheet rows dropped."""
    keep = F.col("amount").isNotNull() | F.col("open_balance").isNotNull()
    for c in LEDGER_TEXT:
        keep = keep | ~is_blank(c)
    return conform(raw.filter(keep), schemas.LEDGER_EXPORT)


def with_mined_ids(ledger: DataFrame) -> DataFrame:
    """Adds ``booking_id`` mined from the row's cells."""
    return ledger.withColumn("booking_id", mine_booking_id())


def matchable(ledger_with_ids: DataFrame) -> DataFrame:
    """Ledger rows whose mined ID is all digits."""
    return ledger_with_ids.filter(is_matchable("booking_id"))


def read_payouts(raw: DataFrame) -> DataFrame:
    require_columns(raw, schemas.REQUIRED["payouts"], "payouts")
    return raw.select("payout_id", "merchant_account", "period_start_date", "period_end_date",
                      "gross_amount", "processing_fee_amount", "net_payout_amount", "status")


# ------------------------------------------------------------- dimensions

def read_tours(raw: DataFrame) -> DataFrame:
    """Tours with a missing age price as 0.00."""
    prices = ("adult_price", "senior_price", "youth_price", "child_price")
    return raw.select("id", "name", *[F.coalesce(F.col(p), F.lit(0).cast(MONEY)).cast(MONEY).alias(p)
                                      for p in prices])


def read_active_accounts(raw: DataFrame) -> DataFrame:
    """Active ledger accounts; a null full name is replaced by the name."""
    return (raw.filter(F.coalesce(F.col("active"), F.lit(False)))
            .withColumn("fully_qualified_name", F.coalesce("fully_qualified_name", "name")))


def read_active_mappings(raw: DataFrame) -> DataFrame:
    """Active account mappings, one row per (mapping_type, item)."""
    active = raw.filter(F.coalesce(F.col("is_active"), F.lit(False)))
    return (active.groupBy("mapping_type", "item")
            .agg(F.min(F.struct("account", "account_id", "account_type", "updated_at")).alias("m"))
            .select("mapping_type", "item", "m.account", "m.account_id", "m.account_type",
                    F.lit(True).alias("is_active"), "m.updated_at"))


def read_fees(raw: DataFrame) -> DataFrame:
    return raw.select("id", "name", "per_person_amount", "apply_to_all").orderBy("name")


def read_booking_events(raw: DataFrame) -> DataFrame:
    return conform(raw, schemas.BOOKING_EVENTS)
