"""Monthly journals that are rebuilt only where transactions changed.

A store holds the journal lines of every month and, for each, a digest of the
transactions it was built from.  A run compares digests and rebuilds the months
that differ; the others keep the folders that they have.  What a store holds is
published as one version, so readers never see a half refreshed store.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sinks import commit_log
from ..sources.readers import read_sales
from .sales import SalesInputs, write_month_lines

REFRESHED = ("month date, debits decimal(24,2), credits decimal(24,2), lines bigint, balanced boolean, rebuilt boolean, "
             "debits_before decimal(24,2)")


def _digest(columns: list[str]) -> Column:
    """A digest of a set of rows that doesn't depend on their order; repeats count."""
    row = [*map(F.col, columns), *[F.col(c).isNull() for c in columns]]
    sums = [F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(38,0)")) for seed in ("first", "second")]
    return F.concat_ws(":", F.count(F.lit(1)), *sums)


def _in_months(months: list[dt.date | None]) -> Column:
    """The rows of some months, as date ranges that a scan can skip files by."""
    def one(month: dt.date | None) -> Column:
        if month is None:
            return F.col("created_at_date").isNull()
        following = (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        return (F.col("created_at_date") >= F.lit(month)) & (F.col("created_at_date") < F.lit(following))

    return reduce(or_, map(one, months), F.lit(False))


def refresh_months(spark: SparkSession, store: str, i: SalesInputs, sales: DataFrame) -> DataFrame:
    """Bring a store of monthly journals up to date with ``sales``; one row per month of it.

    ``rebuilt`` tells whether the month's rows, or the fees and accounts that all
    months use, differ from those of the last run; ``debits_before`` are the
    debits that it stored.  Months that no longer have rows leave the store.
    """
    before = commit_log.read_version(spark, store)[1].get("months", {})
    rules = ":".join(df.agg(_digest(df.columns)).first()[0] for df in (i.schedule, i.mappings))
    month = F.trunc("created_at_date", "month")
    found = sales.groupBy(month.alias("month")).agg(_digest(sales.columns).alias("digest")).collect()  # one row a month
    digests = {r["month"]: f"{r['digest']}:{rules}" for r in found}
    changed = [m for m, digest in digests.items() if before.get(str(m), {}).get("digest") != digest]
    months = {str(m): before[str(m)] for m in digests if m not in changed}
    if changed:
        folder = os.path.join(store, "lines", os.path.basename(new_run_dir(spark, "months")))
        balances = write_month_lines(i, sales.filter(_in_months(changed)), folder).collect()
        for row in balances:
            months[str(row["month"])] = {"digest": digests[row["month"]], "folder": folder, "lines": row["lines"],
                                         "balanced": row["balanced"], "debits": str(row["debits"]), "credits": str(row["credits"])}
    if months != before:
        commit_log.publish(spark, store, lambda held: {"months": months})
    rows = []
    for m in digests:
        new, old = months[str(m)], before.get(str(m))
        rows.append((m, Decimal(new["debits"]), Decimal(new["credits"]), new["lines"], new["balanced"], m in changed,
                     old and Decimal(old["debits"])))
    return spark.createDataFrame(rows, REFRESHED)


def read_month_lines(spark: SparkSession, store: str, version: int | None = None) -> DataFrame | None:
    """The journal lines of all months that a store holds, or None if it holds none."""
    months = commit_log.read_version(spark, store, version)[1].get("months", {})
    folders: dict[str, list[str]] = {}
    for month, entry in months.items():
        folders.setdefault(entry["folder"], []).append(month)
    parts = [spark.read.parquet(folder).filter(F.coalesce(F.col("month").cast("string"), F.lit("None")).isin(held))
             for folder, held in folders.items()]
    return reduce(DataFrame.unionByName, parts) if parts else None


def monthly_journals_refresh(spark: SparkSession, base: str, earlier: DataFrame | None = None,
                             store: str | None = None) -> DataFrame:
    """Rebuild the monthly journals whose transactions changed since the store's last run.

    ``earlier``, the export as an earlier run saw it, fills the store first.
    """
    i = SalesInputs(spark, base)
    store = store or new_run_dir(spark, "monthly_journals_refresh")
    if earlier is not None:
        refresh_months(spark, store, i, read_sales(earlier))
    return refresh_months(spark, store, i, i.sales)
