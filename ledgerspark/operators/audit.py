"""Checking the exports before use.

A report silently drops a row without a key or an item, reads unreadable money
as zero, and counts a repeated row twice.  These functions find such rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import money_or_null
from ..functions.planning import typed
from ..functions.text import booking_key, is_blank, is_missing_item
from ..sources import schemas

MONEY_COLUMNS = {"txn_export": schemas.TXN_MONEY_COLUMNS, "booking_export": schemas.BOOKING_MONEY_COLUMNS}


def row_problems(table: str) -> list[tuple[str, str, Column]]:
    """What can be wrong with a row of a table: the column at fault, the problem and its condition."""
    found = [(c, "unreadable_money", ~is_blank(c) & money_or_null(c).isNull()) for c in MONEY_COLUMNS.get(table, ())]
    if table in MONEY_COLUMNS:
        found.append(("booking_id", "missing_key", F.coalesce(booking_key("booking_id") == "", F.lit(True))))
    if table == "txn_export":
        found.append(("item", "missing_item", is_missing_item("item")))
    return found


def bad_rows(raw: DataFrame, problems: list[tuple[str, str, Column]]) -> DataFrame:
    """Each distinct bad row as ``row``, its ``copies`` in the table and its ``problems``.

    Equal rows are counted before the shuffle, so a row repeated very often
    costs no more than any other.
    """
    counted = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    checks = [*problems, ("", "repeated_row", F.col("_copies") > 1)]
    listed = F.filter(F.array(*[F.when(wrong, F.struct(F.lit(column).alias("column_name"), F.lit(problem).alias("problem")))
                                for column, problem, wrong in checks]), lambda p: p.isNotNull())
    return (counted.select(F.struct(*raw.columns).alias("row"), F.col("_copies").alias("copies"), listed.alias("problems"))
            .filter(F.size("problems") > 0))


def problem_counts(bad: DataFrame, table: str) -> DataFrame:
    """Table rows per column and problem; one row of each group of repeated rows is not counted as repeated."""
    each = bad.select("copies", F.inline("problems"))
    rows = F.when(F.col("problem") == "repeated_row", F.col("copies") - 1).otherwise(F.col("copies"))
    out = each.groupBy("column_name", "problem").agg(F.sum(rows).alias("rows")).withColumn("table_name", F.lit(table))
    return typed(out, "table_name string, column_name string, problem string, rows bigint")
