"""Rendering numbers for people and parsing event time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dollars(c: Column) -> Column:
    """``$1,234.50``; negatives ``$-1,234.50``; null ``$0.00``.

    ``format_number`` rounds half-even, so the value is first rounded half-up.
    """
    value = F.coalesce(F.round(c, 2), F.lit(0))
    return F.concat(F.lit("$"), F.format_number(value, 2))


def count_text(c: Column) -> Column:
    """Integer with thousands separators; null as ``0``."""
    return F.format_number(F.coalesce(c, F.lit(0)), 0)


def plain_amount(c: Column) -> Column:
    """Two decimals, no separators (``1234.50``); null as ``0.00``."""
    return F.coalesce(F.round(c, 2), F.lit(0)).cast("decimal(24,2)").cast("string")


def utc_instant(text: Column) -> Column:
    """Instant of an ISO-8601 local date-time with a numeric offset.

    Text without an offset is read as UTC; anything else is null.
    """
    with_offset = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}$")
    bare = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?$")
    fmt = F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX")
    return (F.when(with_offset, F.try_to_timestamp(text, fmt))
            .when(bare, F.try_to_timestamp(F.concat(text, F.lit("+00:00")), fmt)))


def utc_date(instant: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(instant, F.current_timezone()))
