"""Keys, flags and name normalisation as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


WHITESPACE = " \t\n\r\f\v"


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for null or for text that is empty after stripping."""
    return F.coalesce(strip(c) == "", F.lit(True))


def booking_key(c: Column | str) -> Column:
    """Booking ID as the systems compare it: every ``#`` removed, then stripped."""
    return strip(F.translate(_col(c), "#", ""))


def flag_in(c: Column | str, *values: str) -> Column:
    """Stripped, lower-cased text is one of ``values``; never null."""
    return F.coalesce(F.lower(strip(c)).isin(*values), F.lit(False))


def is_cancelled(c: Column | str) -> Column:
    return flag_in(c, "yes", "cancelled")


def contains_ci(c: Column | str, needle: str) -> Column:
    """Lower-cased text contains ``needle``; null is false."""
    return F.coalesce(F.lower(_col(c)).contains(needle), F.lit(False))


def is_missing_item(c: Column | str) -> Column:
    """Sales rows without a usable item: null, or stripped '', '""' or 'nan'."""
    return _col(c).isNull() | strip(c).isin("", '""', "nan")
