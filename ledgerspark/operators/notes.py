"""Analyst notes on report rows: latest version per booking, saving and stacking.

Notes are one table keyed by ``(report, booking_id)`` and partitioned by
``report``.  "Latest" is decided by ``last_updated`` and then by the note text,
with ``max_by`` over a struct, so no row order is assumed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.planning import typed
from ..functions.text import booking_key, strip

# Report labels under which notes are stored, per discrepancy report.
NOTE_LABELS = {
    "missing_bookings": "missing_bookings",
    "cancelled_but_open": "cancelled_open",
    "amount_differences": "amount_differences",
    "payment_differences": "payment_differences",
}


NOTE = "report string, booking_id string, notes string, last_updated timestamp"


def latest_notes(raw_notes: DataFrame) -> DataFrame:
    """One note per (report, booking key): greatest last_updated, then greatest text."""
    keyed = raw_notes.withColumn("booking_id", booking_key("booking_id"))
    out = keyed.groupBy("report", "booking_id").agg(
        F.max(F.struct("last_updated", "notes")).alias("w")
    ).select("report", "booking_id", "w.notes", "w.last_updated")
    return typed(out, "report string, booking_id string, notes string, last_updated timestamp")


def all_notes(latest: DataFrame) -> DataFrame:
    """Current non-blank notes of every report, for export."""
    return typed(latest.filter(strip("notes") != ""), "report string, booking_id string, notes string")


def own_notes(raw_notes: DataFrame) -> DataFrame:
    """Trimmed, non-blank notes, latest per (report, booking key), with the time of the note itself."""
    keyed = raw_notes.withColumn("notes", strip("notes"))
    return latest_notes(keyed.filter(F.col("notes").isNotNull() & (F.col("notes") != "")))


def notes_to_save(raw_notes: DataFrame, save_time: _dt.datetime) -> DataFrame:
    """Trimmed, non-blank notes, latest per (report, booking key), stamped with ``save_time``."""
    keyed = (raw_notes.withColumn("booking_id", booking_key("booking_id"))
             .withColumn("notes", strip("notes"))
             .filter(F.col("notes").isNotNull() & (F.col("notes") != "")))
    out = keyed.groupBy("report", "booking_id").agg(
        F.max(F.struct("last_updated", "notes")).alias("w")
    ).select("report", "booking_id", "w.notes", F.lit(save_time).cast("timestamp").alias("last_updated"))
    return typed(out, "report string, booking_id string, notes string, last_updated timestamp")
