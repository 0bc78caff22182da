"""Invoice lines for a hand-built booking, and the stream matching the batch across a restart."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal
from ledgerspark.sources import schemas
from ledgerspark.streaming import invoice_stream as stream


def _field(name, offset, per_customer=False, type_="extended-option"):
    return {"name": name, "type": type_, "offset": offset, "is_always_per_customer": per_customer}


def _event(spark, **booking_overrides):
    """A made-up booking: two adults at 100.00, a per-customer 5.00 charge, receipt 190.00."""
    adult = {"display_name": "Adult", "total": 10000}
    booking = {
        "pk": 4100000001, "uuid": "0123456789abcdef0123456789abcdef", "rebooked_from": None,
        "created_at": "2025-07-03T22:30:00-07:00", "customer_count": 2,
        "receipt_subtotal": 19000, "receipt_taxes": 950,
        "availability": {"item": {"name": "Whale Watch"},
                         "custom_field_instances": [{"custom_field": _field("Marine Stewardship Fee", 500, True)}],
                         "customer_type_rates": [{"customer_prototype": adult, "custom_field_instances": []}]},
        "customers": [{"customer_type_rate": {"customer_prototype": adult}, "total_cost": {"price": 10000},
                       "custom_field_values": [{"name": "Lunch", "value": "False",
                                                "custom_field": _field("Lunch", 2200, type_="yes-no")}]}] * 2,
    }
    booking.update(booking_overrides)
    row = {"event_id": "evt_1", "received_at": dt.datetime(2025, 7, 4, 6, 0), "invoice_id": None,
           "sync_token": None, "customer_memo": None, "reconciliation": None, "body": {"booking": booking}}
    return spark.createDataFrame([row], schemas.BOOKING_EVENTS)


def test_replayed_batch_writes_nothing(spark, tables_dir):
    work = tempfile.mkdtemp(prefix="invoice-replay-")
    events = spark.read.parquet(os.path.join(tables_dir, "booking_events.parquet"))
    catalog = spark.read.parquet(os.path.join(tables_dir, "catalog_items.parquet"))
    stream.process_batch(events, 0, catalog, work)
    stream.process_batch(events, 0, catalog, work)
    assert stream.read_committed(spark, work).count() == events.count()
