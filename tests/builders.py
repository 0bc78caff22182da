"""Small hand-built inputs for worked cases.

Every row here is made up for the tests: bookings, payments, ledger rows and
booking events of an invented tour operator.
"""

from __future__ import annotations

import datetime as dt

from ledgerspark.sources import schemas

TXN_DEFAULTS = {c: "$0.00" for c in schemas.TXN_MONEY_COLUMNS}


def money(x) -> str:
    """Export-style money text: $1,234.50 or -$50.92."""
    sign = "-" if x < 0 else ""
    return f"{sign}${abs(x):,.2f}"


def txn_rows(spark, rows: list[dict]):
    cols = [f.split(" ", 1) for f in schemas.TXN_EXPORT.split(", ")]
    out = []
    for i, r in enumerate(rows):
        full = {"payment_or_refund_id": f"P{i:04d}", "booking_id": f"#{4100000000 + i}",
                "payment_or_refund": "Payment", "item": "Whale", "payment_type": "Credit Card",
                "affiliate": None, "cancelled": "No",
                "created_at": dt.datetime(2025, 7, 1, 12, 0), "created_at_date": dt.date(2025, 7, 1),
                "pax": 1, **TXN_DEFAULTS}
        for k, v in r.items():
            full[k] = money(v) if k in schemas.TXN_MONEY_COLUMNS and isinstance(v, (int, float)) else v
        out.append(tuple(full[name] for name, _ in cols))
    return spark.createDataFrame(out, schemas.TXN_EXPORT)


def dims(spark):
    """Whale has Park 5.00 and Fuel 3.00; Bear has Park 5.00; Walk has none."""
    tours = spark.createDataFrame([(1, "Whale", 100.0, None, None, None), (2, "Bear", 90.0, None, None, None),
                                   (3, "Walk", 20.0, None, None, None)], schemas.TOURS.replace(
        "decimal(14,2)", "double")).selectExpr("id", "name", *[f"cast({c} as decimal(14,2)) as {c}" for c in
                                                              ("adult_price", "senior_price", "youth_price",
                                                               "child_price")])
    fees = spark.createDataFrame([(10, "Park", 5.0, False), (11, "Fuel", 3.0, False)],
                                 "id bigint, name string, per_person_amount double, apply_to_all boolean"
                                 ).selectExpr("id", "name", "cast(per_person_amount as decimal(14,2)) as per_person_amount",
                                              "apply_to_all")
    tour_fees = spark.createDataFrame([(1, 10), (1, 11), (2, 10)], schemas.TOUR_FEES)
    mappings = spark.createDataFrame([], schemas.ACCOUNT_MAPPINGS)
    return tours, fees, tour_fees, mappings
