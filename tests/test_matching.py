"""Payments paired with ledger rows, against every pair tried in order.

All payments and ledger rows here are made up.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

from ledgerspark.operators import matching


def tried_in_order(payments, ledger):
    """Pairs by the rule itself: all possible ones sorted, each taken if both rows are free."""
    possible = sorted((abs(p[1] - e[2]), abs((p[2] - e[3]).days), p[0], e[0], e[1])
                      for p in payments for e in ledger if abs(p[1] - e[2]) <= D("0.01"))
    used, out = set(), set()
    for _, apart, pid, file, row in possible:
        if pid not in used and (file, row) not in used:
            used |= {pid, (file, row)}
            out.add((pid, file, row, apart))
    return out | {(p[0], None, None, None) for p in payments if p[0] not in used} | {
        (None, e[0], e[1], None) for e in ledger if (e[0], e[1]) not in used}


def test_pairs_equal_those_tried_in_order(spark):
    rng = random.Random(4)
    start = dt.date(2025, 7, 1)
    payments, ledger, expected = [], [], set()
    for booking in range(300):
        spread, days = rng.choice([(1, 5), (4, 3), (12, 30)]), rng.randrange(1, 9)
        amount = lambda: D(1000 + rng.randrange(spread[0])) / 100
        day = lambda: start + dt.timedelta(rng.randrange(days * spread[1]))
        own = [(f"P{rng.randrange(10 ** 6)}-{booking}-{i}", amount(), day()) for i in range(rng.randrange(9))]
        rows = [(rng.choice("ab"), 100 * booking + i, amount(), day()) for i in range(rng.randrange(9))]
        expected |= {(str(booking), *r) for r in tried_in_order(own, rows)}
        payments += [(p[0], str(booking), p[1], None, p[2]) for p in own]
        ledger += [(e[0], e[1], str(booking), e[2], e[3]) for e in rows]
    payments += payments[:40] + [("lost", None, D("1.00"), None, start), ("void", "7", None, None, start)]
    ledger += ledger[:40] + [("a", -1, "7", None, start)]
    expected |= {(None, "lost", None, None, None), ("7", "void", None, None, None), ("7", None, "a", -1, None)}
    paid = spark.createDataFrame(payments, "payment_or_refund_id string, booking_id string, gross decimal(14,2), "
                                           "created_at timestamp, created_at_date date")
    entered = spark.createDataFrame(ledger, "export_file string, sheet_row int, booking_id string, amount decimal(14,2), txn_date date")
    found = matching.match_payments(paid, entered).collect()
    assert len(found) == len(expected)
    assert {(r.booking_id, r.payment_or_refund_id, r.export_file, r.sheet_row, r.days_apart) for r in found} == expected
    status = {(True, True): "matched", (True, False): "payment_only", (False, True): "ledger_only"}
    assert all(r.status == status[r.payment_or_refund_id is not None, r.export_file is not None] for r in found)
    gross = {p[0]: p[2] for p in payments}
    assert all(r.gross == gross.get(r.payment_or_refund_id) for r in found)


def test_a_booking_with_very_many_equal_amounts():
    """Equal amounts over many days stay cheap, although millions of pairs would be possible."""
    rows = [(500, day, side, (f"{side}-{day}-{i}",)) for day in range(400) for side in (0, 1) for i in range(20 + (day + side) % 3)]
    pairs = list(matching.pair_chain(rows))
    assert sum(p is not None and e is not None for p, e, _ in pairs) == min(sum(r[2] == s for r in rows) for s in (0, 1))
