"""Pairing single payments with the single ledger rows that record them.

A payment and a ledger row of the same booking can pair if their amounts differ
by a cent at most.  The closest amounts pair first, then the closest days, and
no row is used twice.  Only amounts that follow one another cent by cent can
compete for a row, so a task holds one such chain of a booking at a time.

Pairs are never listed: in a chain ordered by day, the closest payment and
ledger row are always neighbours.  Neighbours wait in a heap, and when a day has
no row left, the days around it become neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.formatting import utc_date
from ..functions.planning import typed

PAYMENT, LEDGER = 0, 1
ROWS_AT_ONCE = 10_000
MATCHED = ("status string, booking_id string, payment_or_refund_id string, export_file string, sheet_row int, "
           "gross decimal(14,2), amount decimal(14,2), days_apart int")


class Day:
    """The payments, or the ledger rows, of one amount and day; the next to pair comes last."""

    def __init__(self, day: int, side: int, rows: list):
        self.day, self.side = day, side
        self.rows = sorted(rows, reverse=True)
        self.chains: list[tuple[Chain, int]] = []


class Chain:
    """Days in order, each linked to its neighbours that have rows left."""

    def __init__(self, days: list[Day]):
        self.days = sorted(days, key=lambda d: (d.day, d.side))
        self.before = list(range(-1, len(days) - 1))
        self.after = [*range(1, len(days)), -1]
        for at, day in enumerate(self.days):
            day.chains.append((self, at))

    def remove(self, at: int) -> tuple[int, int]:
        before, after = self.before[at], self.after[at]
        if before >= 0:
            self.after[before] = after
        if after >= 0:
            self.before[after] = before
        return before, after


def take_nearest(chains: list[Chain]) -> Iterator[tuple]:
    """(payment, ledger row, days apart), closest first, until no chain has both kinds left."""
    heap, turn = [], count()

    def offer(chain: Chain, a: int, b: int) -> None:
        if a >= 0 and b >= 0 and chain.days[a].side != chain.days[b].side:
            pair = sorted((chain.days[a], chain.days[b]), key=lambda d: d.side)
            if pair[0].rows and pair[1].rows:
                apart = abs(pair[0].day - pair[1].day)
                heappush(heap, (apart, pair[0].rows[-1], pair[1].rows[-1], next(turn), a, b, chain))

    for chain in chains:
        for at in range(len(chain.days) - 1):
            offer(chain, at, at + 1)
    while heap:
        apart, payment, entry, _, a, b, chain = heappop(heap)
        days = sorted((chain.days[a], chain.days[b]), key=lambda d: d.side)
        if not (days[0].rows and days[1].rows):
            continue
        if (days[0].rows[-1], days[1].rows[-1]) == (payment, entry):
            yield payment, entry, apart
            for day in days:
                day.rows.pop()
                if not day.rows:
                    for other, at in day.chains:
                        offer(other, *other.remove(at))
        offer(chain, a, b)


def pair_chain(rows: Iterable[tuple]) -> Iterator[tuple]:
    """(payment, ledger row, days apart) for rows (cents, day, side, key) whose amounts follow one another.

    Of a row without a partner the other side and the days are None.  A key
    tells rows of one side apart and gives their order.
    """
    levels: dict[int, list[Day]] = {}
    for (cents, day, side), same in groupby(sorted(rows), key=itemgetter(0, 1, 2)):
        levels.setdefault(cents, []).append(Day(day, side, [row[3] for row in same]))
    yield from take_nearest([Chain(days) for days in levels.values() if len({d.side for d in days}) == 2])
    left = {cents: rest for cents, days in levels.items() if (rest := [d for d in days if d.rows])}
    for days in left.values():
        for day in days:
            day.chains.clear()
    # What is left of an amount is of one kind, so neighbouring amounts have at most one kind each.
    yield from take_nearest([Chain(left[cents] + left[cents + 1]) for cents in left if cents + 1 in left])
    for days in left.values():
        for day in days:
            for key in day.rows:
                yield (key, None, None) if day.side == PAYMENT else (None, key, None)


def _chains(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Runs of rows (booking, cents, ...) of one booking whose amounts follow one another; a null stands alone."""
    held: list[tuple] = []
    for row in rows:
        if held and not (row[0] == held[-1][0] and None not in (row[0], row[1], held[-1][1]) and row[1] - held[-1][1] <= 1):
            yield held
            held = []
        held.append(row)
    if held:
        yield held


def match_payments(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per pair, per payment without a ledger row, and per ledger row without a payment.

    ``payments`` are read_payments rows, ``ledger`` matchable ledger rows.
    Copies of a payment (by its ID) or ledger row (by file and sheet row) count
    once.  Rows without a booking, amount or date pair with nothing.
    """
    paid = payments.select("booking_id", F.lit(PAYMENT).alias("side"), F.col("gross").alias("value"),
                           F.unix_date(F.coalesce("created_at_date", utc_date(F.col("created_at")))).alias("day"),
                           "payment_or_refund_id")
    entered = ledger.select("booking_id", F.lit(LEDGER).alias("side"), F.col("amount").alias("value"),
                            F.unix_date("txn_date").alias("day"), "export_file", "sheet_row")
    rows = paid.unionByName(entered, allowMissingColumns=True)
    usable = F.col("booking_id").isNotNull() & F.col("day").isNotNull()
    rows = rows.withColumn("cents", F.when(usable, (F.col("value") * 100).cast("bigint")))
    names = ["booking_id", "cents", "day", "side", "payment_or_refund_id", "export_file", "sheet_row", "value"]
    # Copies lie in one partition already, so dropping them doesn't shuffle again.
    rows = rows.repartition("booking_id").dropDuplicates(
        ["booking_id", "side", "payment_or_refund_id", "export_file", "sheet_row"]).select(*names)

    def results(chain: list[tuple]) -> Iterator[tuple]:
        booking, cents = chain[0][:2]
        known = {(r[3], r[4:7]): r for r in chain}
        if cents is None or len({r[3] for r in chain}) == 1:
            pairs = (((r[4:7], None, None) if r[3] == PAYMENT else (None, r[4:7], None)) for r in chain)
        else:
            pairs = pair_chain((r[1], r[2], r[3], r[4:7] if r[3] == PAYMENT else r[5:7]) for r in chain)
        for payment, entry, apart in pairs:
            entry = entry and (None, *entry[-2:])
            status = "matched" if payment and entry else "payment_only" if payment else "ledger_only"
            yield (status, booking, payment and payment[0], *(entry[1:] if entry else (None, None)),
                   payment and known[PAYMENT, payment][7], entry and known[LEDGER, entry][7], apart)

    def run(batches):
        rows = (row for batch in batches for row in zip(*(batch.column(n).to_pylist() for n in names)))
        found = (row for chain in _chains(rows) for row in results(chain))
        types = [pa.string()] * 4 + [pa.int32(), pa.decimal128(14, 2), pa.decimal128(14, 2), pa.int32()]
        while some := list(islice(found, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)],
                                             [f.split()[0] for f in MATCHED.split(", ")])

    return typed(rows.sortWithinPartitions("booking_id", "cents").mapInArrow(run, MATCHED), MATCHED)
