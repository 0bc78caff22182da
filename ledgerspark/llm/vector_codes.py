"""Compressing vectors to four short codes each, with exact integer arithmetic.

Components become whole numbers and a vector is cut into equal parts.  Each
part position has a codebook, improved over a few rounds: every part goes to its
nearest entry, and an entry becomes the mean of its parts.

The parts of one position are sorted along a Hilbert curve and stored in flat
blocks, so that a block holds parts that lie close together.  A block keeps
the lowest and highest value of every component, which form a box, and the
components' sums.  In each round the distances between box and entries leave a
shortlist of entries that can be nearest to any part within.  If it has one
entry, the block's sums are enough; otherwise its parts are compared with the
shortlist.

Distances are computed in double precision over whole numbers small enough to
be exact; a component too large for that is an error.  Defined results: a vector
that is null or holds a null or non-finite component is left out; an empty
vector, and one shorter than the longest, is filled up with zeros; with fewer
vectors than a codebook has entries, the codebook has one entry a vector; ties
go to the lower entry; rows that share an ID count each; an empty table gives
an empty result.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.planning import broadcast_small, materialize

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
BLOCK = 256
# The curve runs through the components that differ most, with so many bits each.
CURVE_COMPONENTS = 16
CURVE_BITS = 3


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The position on the Hilbert curve of each row of small whole numbers (below 2**bits).

    From the highest bit down, a component's bit says whether to flip or to
    swap the lower bits of the first component; a Gray code then puts the bits
    in curve order.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for row in x:
            high = (row >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ row) & low)
            x[0] ^= np.where(high, low, swap)
            if row is not x[0]:
                row ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flips
    keys = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << 1 | (row >> bit) & 1
    return keys


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and its squared distance; both hold whole numbers as doubles."""
    distances = (points ** 2).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries ** 2).sum(axis=1)
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(points)), best]


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which entries (columns) can be nearest to a point within each box (rows)."""
    below, above = low[:, None] - entries, entries - high[:, None]
    least = (np.maximum(0, np.maximum(below, above)) ** 2).sum(axis=2)
    most = (np.maximum(-below, -above) ** 2).sum(axis=2)
    return least <= most.min(axis=1)[:, None]


class Blocks:
    """One Arrow batch of stored blocks as arrays."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        def values(name: str) -> np.ndarray:
            return batch.column(name).flatten().to_numpy().astype(np.float64).reshape(-1, width)

        self.parts = batch.column("part").to_numpy()
        self.sizes = np.diff(batch.column("rows").offsets.to_numpy())
        self.low, self.high, self.sums, self.points = map(values, ("low", "high", "sums", "points"))
        self.ends = np.cumsum(self.sizes)

    def shortlisted(self, books: np.ndarray):
        """(block, its part position, entries on its shortlist) for every block."""
        for part in np.unique(self.parts):
            for chosen in np.array_split(at := np.flatnonzero(self.parts == part), -(-len(at) // 64)):
                for block, near in zip(chosen, shortlists(self.low[chosen], self.high[chosen], books[part])):
                    yield block, part, np.flatnonzero(near)

    def points_of(self, block: int) -> np.ndarray:
        return self.points[self.ends[block] - self.sizes[block]:self.ends[block]]


def _store_blocks(cut: DataFrame, start: np.ndarray, width: int) -> DataFrame:
    """Sort the parts of each position along the curve and write them in blocks."""
    spread = np.ptp(start, axis=1)
    axes = np.argsort(-spread, axis=1, kind="stable")[:, :CURVE_COMPONENTS]
    low, reach = start.min(axis=1), np.maximum(spread, 1)
    limit = math.isqrt((1 << 53) // (4 * width))  # larger components would make distances inexact

    def split(batches):
        for batch in batches:
            x = batch.column("whole").flatten().to_numpy().reshape(batch.num_rows, PARTS, width)
            if x.size and np.abs(x).max() >= limit:
                raise ValueError(f"a vector component of {limit / SCALE:.0f} or more is too large for exact distances")
            for part in range(PARTS):
                points, chosen = x[:, part], axes[part]
                cells = np.clip((points[:, chosen] - low[part, chosen]) * (1 << CURVE_BITS) // reach[part, chosen],
                                0, (1 << CURVE_BITS) - 1).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), part, np.int32)), pa.array(hilbert_keys(cells, CURVE_BITS)),
                     batch.column("row"), _lists(points.astype(np.int32))], ["part", "curve", "row", "points"])

    def store(batches):
        for batch in batches:
            parts = batch.column("part").to_numpy()
            x = batch.column("points").flatten().to_numpy().reshape(batch.num_rows, width)
            starts = [s for a, b in zip(*_runs(parts)) for s in range(a, b, BLOCK)]
            offsets = np.array([*starts, batch.num_rows])
            columns = [pa.array(parts[starts]), _ragged(batch.column("row").to_numpy(), offsets),
                       _ragged(x.ravel(), offsets * width)]
            columns += [_lists(f.reduceat(x.astype(np.int64), starts, axis=0)) for f in (np.minimum, np.maximum, np.add)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "rows", "points", "low", "high", "sums"])

    parts = cut.mapInArrow(split, "part int, curve bigint, row bigint, points array<int>")
    order = ("part", "curve", "row")  # the row splits a vector that fills much of the table
    return materialize(parts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        store, "part int, rows array<bigint>, points array<int>, low array<bigint>, high array<bigint>, sums array<bigint>"))


def _runs(values: np.ndarray) -> tuple[list[int], list[int]]:
    """Starts and ends of the runs of equal values."""
    cuts = (np.flatnonzero(np.diff(values)) + 1).tolist()
    return [0] * (len(values) > 0) + cuts, cuts + [len(values)]


def _ragged(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _lists(rows: np.ndarray) -> pa.Array:
    return _ragged(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])


def _improve(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: every entry becomes the mean of the parts nearest to it, rounded down; unused entries stay."""
    width = books.shape[2]

    def assign(batches):
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            held = Blocks(batch, width)
            for block, part, near in held.shortlisted(books):
                if len(near) == 1:
                    counts[part, near[0]] += held.sizes[block]
                    sums[part, near[0]] += held.sums[block].astype(np.int64)
                    continue
                points = held.points_of(block)
                best = near[nearest(points, books[part][near])[0]]
                counts[part] += np.bincount(best, minlength=books.shape[1])
                np.add.at(sums[part], best, points.astype(np.int64))
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(counts[part, entry]),
             _lists(sums[part, entry])], ["part", "entry", "n", "sums"])

    found = blocks.mapInArrow(assign, "part int, entry int, n bigint, sums array<bigint>").groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    books = books.copy()
    for row in found.collect():  # at most one row an entry
        books[row["part"], row["entry"]] = np.array(row["sums"]) // row["n"]
    return books


def _assign(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """(row, code, error): each vector's entries as one number and its squared distances summed."""
    def run(batches):
        for batch in batches:
            held, rows = Blocks(batch, books.shape[2]), batch.column("rows").flatten()
            code, error = np.zeros((2, len(rows)), np.int64)
            for block, part, near in held.shortlisted(books):
                at = slice(held.ends[block] - held.sizes[block], held.ends[block])
                best, distance = nearest(held.points_of(block), books[part][near])
                code[at], error[at] = near[best] << 8 * (PARTS - 1 - part), distance
            yield pa.RecordBatch.from_arrays([rows, pa.array(code), pa.array(error)], ["row", "code", "error"])

    found = blocks.mapInArrow(run, "row bigint, code bigint, error bigint")
    return found.groupBy("row").agg(F.sum("code").alias("code"), F.sum("error").alias("error"))


def compress(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Learn the codebooks and encode every vector.

    Returns a table and the codebooks (part, entry, component).  The table has
    the ID column; ``code``, the entries as two hexadecimal digits a part;
    ``error``, the squared distances summed over the parts; and
    ``label_error``, the error summed over all vectors with the same label.
    """
    value = F.col("vector")
    given = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"),
                           F.col(vector_column).cast("array<double>").alias("vector"))
    given = given.where(value.isNotNull() & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    kept = materialize(given.select(F.monotonically_increasing_id().alias("row"), "*"))
    width = max(1, -(-(kept.agg(F.max(F.size("vector"))).first()[0] or 0) // PARTS))
    zeros = F.array_repeat(F.lit(0.0), F.lit(PARTS * width) - F.size("vector"))
    # Floors stay doubles here: the size check comes before they become integers.
    whole = F.transform(F.concat("vector", zeros), lambda x: F.rint(x * SCALE - F.pmod(x * SCALE, F.lit(1.0))))
    cut = kept.select("row", "id", whole.alias("whole"))
    first = cut.orderBy("id", "row").limit(ENTRIES).collect()
    books = np.array([r["whole"] for r in first]).reshape(-1, PARTS, width).swapaxes(0, 1)
    if not first:
        nothing = kept.select(F.col("id").alias(id_column), F.lit("").alias("code"), *[
            F.lit(0).cast("bigint").alias(c) for c in ("error", "label_error")])
        return nothing, books.astype(np.int64)
    blocks = _store_blocks(cut.select("row", "whole"), books, width)
    for _ in range(rounds):
        books = _improve(blocks, books)
    coded = materialize(kept.select("row", "id", "label").join(_assign(blocks, books), "row"))
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    table = coded.join(broadcast_small(by_label), F.col("label").eqNullSafe(F.col("same")))
    code = F.lower(F.lpad(F.hex("code"), 2 * PARTS, "0"))
    return table.select(F.col("id").alias(id_column), code.alias("code"), "error", "label_error"), books.astype(np.int64)


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
