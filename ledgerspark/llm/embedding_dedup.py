"""Near-deduplication of embeddings by cross-polytope hashing.

Vectors are rotated pseudo-randomly (sign flips and fast Hadamard transforms,
three times over); a hash is the axis, with its sign, to which the rotated
vector lies closest.  A bucket's key joins several hashes, more of them the more
vectors there are.  Each table uses its own rotations, and besides its own
bucket a vector enters the next ``PROBES`` likely ones: those with the runner-up
axis in one of the hashes.  The more hashes a key joins, the rarer a near pair
meets in a table, so there are as many tables as it takes to find a pair at the
least cosine with a chance of ``RECALL``, at every size.  Pairs that meet in a bucket are verified by their exact cosine in
double precision.

Equal vectors are collapsed first and count by their number.  A large bucket
is cut into blocks and every pair of blocks becomes a group of its own, so no
task holds more than two blocks.  Within a group only the numbers of links and
enough links to connect the vectors are reported, never all pairs; a pair
found in several buckets counts in the first one it shares.

Vectors of different lengths are never alike, so each length is a run of its own.

Defined results: a vector that is null, zero, or that holds a null or non-finite
component links with nothing and is kept; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.planning import broadcast_small, materialize
from .components import Forest, connected_components

RECALL = 0.997
LEAST_TABLES = 6
PROBES = 2
SAMPLED_PAIRS = 1000
BLOCK_VECTORS = 4096
LINKS = "a bigint, b bigint, links bigint"
# Vectors that should share a bucket by chance, at most.
BUCKET_VECTORS = 64


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row; the row length is a power of two."""
    size, half = x.shape[1], 1
    while half < size:
        x = x.reshape(len(x), -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), size)
        half *= 2
    return x


def bucket_keys(vectors: np.ndarray, hashes: int, tables: int, probes: int = PROBES) -> np.ndarray:
    """The keys of each vector's buckets: (vectors, tables * (1 + probes))."""
    size = max(2, 1 << (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, :vectors.shape[1]] = vectors
    rows, keys = np.arange(len(vectors)), []
    for table in range(tables):
        rng = np.random.default_rng(table)
        best, second, gap = [], [], []
        for _ in range(hashes):
            turned = padded
            for _ in range(3):
                turned = _hadamard(turned * rng.choice([-1.0, 1.0], size)) / math.sqrt(size)
            order = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            high = np.abs(np.take_along_axis(turned, order, axis=1))
            swap = high[:, 1] > high[:, 0]
            order[swap] = order[swap][:, ::-1]
            axes = 2 * order + (np.take_along_axis(turned, order, axis=1) < 0)
            best.append(axes[:, 0])
            second.append(axes[:, 1])
            gap.append(np.abs(high[:, 0] - high[:, 1]))
        places = (2 * size) ** np.arange(hashes)
        own = np.stack(best, axis=1) @ places
        changes = (np.stack(second, axis=1) - np.stack(best, axis=1)) * places
        nearest = np.argsort(np.stack(gap, axis=1), axis=1)
        found = [own] + [own + changes[rows, nearest[:, p]] for p in range(min(probes, hashes))]
        keys += [k * tables + table for k in found]
    return np.stack(keys, axis=1).astype(np.int64)


def tables_needed(hashes: int, length: int, least_cosine: float) -> int:
    """The number of tables for ``RECALL``, from how often random pairs at the least cosine meet in one."""
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=(2, SAMPLED_PAIRS, length))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    b = least_cosine * a + math.sqrt(max(0.0, 1 - least_cosine ** 2)) * b
    x, y = (bucket_keys(v, hashes, LEAST_TABLES).reshape(SAMPLED_PAIRS, LEAST_TABLES, -1) for v in (a, b))
    chance = float((x[:, :, :, None] == y[:, :, None, :]).any(axis=(2, 3)).mean())
    if chance == 0:
        raise ValueError(f"vectors with a cosine of {least_cosine} are too far apart to be found by hashing")
    return max(LEAST_TABLES, math.ceil(math.log(1 - RECALL) / math.log(1 - chance))) if chance < 1 else LEAST_TABLES


def link_block(vectors: np.ndarray, keys: np.ndarray, key: int, weights: np.ndarray, side: np.ndarray,
               least_cosine: float) -> tuple[np.ndarray, Forest]:
    """Links among the vectors of one group, counted if ``key`` is the first bucket that a pair shares.

    ``side`` tells the two blocks of a large bucket apart: 0 and 1, or 2 for a
    block that is compared within itself.
    """
    counts, forest = np.zeros(len(vectors), np.int64), Forest(len(vectors))
    compared = max(1, (1 << 23) // keys.shape[1] ** 2)  # pairs whose keys are compared at once
    for low in range(0, len(vectors), 512):
        a, b = np.nonzero(vectors[low:low + 512] @ vectors[low:].T >= least_cosine)
        a, b = a + low, b + low
        pairs = (a < b) & ((side[a] != side[b]) | (side[a] == 2))
        a, b = a[pairs], b[pairs]
        for start in range(0, len(a), compared):
            x, y = a[start:start + compared], b[start:start + compared]
            shared = (keys[x][:, :, None] == keys[y][:, None, :]).any(axis=2)
            first = np.where(shared, keys[x], np.iinfo(np.int64).max).min(axis=1) == key
            counts += np.bincount(x[first], weights[y[first]], len(counts)).astype(np.int64)
            counts += np.bincount(y[first], weights[x[first]], len(counts)).astype(np.int64)
        forest.link(a, b)
    return counts, forest


def _rows(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(-1, length)


def _units(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    x = _rows(column, length).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # no overflow in the norm
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _find_links(distinct: DataFrame, length: int, count: int, least_cosine: float) -> DataFrame:
    """(a, b, links) of the vectors of one length: enough links to connect them, and how many each has in a group.

    The vectors travel as they came, and small keys as 32-bit numbers.
    """
    size = 2 * max(2, 1 << (length - 1).bit_length())
    hashes = max(1, math.ceil(math.log(count / BUCKET_VECTORS + 1, size)))
    tables = tables_needed(hashes, length, least_cosine)
    short = size ** hashes * tables < 1 << 31
    vector_type = distinct.schema["vector"].dataType.simpleString()

    def add_keys(batches):
        for batch in batches:
            keys = bucket_keys(_units(batch.column("vector"), length), hashes, tables).astype(np.int32 if short else np.int64)
            offsets = pa.array(np.arange(len(keys) + 1) * keys.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("first_id", "copies", "vector")), pa.ListArray.from_arrays(offsets, keys.ravel())],
                ["first_id", "copies", "vector", "keys"])

    hashed = materialize(distinct.mapInArrow(
        add_keys, f"first_id bigint, copies bigint, vector {vector_type}, keys array<{'int' if short else 'bigint'}>"))
    placed = hashed.select("*", F.explode(F.array_distinct("keys")).alias("key"))
    sizes = materialize(placed.groupBy("key").count().where("count > 1").select(
        F.col("key").alias("full_key"), F.ceil(F.col("count") / BLOCK_VECTORS).cast("int").alias("blocks")))
    shared = placed.join(broadcast_small(sizes), F.col("key") == F.col("full_key"))
    block = F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int")
    # Every pair of blocks (low, high) is a group; a block takes part in all pairs that hold it.
    cells = shared.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.select(
        "first_id", "copies", "vector", "keys", "key", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        F.when(F.col("block") == F.col("other"), 2).when(F.col("block") < F.col("other"), 0).otherwise(1).alias("side"))

    def link(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
            names = [table.column(c).to_numpy() for c in ("key", "low", "high")]
            ends = np.flatnonzero(np.any([n[1:] != n[:-1] for n in names], axis=0)) + 1
            starts = np.concatenate([[0], ends]).astype(int)
            held = table.slice(starts[-1])  # the last group may go on in the next batch
            yield from report(table, starts[:-1], ends)
        if held is not None:
            yield from report(held, [0], [len(held)])

    def report(table, starts, ends):
        out = []
        for start, end in zip(starts, ends):
            part = table.slice(start, end - start)
            ids = part.column("first_id").to_numpy()
            units, keys = _units(part.column("vector"), length), _rows(part.column("keys"), tables * (1 + min(PROBES, hashes)))
            counts, forest = link_block(units, keys.astype(np.int64), part.column("key")[0].as_py(), part.column("copies").to_numpy(),
                                        part.column("side").to_numpy(), least_cosine)
            linked = np.flatnonzero((counts > 0) | (forest.parent != np.arange(len(ids))))
            out.append((ids[linked], ids[forest.roots(linked)], counts[linked]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)],
                                             ["a", "b", "links"])

    return materialize(cells.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high").mapInArrow(
        link, LINKS))


def near_vectors(vectors: DataFrame, least_cosine: float = 0.9, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """One row per vector: ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with a cosine of at least
    ``least_cosine``; ``component_id`` is the smallest ID reachable over such
    links, and a vector is kept if that is its own.
    """
    value = F.col("vector")
    whole = vectors.schema[vector_column].dataType.simpleString() == "array<float>"
    given = materialize(vectors.select(F.col(id_column).cast("bigint").alias("id"),
                                       F.col(vector_column).cast("array<float>" if whole else "array<double>").alias("vector")))
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(value, lambda x: x != 0)
    sound = given.where(F.col("id").isNotNull() & F.coalesce(usable, F.lit(False)))
    distinct = materialize(sound.groupBy("vector").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
    lengths = distinct.groupBy(F.size("vector").alias("length")).count().collect()
    found = [_find_links(distinct.where(F.size("vector") == r["length"]), r["length"], r["count"], least_cosine) for r in lengths]
    found = reduce(DataFrame.unionByName, found, given.sparkSession.createDataFrame([], LINKS))
    groups = connected_components(found.select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    classes = distinct.join(counts, F.col("first_id") == F.col("a"), "left").join(
        groups, F.col("first_id") == F.col("node"), "left").select(
        F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"))
    labelled = given.join(classes, (F.col("vector") == F.col("same")) & F.col("id").isNotNull(), "left")
    component = F.coalesce("component_id", "id")
    return labelled.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                           component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
