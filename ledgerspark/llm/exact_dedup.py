"""Exact deduplication through an extendible-hash index on shared files.

Texts are keyed by a 64-bit hash.  The directory maps the leading bits of a
key to a bucket, so a bucket owns one contiguous range of keys; the directory
doubles and a bucket splits in two as long as it holds more distinct keys than
its capacity.  Within a bucket, texts under one key form a chain: two entries
are the same only if all their bytes are equal.  The index is a Parquet table
in the cluster's shared folder with one entry per distinct text.

Only built-in Spark functions run on the executors.  Copies of one text are
combined inside each map task before the shuffle, so a text that fills a third
of the table reaches its bucket as one row per map task.

Defined results: a null text is an empty text; a null document ID never wins
over another ID; a group in which every ID is null keeps a null ID; an empty
table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.planning import materialize

# Distinct keys that a bucket may hold before it splits.
BUCKET_KEYS = 1_000_000
# Bits by which the key histogram is finer than a full directory would need.
SPARE_BITS = 3


def grow_directory(histogram: dict[int, int], bits: int, capacity: int) -> list[int]:
    """Split buckets, doubling the directory when needed; returns the bucket of each of 2**bits slots.

    ``histogram`` counts distinct keys by their leading ``bits`` bits.  Buckets
    are numbered in key order.  A bucket that is still too full at the last
    bit keeps its overflow as longer chains.
    """
    sums = [0]
    for slot in range(1 << bits):
        sums.append(sums[-1] + histogram.get(slot, 0))
    directory_depth = 0
    whole, waiting = [], [(0, 0)]  # buckets as (prefix, local depth)
    while waiting:
        prefix, depth = waiting.pop()
        width = 1 << (bits - depth)
        if sums[(prefix + 1) * width] - sums[prefix * width] <= capacity or depth == bits:
            whole.append((prefix * width, width))
            continue
        directory_depth = max(directory_depth, depth + 1)  # the directory doubles
        waiting += [(2 * prefix, depth + 1), (2 * prefix + 1, depth + 1)]
    directory = []
    for number, (_, width) in enumerate(sorted(whole)):
        directory += [number] * width
    return directory[::1 << (bits - directory_depth)]


def _slot(key: Column, bits: int) -> Column:
    """The leading bits of a key as a directory slot."""
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("bigint")


def build_directory(keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> tuple[DataFrame, int]:
    """The directory (slot, bucket) for a table with one ``key`` column, and its depth in bits.

    It has at most 2**(SPARE_BITS + 1) slots for each full bucket, so it stays
    a small fraction of the keys and is safe to broadcast.
    """
    spark = keys.sparkSession
    bits = max(1, math.ceil(math.log2(max(1, keys.count()) / bucket_keys + 1))) + SPARE_BITS
    counts = (keys.distinct().groupBy(_slot(F.col("key"), bits).alias("slot"))
              .agg(F.count(F.lit(1)).alias("n")).collect())
    slots = grow_directory({r["slot"]: r["n"] for r in counts}, bits, bucket_keys)
    listed = F.from_json(F.lit("[" + ",".join(map(str, slots)) + "]"), "array<int>")
    table = spark.range(1).select(F.posexplode(listed).alias("slot", "bucket"))
    return table, int(math.log2(len(slots)))


def build_index(docs: DataFrame, keys: DataFrame | None = None, id_column: str = "doc_id",
                text_column: str = "text", carry: list[str] | None = None,
                bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Write the index and return it: one row per distinct text.

    Columns: ``bucket``, ``key``, ``copies`` and ``kept``, a struct with the
    largest document ID of the text (``id``).  With ``carry``, the entry also
    holds ``text`` and, in ``kept.rest``, those columns of the kept row.
    """
    hashed = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                         *([F.struct(*carry).alias("rest")] if carry else []))
    hashed = hashed.withColumn("key", F.xxhash64("text"))
    directory, bits = build_directory(keys if keys is not None else hashed.select("key"), bucket_keys)
    placed = hashed.withColumn("slot", _slot(F.col("key"), bits)).join(F.broadcast(directory), "slot")
    chains = placed.groupBy("bucket", "key", "text")
    if carry:
        entries = chains.agg(F.count(F.lit(1)).alias("copies"), F.max(F.struct("id", "rest")).alias("kept"))
    else:
        entries = (chains.agg(F.count(F.lit(1)).alias("copies"), F.max("id").alias("id"))
                   .select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "copies",
                           F.struct("id").alias("kept")))
    return materialize(entries)


def label_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """One row per document: the ID that stays for its text, the group's size, and whether it stays.

    Of equal texts the row with the largest ID stays.  Columns: the ID column,
    ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    entries = materialize(docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("key"),
                                      F.sha2(text, 256).alias("text_sha256")))
    index = build_index(docs, entries.select("key"), id_column, text_column, bucket_keys=bucket_keys)
    repeated = index.where("copies > 1").select("key", "text_sha256", "copies", F.col("kept.id").alias("keep_id"))
    found = entries.join(repeated, ["key", "text_sha256"], "left")
    keep_id = F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(F.col("id").alias(id_column), keep_id.alias("keep_id"),
                        F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"),
                        F.col("id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """The documents with one row left of each text: that with the largest ID, in the columns of ``docs``.

    Rows that repeat an ID and a text count as copies too.  A null text that
    stays comes back as an empty text.
    """
    rest = [c for c in docs.columns if c not in (id_column, text_column)]
    index = build_index(docs, None, id_column, text_column, carry=rest or [id_column], bucket_keys=bucket_keys)
    columns = {id_column: F.col("kept.id"), text_column: F.col("text")}
    return index.select(*[columns.get(c, F.col("kept.rest").getField(c)).alias(c) for c in docs.columns])
