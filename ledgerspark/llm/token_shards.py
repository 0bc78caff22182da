"""Token ids in flat binary shards, with a minimal perfect hash index from document keys to offsets.

Documents are sorted by key over the cluster; each task encodes its range and
writes one shard: the ids of its documents one after another, each followed by
an end id, as little-endian unsigned integers of 2 bytes (4 if the vocabulary
needs them).  A shard's name is new for every attempt of a task, and only the
shards of attempts that succeeded are listed.

The index is a Parquet table with one row per bucket of keys.  A bucket holds
a minimal perfect hash: levels of bit arrays, where a key's slot is the rank of
the first bit that it alone set.  Slots hold a fingerprint of the key and the
place of its ids, so that a lookup costs a constant number of steps and a
foreign key is recognised but for one in four billion.

Defined results: a null text is an empty text, which has the end id alone;
documents with a null key are stored first but can't be looked up; of
documents that share a key, the first stored one is found.  Reading all
documents returns these too.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.planning import broadcast_small, materialize
from ..session import shared_dir
from .bpe import TEXT_BYTES, default_vocabulary, id_width, read_vocabulary, worker_encoder
from .utf8 import slices

BUCKET_KEYS = 50_000
MAX_LEVELS = 64
READ_BYTES = 8 << 20


@dataclass
class TokenShards:
    """A written set of shards: the folder, the bytes of an id, the documents' places and the index."""
    folder: str
    width: int
    documents: DataFrame
    index: DataFrame
    buckets: int


def _open_folder(folder: str) -> tuple[FileSystem, str]:
    """The file system of a shared folder; any that pyarrow knows (local, hdfs, s3, gs) will do."""
    return FileSystem.from_uri(re.sub(r"^file:/*", "file:///", folder))


def write_shards(docs: DataFrame, vocabulary_path: str | None = None, end_id: int = 0, id_column: str = "doc_id",
                 text_column: str = "text", bucket_keys: int = BUCKET_KEYS) -> TokenShards:
    """Encode every text, write the shards in ascending key order, and index them."""
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path or default_vocabulary()))
    folder = f"{shared_dir(spark)}/token-shards/{uuid.uuid4().hex}"
    width = id_width(vocabulary.value, end_id)

    def run(batches):
        encoder, place, name = worker_encoder(vocabulary.value), 0, f"{uuid.uuid4().hex}.ids"
        files, root = _open_folder(folder)
        files.create_dir(root, recursive=True)
        with files.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                for part in slices(batch, "text", TEXT_BYTES):
                    ids, bounds = encoder.encode(part.column("text"))
                    ids = np.insert(ids, bounds[1:], end_id)
                    out.write(ids.astype(f"<u{width}").tobytes())
                    sizes = np.diff(bounds) + 1
                    places = place + np.cumsum(sizes) - sizes
                    place += len(ids)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("key"), pa.array([name] * len(sizes), pa.string()), pa.array(places),
                         pa.array(sizes)], ["key", "shard", "place", "n_tokens"])

    chosen = docs.select(F.col(id_column).alias("key"), F.col(text_column).alias("text"))
    key_type = chosen.schema["key"].dataType.simpleString()
    written = materialize(chosen.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        run, f"key {key_type}, shard string, place bigint, n_tokens bigint"))
    # One row per shard: how many ids all earlier shards hold.
    before = Window.orderBy(F.col("low").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    shards = materialize(written.groupBy("shard").agg(
        F.when(F.count("key") == F.count(F.lit(1)), F.min("key")).alias("low"), F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    documents = written.join(broadcast_small(shards), "shard").select(
        "key", "shard", "place", (F.col("first") + F.col("place")).alias("start"), "n_tokens")
    buckets = max(1, -(-written.count() // bucket_keys))
    return TokenShards(folder, width, documents, materialize(_index(documents, buckets)), buckets)


def _hashes(key: Column) -> list[Column]:
    """Two independent hashes of a key; together they tell any two keys apart."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("second"), key).alias("h2")]


def _bucket(buckets: int) -> Column:
    return F.pmod(F.col("h1"), F.lit(buckets)).cast("int").alias("bucket")


def _positions(h1: np.ndarray, h2: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where keys fall on a level of a perfect hash: both hashes mixed with the level's number."""
    x = h1.view(np.uint64) + h2.view(np.uint64) * np.uint64(2 * level + 1)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return ((x ^ (x >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def perfect_hash(h1: np.ndarray, h2: np.ndarray) -> list[np.ndarray]:
    """Bit arrays, one a level: a key stands on the first level where no other key has its position."""
    levels, left = [], np.arange(len(h1))
    while len(left):
        if len(levels) == MAX_LEVELS:
            raise ValueError("two keys have the same hashes")
        size = 2 * len(left)
        at = _positions(h1[left], h2[left], len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        left = left[~alone[at]]
    return levels


def find_slots(levels: list[np.ndarray], h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    """The slot of each key, 0 to n - 1 without a gap over the keys of the table; -1 for some foreign keys."""
    slots, left, before = np.full(len(h1), -1), np.arange(len(h1)), 0
    for number, bits in enumerate(levels):
        at = _positions(h1[left], h2[left], number, len(bits))
        found = bits[at]
        ranks = np.cumsum(bits) - 1
        slots[left[found]] = before + ranks[at[found]]
        before += int(ranks[-1]) + 1
        left = left[~found]
    return slots


def _fingerprint(h2: np.ndarray) -> np.ndarray:
    return (h2.view(np.uint64) >> np.uint64(32)).astype(np.uint32)


def _index(documents: DataFrame, buckets: int) -> DataFrame:
    """One row per bucket: the perfect hash and, in slot order, fingerprints and places."""
    def run(table: pa.Table) -> pa.Table:
        h1, h2 = (table.column(c).to_numpy() for c in ("h1", "h2"))
        levels = perfect_hash(h1, h2)
        order = np.argsort(find_slots(levels, h1, h2))
        names, shard = np.unique(table.column("shard").to_numpy(zero_copy_only=False), return_inverse=True)
        numbers = np.stack([shard, *(table.column(c).to_numpy() for c in ("place", "start", "n_tokens"))])[:, order]
        return pa.table({"bucket": table.column("bucket").slice(0, 1), "sizes": [[len(x) for x in levels]],
                         "bits": [np.packbits(np.concatenate(levels)).tobytes()], "shards": [names.tolist()],
                         "fingerprints": [_fingerprint(h2)[order].tobytes()],
                         "places": [numbers.astype("<i8").tobytes()]})

    first = documents.where("key is not null").groupBy("key").agg(
        F.min(F.struct("start", "shard", "place", "n_tokens")).alias("at")).select(*_hashes(F.col("key")), "at.*")
    return first.select(_bucket(buckets), "*").groupBy("bucket").applyInArrow(
        run, "bucket int, sizes array<bigint>, bits binary, shards array<string>, fingerprints binary, places binary")


def locate(shards: TokenShards, keys: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """(key, shard, place, start, n_tokens) of every distinct key that the index holds."""
    def run(wanted: pa.Table, index: pa.Table) -> pa.Table:
        h1, h2 = (wanted.column(c).to_numpy() for c in ("h1", "h2"))
        if not len(index):
            wanted, slots, numbers, names = wanted.slice(0, 0), np.zeros(0, int), np.zeros((4, 0), int), []
        else:
            row = index.to_pylist()[0]
            cuts = np.cumsum(row["sizes"])
            bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(cuts[-1])).astype(bool)
            slots = find_slots(np.split(bits, cuts[:-1]), h1, h2)
            known = np.frombuffer(row["fingerprints"], np.uint32)
            right = (slots >= 0) & (known[slots] == _fingerprint(h2))
            wanted, slots = wanted.filter(pa.array(right)), slots[right]
            numbers, names = np.frombuffer(row["places"], "<i8").reshape(4, -1), row["shards"]
        found = numbers[:, slots]
        return pa.table({"key": wanted.column("key"), "shard": pa.array([names[i] for i in found[0]], pa.string()),
                         "place": found[1], "start": found[2], "n_tokens": found[3]})

    wanted = keys.select(F.col(id_column).alias("key")).where("key is not null").distinct()
    wanted = wanted.select("key", *_hashes(F.col("key"))).select(_bucket(shards.buckets), "*")
    schema = f"key {wanted.schema['key'].dataType.simpleString()}, shard string, place bigint, start bigint, n_tokens bigint"
    return wanted.groupBy("bucket").cogroup(shards.index.groupBy("bucket")).applyInArrow(run, schema)


def read_ids(shards: TokenShards, keys: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Look keys up and read their ids from the shards.

    Columns: the key, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids``, little-endian unsigned 32-bit integers.
    """
    return read_places(shards, locate(shards, keys, id_column), id_column)


def read_all(shards: TokenShards, id_column: str = "doc_id") -> DataFrame:
    """Every stored document, in the columns of ``read_ids``.

    Documents are looked up by key; those that a key doesn't lead to, having
    none or sharing it, are read from their listed places.
    """
    found = materialize(locate(shards, shards.documents.withColumnRenamed("key", id_column), id_column))
    other = shards.documents.join(found.select("start"), "start", "left_anti")
    return read_places(shards, found.unionByName(other.select(*found.columns)), id_column)


def read_places(shards: TokenShards, found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Read the ids at known places.

    The places are dealt out by shard and read in order, so that a shard is
    read from front to back by one task.
    """
    folder, width = shards.folder, shards.width

    def run(batches):
        files, root = _open_folder(folder)
        name, source = None, None
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("shard", "place", "n_tokens")]
            start, ids, held = 0, [], 0
            for row, (shard, place, size) in enumerate(zip(*columns)):
                if shard != name:
                    name, source = shard, files.open_input_file(f"{root}/{shard}")
                source.seek(place * width)
                raw = source.read(size * width)
                ids.append(np.frombuffer(raw, f"<u{width}").astype("<u4").tobytes())
                held += len(ids[-1])
                if held >= READ_BYTES or row == batch.num_rows - 1:
                    part = batch.slice(start, len(ids))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("key"), part.column("start"), part.column("n_tokens"), pa.array(ids, pa.binary())],
                        ["key", "start", "n_tokens", "ids"])
                    start, ids, held = row + 1, [], 0

    schema = f"key {found.schema['key'].dataType.simpleString()}, start bigint, n_tokens bigint, ids binary"
    return found.repartition("shard").sortWithinPartitions("shard", "place").mapInArrow(
        run, schema).withColumnRenamed("key", id_column)
