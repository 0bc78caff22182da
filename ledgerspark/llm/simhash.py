"""SimHash near-deduplication with pivot distance tables.

A document's fingerprint has a bit for each of 64 positions: 1 if it is set in
more than half of the hashes of the document's word shingles.  Fingerprints
link when they differ in at most ``max_bits`` bits, and linked fingerprints
form groups.

Equal fingerprints are collapsed first, so a text copied over a third of the
table takes part once.  Two fingerprints that differ in at most ``max_bits``
bits agree whole on ``BLOCKS - max_bits`` of ``BLOCKS`` blocks of bits; they
meet under the key of such a choice of blocks.  Among the fingerprints of one
key, distances to reference fingerprints (the pivots) are computed once.  By
the triangle inequality, a pair whose distances to any pivot differ by more
than ``max_bits`` can't link: pairs are discarded by the largest difference of
their coordinates, and the survivors are verified bit by bit.  Only enough
links to connect a group leave the task, never all its pairs.  Pivots alone
can't generate the pairs: random fingerprints all lie about 32 bits from any
pivot, so their cells would hold nearly the whole table.

Defined results: a null or wordless text has fingerprint 0 and links like any
other; a text with fewer words than a shingle is one shingle; rows with a null
ID never are a group's first; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.planning import broadcast_small, materialize
from .components import Forest, connected_components
from .utf8 import slices

SEED = 42
BLOCKS = 6
PIVOTS = 8


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of one text, as a signed integer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    counts, n = np.zeros(64, np.int64), 0
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    for start in range(0, len(hashes), 1 << 16):
        piece = hashes[start:start + (1 << 16)]
        bits = np.unpackbits(piece.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
        n += len(piece)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id, text_key, fingerprint) of every document; ``text_key`` is a hash of the whole text."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                marks = [fingerprint(t, shingle_words) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("text_key"), pa.array(marks, pa.int64())],
                                                 ["id", "text_key", "fingerprint"])

    chosen = docs.select(F.col(id_column).cast("bigint").alias("id"), F.xxhash64(text_column).alias("text_key"),
                         F.col(text_column).alias("text"))
    return chosen.mapInArrow(run, "id bigint, text_key bigint, fingerprint bigint")


def _block_masks(max_bits: int) -> list[int]:
    """A mask for every choice of blocks on which a linked pair can agree whole."""
    edges = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    blocks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, BLOCKS - max_bits)]


def pivots(count: int = PIVOTS) -> np.ndarray:
    """Reference fingerprints: hashes of the numbers 0, 1, 2, ..."""
    return np.array([xxhash.xxh64_intdigest(str(i).encode(), SEED) for i in range(count)], np.uint64)


def link_within_keys(keys: np.ndarray, marks: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of enough links to connect the near fingerprints of each key."""
    table = np.bitwise_count(marks[:, None] ^ pivots()[None, :]).astype(np.int8)
    order = np.lexsort((table[:, 0], keys))
    keys, marks, table = keys[order], marks[order], table[order]
    forest = Forest(len(keys))
    at, step = np.arange(len(keys)), 1
    while True:
        # Rows lie by their first coordinate: once a pair is too far apart on it, so are all later ones.
        at = at[at + step < len(keys)]
        at = at[(keys[at] == keys[at + step]) & (table[at + step, 0] - table[at, 0] <= max_bits)]
        if not len(at):
            break
        near = at[np.abs(table[at] - table[at + step]).max(axis=1) <= max_bits]
        near = near[np.bitwise_count(marks[near] ^ marks[near + step]) <= max_bits]
        forest.link(near, near + step)
        step += 1
    a, b = forest.branches()
    return order[a], order[b]


def near_links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) between the first IDs of near fingerprints of a table (fingerprint, first_id)."""
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in _block_masks(max_bits)])
    keyed = distinct.select("first_id", "fingerprint", F.posexplode(masks).alias("choice", "mask"))
    keyed = keyed.select("first_id", "fingerprint",
                         F.xxhash64("choice", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key"))

    def run(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            keys = table.column("key").to_numpy()
            # The last key may go on in the next batch.
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            held = table.slice(whole)
            yield from links(table.slice(0, whole))
        if held is not None:
            yield from links(held)

    def links(table):
        a, b = link_within_keys(table.column("key").to_numpy(),
                                table.column("fingerprint").to_numpy().view(np.uint64), max_bits)
        ids = table.column("first_id").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a bigint, b bigint")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, id_column: str, text_column: str) -> DataFrame:
    """(id, text_key, fingerprint, component_id) of every document."""
    marked = materialize(fingerprints(docs, shingle_words, id_column, text_column))
    distinct = materialize(marked.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    groups = connected_components(near_links(distinct, max_bits))
    named = distinct.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return marked.join(named, "fingerprint", "left")


def near_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """One row per document: ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    ``component_id`` is the smallest ID that can be reached over links, the
    document's own included.
    """
    return _grouped(docs, shingle_words, max_bits, id_column, text_column).select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """The documents with one left of each group, that with the smallest ID, in the columns of ``docs``.

    Of different texts under one ID, only those near a smaller ID go.  Rows that
    repeat an ID and its text leave one row.  Rows without an ID are never
    dropped for being near another one.
    """
    texts = _grouped(docs, shingle_words, max_bits, id_column, text_column).groupBy("id", "text_key").agg(
        F.first("component_id").alias("component_id"), F.count(F.lit(1)).alias("copies"))
    near = F.coalesce(F.col("id") != F.col("component_id"), F.lit(False))
    marked = materialize(texts.where(near | (F.col("copies") > 1)).select("id", "text_key", near.alias("near")))

    def among(df: DataFrame, texts: DataFrame, how: str) -> DataFrame:
        same = df[id_column].eqNullSafe(texts["id"]) & (F.xxhash64(df[text_column]) == texts["text_key"])
        return df.join(broadcast_small(texts), same, how)

    # Only the few texts that repeat under their ID are compared whole.
    several = among(docs, marked.where("not near"), "left_semi").dropDuplicates([id_column, text_column])
    return among(docs, marked, "left_anti").unionByName(several)
