"""Packing documents into training sequences of one length with next to no padding.

Documents are encoded, each with an end id, and dealt out at random to groups.
Within a group, a document's full sequences stand alone and what is left of it
is packed by first-fit decreasing: longest first, into the first sequence that
has room.  A tournament tree over the sequences' free room finds that one in a
few steps.  The gaps that remain are filled by cutting up the emptiest
sequences, so few documents are cut.  What is left over at the end forms
sequences whose lengths are powers of two, which need no padding either.

A group holds a bounded number of documents and, of each, less than one
sequence; full sequences are passed on at once.

Defined results: a null text is an empty text, which has the end id alone;
documents that share an ID are packed each for itself; an empty table gives an
empty result.
"""

from __future__ import annotations

import zlib
from collections import deque
from itertools import count, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ..functions.planning import materialize
from .bpe import TEXT_BYTES, default_vocabulary, id_width, read_vocabulary, worker_encoder
from .utf8 import slices

SEQUENCE = 1024
GROUP_DOCUMENTS = 16_384
PIECES_AT_ONCE = 4096


class RoomTree:
    """A tournament tree: each node knows the most free room of the sequences below it."""

    def __init__(self, sequences: int, length: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.room = [length] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Take ``size`` from the first sequence that has so much room; returns its number."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        found = node - self.leaves
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
        return found


def pack(sizes: list[int], length: int = SEQUENCE) -> list[list[tuple[int, int, int]]]:
    """Sequences of (item, start, size) pieces that hold every item, none of which is longer than a sequence.

    All sequences but the last few are full; the lengths of those are powers of two.
    """
    tree, sequences = RoomTree(len(sizes), length), [[] for _ in sizes]
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        if sizes[item]:
            sequences[tree.place(sizes[item])].append((item, 0, sizes[item]))
    sequences = deque(sorted(filter(None, sequences), key=lambda s: -sum(p[2] for p in s)))
    done = []
    while sequences:
        sequence = sequences.popleft()
        room = length - sum(p[2] for p in sequence)
        while room and sequences:
            item, start, size = sequences[-1].pop()
            taken = min(room, size)
            sequence.append((item, start + size - taken, taken))
            if taken < size:
                sequences[-1].append((item, start, size - taken))
            if not sequences[-1]:
                sequences.pop()
            room -= taken
        done += _powers_of_two(sequence) if room else [sequence]
    return done


def _powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """The pieces dealt out to sequences whose lengths are different powers of two."""
    total = sum(p[2] for p in pieces)
    pieces, out = pieces[::-1], []
    for bit in range(total.bit_length() - 1, -1, -1):
        room = total & 1 << bit
        if room:
            out.append([])
        while room:
            item, start, size = pieces.pop()
            taken = min(room, size)
            out[-1].append((item, start, taken))
            if taken < size:
                pieces.append((item, start + taken, size - taken))
            room -= taken
    return out


def _encoded(docs: DataFrame, vocabulary: str, width: int, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """(place, key, ids) of every document, written once; ids take ``width`` bytes each, little-endian."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        encoder = worker_encoder(vocabulary.value)
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                ids, bounds = encoder.encode(part.column("text"))
                ids = np.insert(ids, bounds[1:], end_id).astype(f"<u{width}")
                bounds = bounds + np.arange(len(bounds))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array([ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    ["key", "ids"])

    chosen = docs.select(F.col(id_column).alias("key"), F.col(text_column).alias("text"))
    encoded = chosen.mapInArrow(run, f"key {chosen.schema['key'].dataType.simpleString()}, ids binary")
    return materialize(encoded.select(F.monotonically_increasing_id().alias("place"), "*"))


def _pack_group(group: int, documents, length: int, width: int):
    """Every piece of a group's documents (group, key, ids), as a row of the result."""
    def cut(ids: bytes, start: int, size: int) -> bytes:
        return np.frombuffer(ids, f"<u{width}", size, start * width).astype("<u4").tobytes()

    numbers, rests = count(group << 40), []
    for _, key, ids in documents:
        tokens = len(ids) // width
        full = tokens - tokens % length
        for start in range(0, full, length):
            yield key, start, length, zlib.crc32(part := cut(ids, start, length)), tokens, next(numbers), 0, part
        rests.append((key, full, tokens, ids[width * full:]))
    for sequence in pack([tokens - full for _, full, tokens, _ in rests], length):
        number, offset = next(numbers), 0
        for item, start, size in sequence:
            key, before, tokens, ids = rests[item]
            part = cut(ids, start, size)
            yield key, before + start, size, zlib.crc32(part), tokens, number, offset, part
            offset += size


def pack_documents(docs: DataFrame, vocabulary_path: str | None = None, length: int = SEQUENCE, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text", group_documents: int = GROUP_DOCUMENTS,
                   with_ids: bool = False) -> DataFrame:
    """Encode every document and pack the ids into sequences of ``length``.

    One row per piece of a document: the ID column; ``start``, the document's
    ids before the piece; ``length`` and ``ids_crc32`` of the piece;
    ``doc_tokens``, all ids of the document with its end id; ``sequence_id``
    and ``offset``, where the piece stands.  With ``with_ids``, also the
    piece's ``ids`` as little-endian unsigned 32-bit integers.
    """
    vocabulary = read_vocabulary(vocabulary_path or default_vocabulary())
    width = id_width(vocabulary, end_id)
    encoded = _encoded(docs, vocabulary, width, end_id, id_column, text_column)
    groups = max(1, -(-encoded.count() // group_documents))
    key_type = encoded.schema["key"].dataType.simpleString()
    schema = (f"key {key_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
              "offset bigint") + ", ids binary" * with_ids
    names = [f.split()[0] for f in schema.split(", ")]
    types = [to_arrow_type(encoded.schema["key"].dataType), *[pa.int64()] * 6, pa.binary()]

    def run(batches):
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("bucket", "key", "ids"))))
        pieces = (piece for group, members in groupby(rows, key=itemgetter(0))
                  for piece in _pack_group(group, members, length, width))
        while some := list(islice(pieces, PIECES_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*some))[:len(names)], types)], names)

    group = F.pmod(F.xxhash64("place"), F.lit(groups)).alias("bucket")
    packed = encoded.select(group, "*").repartition("bucket").sortWithinPartitions("bucket", "place").mapInArrow(run, schema)
    return packed.withColumnRenamed("key", id_column)
