"""Removing passages that an earlier document holds too, by sorting suffixes.

A byte goes if it lies in a string of ``MATCH_BYTES`` bytes that also starts in
a document with a smaller ID.  Sorting every suffix of a corpus would shuffle
each text many times over, so the work goes in steps:

1. Each string of ``MATCH_BYTES`` bytes picks an anchor, its 16-byte string
   with the lowest hash.  Equal strings pick equal anchors, and neighbours
   mostly share theirs: one position in about eighteen is an anchor.
2. Only anchors that occur more than once can lie in a repeated passage; a
   shuffle of their hashes finds them.
3. The suffixes that start around those anchors are sorted, first among the
   texts of a task, then, with all that share an anchor, over the cluster.  A
   suffix equal to one of a smaller document in its first ``MATCH_BYTES``
   bytes marks a passage.  Where the whole surroundings of two anchors are
   equal, so are all suffixes in them: only those of the smaller document are
   sorted.

Suffixes are sorted deep and shallow: by multikey sorting, eight bytes at a
time, to a depth of 16 bytes; the groups that are left have a long common
prefix, and each is ordered by a blind trie, which compares a suffix with one
leader and branches at the first byte that differs.

A passage that very many documents share is settled mostly inside the tasks:
each one passes on a single copy of a string.

The texts are written once to the shared folder in numbered parts.  What later
steps find is written beside them by block of a part and read by the tasks that
read the block again, so the texts themselves are never shuffled.

Defined results: a null text is an empty text; texts shorter than
``MATCH_BYTES`` lose nothing; rows with equal IDs count as one document, and
never remove text from each other; a null ID counts as the largest.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.planning import materialize
from ..session import shared_dir
from .token_shards import _open_folder
from .utf8 import flat, slices

MATCH_BYTES = 50
ANCHOR_BYTES = 16
# A place is a part's number times this, plus a byte's position in the part.
PART = 1 << 40
# What is found in so many bytes of a part (as a power of two) lies in one folder.
BLOCK_BITS = 26
SLICE_BYTES = 4 << 20
# Anchors are sought in pieces whose temporary arrays fit a processor's cache.
PIECE_BYTES = 128 << 10
_NULL_ID = np.iinfo(np.int64).max
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _words(data: np.ndarray, kind: str = "<u8") -> np.ndarray:
    """The eight bytes from every position on, as overlapping numbers."""
    return np.ndarray((max(0, len(data) - 7),), kind, np.ascontiguousarray(data), strides=(1,))


def anchor_runs(data: np.ndarray, offsets: np.ndarray):
    """Runs of strings that share an anchor: first and last start, the anchor's position and its hash."""
    wide = MATCH_BYTES - ANCHOR_BYTES + 1
    out = []
    for low in range(0, len(data) - MATCH_BYTES + 1, PIECE_BYTES):
        piece = data[low:low + PIECE_BYTES + MATCH_BYTES - 1]
        word = _words(piece).astype(np.uint64)
        mixed = np.zeros(max(0, len(word) - ANCHOR_BYTES + 8), np.uint64)
        for depth in range(0, ANCHOR_BYTES, 8):
            mixed = (mixed ^ word[depth:depth + len(mixed)]) * _ODD
            mixed ^= mixed >> np.uint64(32)
        least = ((mixed ^ (mixed >> np.uint64(29))) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(mixed), dtype=np.uint64)
        span = 1
        while 2 * span <= wide:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < wide:
            least = np.minimum(least[:span - wide], least[wide - span:])
        anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        inside = np.ones(len(anchor), bool)  # strings that don't run into the next text
        for end in offsets[np.searchsorted(offsets, low, side="right"):]:
            if end - MATCH_BYTES + 1 >= low + len(anchor):
                break
            inside[max(0, end - MATCH_BYTES + 1 - low):end - low] = False
        at = np.flatnonzero(inside)
        if len(at):
            cut = np.flatnonzero((np.diff(at) > 1) | (np.diff(anchor[at]) != 0)) + 1
            first, last = at[np.concatenate([[0], cut])], at[np.concatenate([cut - 1, [len(at) - 1]])]
            out.append((first + low, last + low, anchor[first] + low, mixed[anchor[first]].view(np.int64)))
    return [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 4


def equal_suffixes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each suffix the index of a leader that equals it in the first MATCH_BYTES bytes."""
    leader = np.arange(len(starts))
    words = _words(data, ">u8")
    # Shallow: a multikey sort whose characters are eight bytes wide.
    left, group = leader, np.zeros(len(starts), np.int64)
    for depth in (0, 8):
        character = words[starts[left] + depth].astype(np.uint64)
        order = np.lexsort((character, group)) if depth else np.argsort(character)
        left, group, character = left[order], group[order], character[order]
        left, group = _groups(left, (np.diff(group) != 0) | (np.diff(character) != 0))
    # Deep: each round adds a level of branches to the blind tries of all groups.
    tail = [16, 24, 32, 40, MATCH_BYTES - 8]
    while len(left):
        head = np.flatnonzero(np.diff(group, prepend=-1))
        lead = left[head][np.cumsum(np.diff(group, prepend=-1) != 0) - 1]
        place, differs = np.full(len(left), MATCH_BYTES), np.arange(len(left))
        for depth in tail:
            unlike = words[starts[left[differs]] + depth].astype(np.uint64) ^ words[starts[lead[differs]] + depth].astype(np.uint64)
            found = unlike != 0
            byte = sum((unlike[found] >> np.uint64(shift) == 0).astype(np.int64) for shift in range(8, 64, 8))
            place[differs[found]] = depth + byte
            differs = differs[~found]
        leader[left[differs]] = lead[differs]
        apart = np.flatnonzero(place < MATCH_BYTES)
        branch = (group[apart] * MATCH_BYTES + place[apart]) * 256 + data[starts[left[apart]] + place[apart]]
        order = np.argsort(branch, kind="stable")
        left, group = _groups(left[apart][order], np.diff(branch[order]) != 0)
    return leader


def _groups(members: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the groups of sorted members and keep those with more than one."""
    group = np.concatenate([[0], np.cumsum(changes)]).astype(np.int64)[:len(members)]
    several = np.bincount(group, minlength=1)[group] > 1
    return members[several], group[several]


def _repeated(data: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each suffix equals one of a document with a smaller ID."""
    if not len(starts):
        return np.zeros(0, bool)
    leader = equal_suffixes(data, starts)
    first = np.full(len(starts), _NULL_ID)
    np.minimum.at(first, leader, ids)
    return ids > first[leader]


def _equal_strings(data: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each string of eight bytes or more the index of a leader that equals it."""
    if not len(first):
        return np.zeros(0, np.int64)
    words, final = _words(data), first + sizes - 8
    depths = range(0, int(sizes.max()), 8)
    mixed = sizes.astype(np.uint64)
    for depth in depths:
        mixed = (mixed ^ words[np.minimum(first + depth, final)]) * _ODD
        mixed ^= mixed >> np.uint64(32)
    order = np.argsort(mixed)
    new = np.diff(mixed[order], prepend=~mixed[order[:1]]) != 0
    member, lead = order[~new], order[new][np.cumsum(new) - 1][~new]
    # Equal numbers only propose a leader; the bytes decide.
    same = sizes[member] == sizes[lead]
    for depth in depths:
        same &= words[np.minimum(first[member] + depth, final[member])] == words[np.minimum(first[lead] + depth, final[lead])]
    leader = np.arange(len(first))
    leader[member[same]] = lead[same]
    return leader


def _repeated_runs(data: np.ndarray, first: np.ndarray, last: np.ndarray, key: np.ndarray, ids: np.ndarray):
    """Which starts of runs have an equal in a document with a smaller ID, as stretches, and which have none here.

    Returns first and last of both kinds of stretches, and the run of each of the second kind.
    """
    whole = np.zeros(len(first), bool)
    meet = np.flatnonzero(_shared(key))
    leader = _equal_strings(data, first[meet], last[meet] - first[meet] + MATCH_BYTES)
    least = np.full(len(meet), _NULL_ID)
    np.minimum.at(least, leader, ids[meet])
    whole[meet] = ids[meet] > least[leader]
    # What is left can only lose to another document under the same anchor.
    meet = meet[~whole[meet]]
    meet = meet[_several_ids(key[meet], ids[meet])]
    starts, run = _spread(first[meet], last[meet])
    run = meet[run]
    gone = _repeated(data, starts, ids[run])
    low, high = _stretches(starts[gone], run[gone])
    low, high = np.concatenate([first[whole], low]), np.concatenate([last[whole], high])
    order = np.argsort(low)
    low, high = low[order], high[order]
    cut = np.flatnonzero(low[1:] != high[:-1] + 1) + 1  # neighbours become one stretch
    if len(low):
        low, high = low[np.concatenate([[0], cut])], high[np.concatenate([cut - 1, [len(high) - 1]])]
    alone = ~whole
    alone[meet] = False
    alone = np.flatnonzero(alone)
    open_low, open_high = _stretches(starts[~gone], run[~gone])
    owner = np.searchsorted(first, open_low, side="right") - 1
    return low, high, np.concatenate([first[alone], open_low]), np.concatenate([last[alone], open_high]), np.concatenate([alone, owner])


def _several_ids(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which keys occur with more than one ID."""
    if not len(keys):
        return np.zeros(0, bool)
    order = np.argsort(keys)
    new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    begin = np.flatnonzero(new)
    differ = np.minimum.reduceat(ids[order], begin) != np.maximum.reduceat(ids[order], begin)
    out = np.zeros(len(keys), bool)
    out[order] = differ[np.cumsum(new) - 1]
    return out


def _shared(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once; only their strings can have an equal here."""
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[which] > 1


def _stretches(at: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each stretch of consecutive numbers, also cut where ``cuts`` changes."""
    if not len(at):
        return at, at
    new = np.diff(at) != 1
    if cuts is not None:
        new |= np.diff(cuts) != 0
    cut = np.flatnonzero(new) + 1
    return at[np.concatenate([[0], cut])], at[np.concatenate([cut - 1, [len(at) - 1]])]


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges first..last, and the range of each."""
    sizes = last - first + 1
    owner = np.repeat(np.arange(len(first)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner], owner


def _parts(batches):
    """Cut batches of the written texts into slices of one part and bounded size."""
    for batch in batches:
        places = batch.column("place").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(places // PART)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield from slices(batch.slice(start, end - start), "text", SLICE_BYTES)


class _Beside:
    """What an earlier step wrote for the bytes that are being read."""

    def __init__(self, folder: str, columns: list[str]):
        self.files, self.root = _open_folder(folder)
        self.columns, self.held = columns, {}

    def _block(self, block: int) -> list[np.ndarray]:
        found = self.files.get_file_info(FileSelector(f"{self.root}/block={block}", allow_not_found=True))
        tables = [pq.read_table(self.files.open_input_file(f.path), columns=self.columns)
                  for f in found if f.path.endswith(".parquet")]
        rows = [np.concatenate([np.zeros(0, np.int64), *(t.column(c).to_numpy() for t in tables)]) for c in self.columns]
        order = np.argsort(rows[0])
        return [c[order] for c in rows]

    def of(self, base: int, size: int) -> list[np.ndarray]:
        """The rows whose place is one of the ``size`` bytes from ``base`` on, by place."""
        blocks = range(base >> BLOCK_BITS, (base + max(size, 1) - 1 >> BLOCK_BITS) + 1)
        self.held = {b: self.held[b] if b in self.held else self._block(b) for b in blocks}
        cuts = {b: np.searchsorted(rows[0], [base, base + size]) for b, rows in self.held.items()}
        return [np.concatenate([rows[i][slice(*cuts[b])] for b, rows in self.held.items()]) for i in range(len(self.columns))]


def _write_beside(rows: DataFrame, folder: str) -> None:
    """Write rows by the block they belong to; the shuffle files behind them go as soon as they are written."""
    spark, setting = rows.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        rows.withColumn("block", F.shiftright("place", BLOCK_BITS)).repartition("block").write.partitionBy(
            "block").parquet(folder)
    finally:
        spark.conf.set(setting, before)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   texts: bool = False) -> DataFrame:
    """Remove every passage that a document with a smaller ID holds too.

    Columns: the ID column, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs) and ``kept_sha256``, the digest of what is left.  With ``texts``,
    also ``kept``, the bytes that are left; a cut may fall inside a character.
    """
    spark = docs.sparkSession
    folder = f"{shared_dir(spark)}/suffixes/{uuid.uuid4().hex}"

    def number(batches):
        place = TaskContext.get().partitionId() * PART
        for batch in batches:
            sizes = np.diff(flat(batch.column("text"))[1])
            places = place + np.cumsum(sizes) - sizes
            place += int(sizes.sum())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places)], ["id", "text", "place"])

    written = materialize(docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
                          .mapInArrow(number, "id bigint, text string, place bigint"))

    def anchors(batches):
        for part in _parts(batches):
            data, offsets = flat(part.column("text"))
            _, _, at, key = anchor_runs(data, offsets)
            places = at + part.column("place")[0].as_py()
            # A key that occurs twice here is known to repeat: its places needn't meet, one witness goes on.
            distinct, first, which, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
            known = counts[which] > 1
            witness = first[counts > 1]
            spread = np.where(known, places.view(np.uint64) * _ODD, key.view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([spread, key[witness]])), pa.array(np.concatenate([places, places[witness]])),
                 pa.array(np.concatenate([known, np.full(len(witness), 2)]).astype(np.int8))], ["key", "place", "state"])

    def recurring(batches):
        held = None
        for batch in batches:
            now = [batch.column(c).to_numpy() for c in ("key", "place", "state")]
            now = [np.concatenate(c) for c in zip(held, now)] if held else now
            whole = int(np.searchsorted(now[0], now[0][-1])) if len(now[0]) else 0
            held = [c[whole:] for c in now]
            yield from chosen(*(c[:whole] for c in now))
        if held:
            yield from chosen(*held)

    def chosen(key, place, state):
        group = np.cumsum(np.diff(key, prepend=key[:1]) != 0)
        # A witness stands for two places.
        evidence = np.bincount(group, np.array([1, 0, 2])[state]) if len(key) else np.zeros(0)
        keep = (state == 1) | (state == 0) & (evidence[group] > 1)
        yield pa.RecordBatch.from_arrays([pa.array(place[keep])], ["place"])

    meeting = written.mapInArrow(anchors, "key bigint, place bigint, state tinyint").repartition("key")
    _write_beside(meeting.sortWithinPartitions("key").mapInArrow(recurring, "place bigint"), f"{folder}/anchors")

    def around_anchors(batches):
        beside = _Beside(f"{folder}/anchors", ["place"])
        for part in _parts(batches):
            base = part.column("place")[0].as_py()
            data, offsets = flat(part.column("text"))
            ids = part.column("id").fill_null(_NULL_ID).to_numpy()
            first, last, anchor, key = anchor_runs(data, offsets)
            often = np.isin(anchor + base, beside.of(base, len(data))[0])
            first, last, key = first[often], last[often], key[often]
            owner = np.searchsorted(offsets, first, side="right") - 1
            # What no text of this slice settles goes on to meet the others.
            low, high, open_low, open_high, run = _repeated_runs(data, first, last, key, ids[owner])
            owner, keys = owner[run], key[run]
            raw = data.tobytes()
            strings = [raw[a:b + MATCH_BYTES] for a, b in zip(open_low, open_high)]
            spread = ((low + base).view(np.uint64) * _ODD).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([spread, keys])), pa.array(np.concatenate([np.zeros(len(low), np.int64), ids[owner]])),
                 pa.array(np.concatenate([low, open_low]) + base),
                 # A string's length tells where it ends.
                 pa.array(np.concatenate([high + base + MATCH_BYTES, np.zeros(len(open_low), np.int64)])),
                 pa.array([None] * len(low) + strings, pa.binary())], ["key", "id", "place", "until", "text"])

    def settle(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= SLICE_BYTES:
                table = pa.Table.from_batches(held)
                keys = table.column("key").to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
                yield from settled(table.slice(0, whole))
                held = table.slice(whole).to_batches()
                size = sum(b.nbytes for b in held)
        if held:
            yield from settled(pa.Table.from_batches(held))

    def settled(table):
        known = table.filter(table.column("text").is_null())
        open_ = table.filter(table.column("text").is_valid())
        open_ = open_.filter(pa.array(_shared(open_.column("key").to_numpy())))
        data, begin = flat(open_.column("text"), pa.large_binary())
        begin, end = begin[:-1], begin[1:]
        low, high, *_ = _repeated_runs(data, begin, end - MATCH_BYTES, open_.column("key").to_numpy(), open_.column("id").to_numpy())
        from_ = np.searchsorted(begin, low, side="right") - 1
        shift = open_.column("place").to_numpy()[from_] - begin[from_] if len(low) else 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([known.column("place").to_numpy(), low + shift]).astype(np.int64)),
             pa.array(np.concatenate([known.column("until").to_numpy(), high + shift + MATCH_BYTES]).astype(np.int64))],
            ["place", "until"])

    suffixes = written.mapInArrow(around_anchors, "key bigint, id bigint, place bigint, until bigint, text binary")
    _write_beside(suffixes.repartition("key").sortWithinPartitions("key").mapInArrow(settle, "place bigint, until bigint"),
                  f"{folder}/repeats")

    def cut(batches):
        beside = _Beside(f"{folder}/repeats", ["place", "until"])
        for part in _parts(batches):
            base = part.column("place")[0].as_py()
            data, offsets = flat(part.column("text"))
            low, high = (c - base for c in beside.of(base, len(data)))
            depth = np.bincount(low, minlength=len(data) + 1) - np.bincount(high, minlength=len(data) + 1)
            gone = np.cumsum(depth)[:len(data)] > 0
            rows = []
            for a, b in zip(offsets, offsets[1:]):
                mask = gone[a:b]
                kept = data[a:b][~mask].tobytes()
                rows.append((int(b - a), int(mask.sum()), int((np.diff(mask.astype(np.int8), prepend=0) == 1).sum()),
                             hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows))[:len(names) - 1]
            yield pa.RecordBatch.from_arrays([part.column("id"), *(pa.array(c) for c in columns)], names)

    names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * texts
    schema = "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string" + ", kept binary" * texts
    return written.mapInArrow(cut, schema).withColumnRenamed("id", id_column)
