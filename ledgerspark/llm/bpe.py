"""Byte-level BPE encoding and decoding through a table of distinct words.

A word is a run of white space with the characters after it, up to the next
white space.  Byte-level tokenizers never merge across the start of such a
word, so a text's ids are its words' ids in order.  Words are split from whole
texts and counted; each word of the table is encoded once; its ids are joined
back to every place where the word stands.  The table's most frequent words
(``TABLE_WORDS`` at most, none over ``LONGEST_TABLE_WORD`` bytes) are broadcast
for that.  All other words are encoded where they stand, once for each few
megabytes of text: joining them by a shuffle would move every word of the
corpus.

Decoding joins ids to a table of pieces and strings their bytes together.

Defined results: a null or empty text has no ids and decodes to an empty text;
the text of a special token is encoded as that token, as the tokenizers
library does; truncation and padding settings of the tokenizer are ignored.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..functions.planning import materialize
from .utf8 import flat, slices

TABLE_WORDS = 1 << 18
LONGEST_TABLE_WORD = 64
# Words that a worker process remembers, with their ids, from one piece of text to the next.
KNOWN_WORDS = 1 << 18
# Bytes of text that are split and encoded together.  Every word of it takes several times its own bytes.
TEXT_BYTES = 2 << 20
# Distinct words that are encoded as one text.
WORDS_TOGETHER = 2000


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(path: str) -> str:
    """A tokenizer file's text, checked to be a byte-level BPE that treats words alike wherever they stand."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    spec = json.loads(text)
    if spec.get("normalizer") or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" \
            or spec["pre_tokenizer"].get("add_prefix_space") or not spec["pre_tokenizer"].get("use_regex", True):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return text


def piece_table(tokenizer: Tokenizer) -> pa.Array:
    """The bytes of each id.  Byte-level pieces write a byte as itself if printable, else as a character from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    pieces = [b""] * tokenizer.get_vocab_size(with_added_tokens=True)
    for piece, number in tokenizer.get_vocab(with_added_tokens=True).items():
        pieces[number] = bytes(byte_of[c] for c in piece) if all(c in byte_of for c in piece) else piece.encode()
    return pa.array(pieces, pa.large_binary())


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of flat texts, and the number of words before each text.

    A word starts at a text's start, and at ASCII white space after a
    character that surely isn't white space itself.
    """
    white = (data == 32) | ((data >= 9) & (data <= 13))
    solid = (data > 32) & (data < 127)
    # The second byte of a two-byte character; those that start with 0xC2 hold white space.
    solid[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    start = np.zeros(len(data), bool)
    start[1:] = white[1:] & solid[:-1]
    start[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    at = np.flatnonzero(start)
    bounds = np.append(at, len(data)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return words, np.searchsorted(at, offsets)


class WordEncoder:
    """Encodes whole texts by their distinct words; ``table`` holds words encoded before, with their ids."""

    def __init__(self, vocabulary: str, table: pa.Table | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task uses one core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces = piece_table(self.tokenizer)
        self.piece_bytes = pc.binary_length(self.pieces).to_numpy()
        self.words, self.ids = pa.array([], pa.large_binary()), pa.array([], pa.large_list(pa.uint32()))
        if table is not None:
            self._remember(table.column("word").combine_chunks(), table.column("ids").combine_chunks())

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        short = pc.less_equal(pc.binary_length(words), LONGEST_TABLE_WORD)
        self.words = pa.concat_arrays([self.words, words.filter(short)])
        self.ids = pa.concat_arrays([self.ids, ids.filter(short)])

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in found]

    def encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of each distinct word, as a list array.

        Words that start with white space and end without it are strung
        together, encoded as one text, and cut apart by the pieces' lengths.
        """
        data, offsets = flat_binary(words)
        if not len(words):
            return pa.array([], pa.large_list(pa.uint32()))
        first, last = data[offsets[:-1]], data[offsets[1:] - 1]
        joins = ((first == 32) | ((first >= 9) & (first <= 13))) & (last > 32) & (last < 127)
        ids, counts = [], []
        together = np.flatnonzero(joins)
        data, offsets = flat_binary(words.take(pa.array(together)))
        cuts = offsets[[*range(0, len(together), WORDS_TOGETHER), len(together)]]
        raw = data.tobytes()
        ids += self._encode([raw[a:b].decode() for a, b in zip(cuts, cuts[1:])])
        if len(together):
            ends = np.cumsum(self.piece_bytes[np.concatenate(ids)])
            counts.append(np.diff(np.searchsorted(ends, offsets[1:]) + 1, prepend=0))
        alone = np.flatnonzero(~joins)
        single = self._encode([w.decode() for w in words.take(pa.array(alone)).to_pylist()])
        counts.append(np.array([len(i) for i in single], np.int64))
        values = np.concatenate([*ids, *single, np.zeros(0, np.uint32)])
        bounds = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int64)
        lists = pa.LargeListArray.from_arrays(pa.array(bounds), pa.array(values, pa.uint32()))
        return lists.take(pa.array(np.argsort(np.concatenate([together, alone]))))

    def encode(self, column) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds) of a text column: text i has ``ids[bounds[i]:bounds[i + 1]]``."""
        data, offsets = flat(column)
        words, before = split_words(data, offsets)
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        at = pc.index_in(distinct, value_set=self.words)
        missing = pc.is_null(at)
        new_words = distinct.filter(missing)
        new = self.encode_words(new_words)
        rank = pc.cumulative_sum(missing.cast(pa.int32()))
        place = pc.if_else(missing, pc.add(rank, len(self.words) - 1), at)
        lists = pa.concat_arrays([self.ids, new]).take(place)
        if (room := KNOWN_WORDS - len(self.words)) > 0:
            self._remember(new_words.slice(0, room), new.slice(0, room))
        found = lists.take(coded.indices)
        bounds = found.offsets.to_numpy()
        return found.values.to_numpy()[bounds[0]:bounds[-1]], (bounds - bounds[0])[before]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The UTF-8 text of each run of ids; bytes that are no character become U+FFFD."""
        data, offsets = flat_binary(self.pieces.take(pa.array(ids)))
        raw, cuts = data.tobytes(), offsets[bounds]
        return [raw[a:b].decode("utf-8", "replace").encode() for a, b in zip(cuts, cuts[1:])]


def id_width(vocabulary: str, end_id: int = 0) -> int:
    """Bytes that hold every id: 2 or, if the vocabulary needs them, 4."""
    return 2 if max(len(WordEncoder(vocabulary).pieces) - 1, end_id) < 1 << 16 else 4


@functools.lru_cache(maxsize=1)
def worker_encoder(vocabulary: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that it keeps the words it has met."""
    return WordEncoder(vocabulary)


def flat_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a binary column without nulls."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """(word, n) of every distinct word of all texts."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                words, _ = split_words(*flat(part.column("text")))
                counted = words.value_counts()
                yield pa.RecordBatch.from_arrays([counted.field("values").cast(pa.binary()), counted.field("counts")],
                                                 ["word", "n"])

    return docs.select(F.col(text_column).alias("text")).mapInArrow(run, "word binary, n bigint").groupBy(
        "word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = TABLE_WORDS) -> DataFrame:
    """The words whose count reaches the lowest power of two that at most ``most`` words reach."""
    short = materialize(counts.where(F.length("word") <= LONGEST_TABLE_WORD))
    sizes = short.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count(F.lit(1)).alias("words")).collect()
    reached, least = 0, 64
    for row in sorted(sizes, key=lambda r: -r["power"]):
        reached += row["words"]
        if reached > most:
            break
        least = row["power"]
    return short.where(F.floor(F.log2("n")) >= least).select("word")


def encode_table(words: DataFrame, vocabulary: str) -> pa.Table:
    """Encode the words of a bounded table on the executors and fetch it for broadcasting."""
    def run(batches):
        encoder = WordEncoder(vocabulary)
        for batch in batches:
            column = batch.column("word").cast(pa.large_binary())
            yield pa.RecordBatch.from_arrays([column.cast(pa.binary()), encoder.encode_words(column).cast(
                pa.list_(pa.int32()))], ["word", "ids"])

    table = words.mapInArrow(run, "word binary, ids array<int>").toArrow()
    return table.cast(pa.schema([("word", pa.large_binary()), ("ids", pa.large_list(pa.uint32()))]))


def round_trip(docs: DataFrame, vocabulary_path: str | None = None, id_column: str = "doc_id",
               text_column: str = "text", table_words: int = TABLE_WORDS, texts: bool = False) -> DataFrame:
    """Encode every text and decode the ids again.

    Columns: the ID column, ``n_tokens``, and the SHA-256 of the ids (as
    little-endian unsigned 32-bit integers) and of the decoded text.  With
    ``texts``, also the ``ids`` and the ``decoded`` text themselves.
    """
    vocabulary = read_vocabulary(vocabulary_path or default_vocabulary())
    table = encode_table(frequent_words(word_counts(docs, text_column), table_words), vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, table))
    schema = "id {}, n_tokens bigint, ids_sha256 string, decoded_sha256 string".format(
        docs.schema[id_column].dataType.simpleString())
    if texts:
        schema += ", ids array<bigint>, decoded string"

    def run(batches):
        encoder = WordEncoder(*shared.value)
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                ids, bounds = encoder.encode(part.column("text"))
                decoded = encoder.decode(ids, bounds)
                runs = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
                columns = [part.column("id"), pa.array(np.diff(bounds)),
                           pa.array([hashlib.sha256(r.astype("<u4").tobytes()).hexdigest() for r in runs], pa.string()),
                           pa.array([hashlib.sha256(d).hexdigest() for d in decoded], pa.string())]
                if texts:
                    columns += [pa.array([r.astype(np.int64) for r in runs], pa.list_(pa.int64())),
                                pa.array([d.decode() for d in decoded], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in schema.split(", ")])
            # A worker process lives on after its task; what Arrow has set aside would be missing elsewhere.
            pa.default_memory_pool().release_unused()

    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(run, schema).withColumnRenamed("id", id_column)
