"""Language identification: averaged embeddings of hashed subwords under a linear softmax.

A text's subwords are its 3- and 4-byte strings, hashed into ``BUCKETS``
embeddings.  Their average goes through a linear layer and a softmax.  The
model is trained by stochastic gradient descent in numpy on a bounded sample
of labelled documents, which holds every language of the table, on whole texts and on short cuttings of them.  A part
of the sample is kept back to calibrate it: a temperature makes the score an
honest probability, and predictions are rejected below the score under which
most of them are wrong.

As the model is linear, embeddings and layer are multiplied once after
training; prediction then sums one small row for each subword of the text.

Defined results: a text that is null or has no letter is ``und`` with score 0
and is rejected, and so is any text if there is nothing to learn from, but then
no document with a letter is dropped; ties between languages go to the first by
name.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .sampling import texts_of_every_label
from .utf8 import PIECE_BYTES, flat

BUCKETS = 1 << 15
SUBWORD_BYTES = (3, 4)
DIMENSIONS = 16
TRAINING_BYTES = 12 << 20
EPOCHS = 3
# A small sample is gone through more often.
LEAST_STEPS = 20_000
LEARNING_RATE = 2.0
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # one row of language scores per bucket, and a last one of zeros
    bias: np.ndarray
    temperature: float
    least_score: float


def _lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def _subwords(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the subword that starts at each byte."""
    mixed = np.zeros(max(0, len(data) - size + 1), np.uint32)
    for i in range(size):
        mixed = (mixed ^ data[i:i + len(mixed)]) * np.uint32(0x01000193)
    return (mixed ^ (mixed >> np.uint32(15))) & np.uint32(BUCKETS - 1)


def _average(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean table row over all subwords of each text, taken in pieces of bounded size."""
    sums = np.zeros((len(offsets) - 1, len(model.languages)))
    filled = np.flatnonzero(np.diff(offsets))
    for low in range(0, len(data), PIECE_BYTES):
        high = min(len(data), low + PIECE_BYTES)
        piece = _lower(data[low:high + max(SUBWORD_BYTES)])
        first = np.searchsorted(offsets[filled + 1], low, side="right")
        last = np.searchsorted(offsets[filled], high, side="left")
        texts = filled[first:last]
        for size in SUBWORD_BYTES:
            at = np.full(high - low, BUCKETS, np.int64)
            found = _subwords(piece, size)[:high - low]
            at[:len(found)] = found
            for back in range(1, size):  # subwords that would run into the next text
                over = offsets[texts + 1] - back - low
                at[over[(over >= 0) & (over < high - low)]] = BUCKETS
            sums[texts] += np.add.reduceat(model.table[at], np.maximum(offsets[texts] - low, 0), axis=0)
    counts = sum(np.maximum(np.diff(offsets) - size + 1, 0) for size in SUBWORD_BYTES)
    return sums / np.maximum(counts, 1)[:, None]


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def _examples(sample: list[tuple[str, str]], rng: np.random.Generator) -> list[tuple[str, str]]:
    """Each text whole, and two short cuttings of it, so that short texts are learned too."""
    out = []
    for text, label in sample:
        out.append((text, label))
        for _ in range(2):
            size = int(rng.integers(8, 60))
            start = int(rng.integers(0, max(1, len(text) - size)))
            out.append((text[start:start + size], label))
    return out


def _split(sample: list[tuple[str, str]]) -> tuple[list[tuple[str, str]], list[tuple[str, str]]]:
    """Keep every fifth text of each language back, so that the rarest ones are learned too."""
    parts, seen = ([], []), Counter()
    for text, label in sample:
        seen[label] += 1
        parts[seen[label] % 5 == 0].append((text, label))
    return parts[0], parts[1] or sample


def train(labelled: DataFrame, label_column: str = "lang", id_column: str = "doc_id", text_column: str = "text",
          training_bytes: int = TRAINING_BYTES) -> LanguageModel | None:
    """Learn from a bounded sample of the labelled rows; None if there are none."""
    rows = labelled.where(F.col(label_column).isNotNull() & has_letter(F.col(text_column)))
    sample = texts_of_every_label(rows, label_column, training_bytes, id_column, text_column)
    languages = sorted({label for _, label in sample})
    if not languages:
        return None
    rng = np.random.default_rng(0)
    learned, kept_back = _split(sample) if len(sample) >= 50 else (sample, sample)
    features = []
    for text, label in _examples(learned, rng):
        data = _lower(np.frombuffer(text.encode(), np.uint8))
        buckets, counts = np.unique(np.concatenate([_subwords(data, s) for s in SUBWORD_BYTES]), return_counts=True)
        if len(buckets):
            features.append((buckets, (counts / counts.sum()).astype(np.float32), languages.index(label)))
    embeddings = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps = max(EPOCHS, -(-LEAST_STEPS // len(features))) * len(features)
    for step in range(steps):
        if step % len(features) == 0:
            order = rng.permutation(len(features))
        buckets, shares, label = features[order[step % len(features)]]
        rate = LEARNING_RATE * (1 - step / steps)
        mean = shares @ embeddings[buckets]
        error = _softmax(mean @ layer + bias)
        error[label] -= 1
        back = layer @ error
        layer -= rate * np.outer(mean, error)
        bias -= 0.1 * rate * error
        embeddings[buckets] -= rate * shares[:, None] * back
    table = np.concatenate([embeddings @ layer, np.zeros((1, len(languages)), np.float32)])
    model = LanguageModel(languages, table, bias, 1.0, 0.0)
    return _calibrate(model, _examples(kept_back, rng))


def _calibrate(model: LanguageModel, examples: list[tuple[str, str]]) -> LanguageModel:
    """Set the temperature with the best likelihood, then the score under which most predictions are wrong."""
    data, offsets = flat(pa.array([t for t, _ in examples]))
    truth = np.array([model.languages.index(label) for _, label in examples])
    scores = _average(model, data, offsets) + model.bias
    likelihood = {t: np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean()
                  for t in np.geomspace(0.1, 10, 41)}
    model.temperature = float(max(likelihood, key=likelihood.get))
    shares = _softmax(scores / model.temperature)
    order = np.argsort(shares.max(axis=1))
    wrong = (shares.argmax(axis=1) != truth)[order]
    # Ten right predictions are added, so that a few wrong ones don't set the score.
    mostly = np.flatnonzero(np.cumsum(wrong) > 0.5 * np.arange(11, len(wrong) + 11))
    model.least_score = float(shares.max(axis=1)[order[mostly[-1]]]) if len(mostly) else 0.0
    return model


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``rejected`` for a text column."""
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if model is None:
        return unknown

    @arrow_udf("struct<lang_pred string, score double, rejected boolean>")
    def score(texts: pa.Array) -> pa.Array:
        shares = _softmax((_average(model, *flat(texts)) + model.bias) / model.temperature)
        best = shares.argmax(axis=1) if len(shares) else np.zeros(0, int)
        top = shares[np.arange(len(best)), best]
        return pa.StructArray.from_arrays(
            [pa.array([model.languages[i] for i in best], pa.string()), pa.array(top), pa.array(top < model.least_score)],
            ["lang_pred", "score", "rejected"])

    return F.when(has_letter(text), score(text)).otherwise(unknown)


def held_out(key: Column) -> Column:
    """A fixed quarter of all documents, from which nothing is learned."""
    return F.crc32(key.cast("string")) % 4 == 2


def identify(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             label_column: str = "lang") -> DataFrame:
    """Predict every document's language; learn from the labelled documents that aren't held out.

    Columns: the ID column, ``held_out``, ``lang_pred``, ``score``, ``rejected``.
    """
    model = train(docs.where(~held_out(F.col(id_column))), label_column, id_column, text_column)
    return docs.select(id_column, held_out(F.col(id_column)).alias("held_out"),
                       predict(F.col(text_column), model).alias("found")).select(id_column, "held_out", "found.*")


def drop_unidentified(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      label_column: str = "lang") -> DataFrame:
    """The documents whose language is recognised, in the columns of ``docs``.

    If there is nothing to learn from, all documents that have a letter.
    """
    model = train(docs.where(~held_out(F.col(id_column))), label_column, id_column, text_column)
    if model is None:
        return docs.where(has_letter(F.col(text_column)))
    packed = docs.select(F.struct("*").alias("doc"), predict(F.col(text_column), model).alias("found"))
    return packed.where(~F.col("found.rejected")).select("doc.*")
