"""A quality classifier on graded ratings: ordinal cumulative-link regression over hashed text.

One weight vector scores a text; ordered thresholds cut the score into grades.
The probability of a grade above k is the logistic function of the score less
the k-th threshold, so all grades share the text weights.  From these follow
the expected grade and the tail probability, that of the highest grade, by
which documents are selected.

A text's features are its distinct lower-case words and symbols, hashed into
``BUCKETS`` weights, and a few words for its shape: the tenths of repeated
words, of symbols and of capitals.  The model is trained on a bounded sample
of rated documents; a part of it is kept back to set the tail probability from
which documents are kept.

Defined results: a null text is an empty text; unrated documents are scored
like any other; without ratings every document has null scores and is kept.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .sampling import training_texts

BUCKETS = 1 << 18
TRAINING_BYTES = 16 << 20
EPOCHS = 8
# A small sample is gone through more often.
LEAST_STEPS = 20_000
# Features of fewer rated documents say nothing about others.
LEAST_DOCUMENTS = 3
_TOKEN = re.compile(rb"[a-z\x80-\xff]+|[^\sa-z0-9\x80-\xff]")
_PIECE = 1 << 20


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray
    least_tail: float


def features(text: str | None) -> np.ndarray:
    """The distinct hashed features of a whole text."""
    raw = (text or "").encode()
    counts: Counter = Counter()
    start = 0
    while start < len(raw):
        cut = min(len(raw), start + _PIECE)
        if cut < len(raw):  # don't cut a word in two unless it is longer than a piece
            cut = max(raw.rfind(b" ", start, cut), raw.rfind(b"\n", start, cut)) + 1 or cut
        counts.update(_TOKEN.findall(raw[start:cut].lower()))
        start = cut
    total = sum(counts.values())
    symbols = sum(n for token, n in counts.items() if len(token) == 1 and not token.isalpha() and token < b"\x80")
    capitals = sum(map(raw.count, (bytes([c]) for c in range(65, 91))))
    tenth = lambda part, whole: int(10 * part / whole) if whole else 0
    shape = [b"repeated=%d" % tenth(total - len(counts), total), b"symbols=%d" % tenth(symbols, total),
             b"capitals=%d" % tenth(capitals, len(raw)), b"always"]
    return np.unique(np.fromiter(map(zlib.crc32, [*counts, *shape]), np.int64) % BUCKETS)


def _tail(score, thresholds):
    """P(grade > k) for every threshold k."""
    return 1 / (1 + np.exp(np.clip(thresholds - score, -40, 40)))


def _score(model: OrdinalModel, found: np.ndarray) -> float:
    return float(model.weights[found].sum())


def train(rated: DataFrame, grade_column: str = "grade", id_column: str = "doc_id", text_column: str = "text",
          training_bytes: int = TRAINING_BYTES, size_column: str | None = None) -> OrdinalModel | None:
    """Learn from rated documents with grades 0, 1, 2, ...; None if there are none."""
    sample = training_texts(rated.where(F.col(grade_column).isNotNull()), grade_column, training_bytes,
                            id_column, text_column, size_column)
    if not sample:
        return None
    rows = [(features(text), int(grade)) for text, grade in sample]
    grades = max(max(g for _, g in rows), 1)
    seen = np.bincount(np.concatenate([f for f, _ in rows]), minlength=BUCKETS)
    # A rare feature counts for less, and one of too few documents for nothing.
    useful = seen >= min(LEAST_DOCUMENTS, len(rows) // 10 + 1)
    learned = [r for i, r in enumerate(rows) if i % 5] if len(rows) >= 50 else rows
    kept_back = rows[::5] if len(rows) >= 50 else rows
    weights, squares = np.zeros(BUCKETS), np.full(BUCKETS, 1e-2)
    thresholds = np.linspace(-1.0, 1.0, grades)
    rng = np.random.default_rng(0)
    learned = [(f[useful[f]], g) for f, g in learned]
    for _ in range(max(EPOCHS, -(-LEAST_STEPS // len(learned)))):
        for i in rng.permutation(len(learned)):
            found, grade = learned[i]
            # Each threshold is a yes-or-no question with the same text weights.
            errors = (grade > np.arange(grades)) - _tail(weights[found].sum(), thresholds)
            step = errors.sum()
            squares[found] += step * step
            weights[found] += 0.1 * step / np.sqrt(squares[found]) - 1e-4 * weights[found]
            thresholds = np.sort(thresholds - 0.02 * errors)
    model = OrdinalModel(weights, thresholds, 0.5)
    tails = np.array([_tail(_score(model, f), thresholds)[-1] for f, _ in kept_back])
    model.least_tail = _best_cut(tails, np.array([g == grades for _, g in kept_back]))
    return model


def _best_cut(tails: np.ndarray, good: np.ndarray) -> float:
    """The cut with the highest sum of good documents kept and others dropped, each as a share; mid-gap."""
    if good.all() or not good.any():
        return 0.5 if good.any() else 1.0
    order = np.argsort(tails)
    tails, good = tails[order], good[order]
    dropped_bad, dropped_good = np.cumsum(~good) / (~good).sum(), np.cumsum(good) / good.sum()
    best = int(np.argmax(dropped_bad - dropped_good))
    return float((tails[best] + tails[min(best + 1, len(tails) - 1)]) / 2)


def grade(text: Column, model: OrdinalModel | None) -> Column:
    """A struct of ``expected_grade``, ``tail_probability`` and ``kept`` for a text column."""
    kind = "struct<expected_grade double, tail_probability double, kept boolean>"
    if model is None:
        return F.struct(F.lit(None).cast("double").alias("expected_grade"),
                        F.lit(None).cast("double").alias("tail_probability"), F.lit(True).alias("kept"))

    @arrow_udf(kind)
    def score(texts: pa.Array) -> pa.Array:
        tails = np.array([_tail(_score(model, features(t.as_py())), model.thresholds) for t in texts])
        tails = tails.reshape(-1, len(model.thresholds))
        return pa.StructArray.from_arrays([pa.array(tails.sum(axis=1)), pa.array(tails[:, -1]),
                                           pa.array(tails[:, -1] >= model.least_tail)],
                                          ["expected_grade", "tail_probability", "kept"])

    return score(text)


def grade_documents(docs: DataFrame, ratings: DataFrame, grade_column: str = "grade", id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Grade every document with a model learned from ``ratings`` (ID, grade): ID, expected grade, tail, kept."""
    sized = docs.select(id_column, text_column, F.octet_length(text_column).alias("_text_bytes"))
    rated = sized.join(ratings.select(id_column, grade_column), id_column)
    model = train(rated, grade_column, id_column, text_column, size_column="_text_bytes")
    return docs.select(id_column, grade(F.col(text_column), model).alias("found")).select(id_column, "found.*")
