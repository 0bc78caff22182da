"""Finding personal data: patterns, and boosted trees over overlapping candidates.

Patterns find email addresses, IP addresses, card numbers and phone numbers;
a match that fails its check (size, digits, checksum) is dropped.  These spans
always stand.  Patterns miss what stands next to other numbers, or is written
differently, so a second step proposes every run of digit groups of up to 19
digits that holds no date, and every address written with (at) and (dot), as a
candidate for each kind.
Gradient-boosted trees score the candidates by their format and by what stands
around them.  They learn from a bounded sample of the documents themselves:
the patterns' spans are the examples, all other candidates the
counter-examples, but for parts of a number that failed a check, which nothing
is known about unless they are too long for a phone and no card by checksum.
Parts of a phone number aren't counter-examples, as they could be one where
they stand alone.  Instead, each number is an example in its national forms
too, without its + and, in several spellings, without its country code, and a
counter-example where it breaks off early or runs on into the next number.
The threshold of each kind is set on kept-back examples for the wanted
precision.  Among overlapping candidates the best one is taken.

Spans are counted in code points, end exclusive.  Defined results: a null text
is an empty text and has no spans; if the sample has fewer than ten examples of
a kind, only its pattern counts, as in a table without numbers; an empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sampling import training_texts
from .utf8 import slices

KINDS = ("email", "ip", "card", "phone")
TRAINING_BYTES = 12 << 20
MOST_CANDIDATES = 60_000
# Candidates scored at once, which bounds the memory for long tables of numbers.
SCORED = 10_000
LUHN = 11  # the feature that tells a valid checksum
PHONE_DIGITS = range(10, 16)
TREES, DEPTH, RATE = 30, 3, 0.3
PRECISION = 0.995

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does; saying so keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELLED = re.compile(r"[A-Za-z0-9._%+-]+ ?(?:\(at\)|\[at\]|@) ?[A-Za-z0-9-]+(?: ?(?:\(dot\)|\[dot\]|\.) ?[A-Za-z0-9-]+)+")
_AT = re.compile(r" ?(?:\(at\)|\[at\]|@)")
_NUMBERS = re.compile(r"[0-9](?:[ ().-]{0,3}[0-9])+")
_GROUP = re.compile(r"[0-9]+")
_DATE = re.compile(r"(?<![0-9])(?:(?:19|20)[0-9]{2}([-.])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([-.])[01]?[0-9]\2(?:19|20)[0-9]{2})(?![0-9])")
_HINTS = re.compile(r"(?i)(phone|tel|call|mobile|fax)|(card|visa|credit|pay)|(\bip\b|host|server|address)")


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    even = sum(2 * d - 9 * (d > 4) for d in map(int, digits[-2::-2]))
    return (odd + even) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or len(part) == 3 and part <= "255"


def _addresses(text: str, pattern: re.Pattern, marks: Iterator[int]) -> Iterator[re.Match]:
    """Matches of an address pattern, found from each mark between name and host so that long words cost nothing."""
    end = 0
    for at in marks:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        match = pattern.match(text, start) if start < at else None
        if match:
            end = match.end()
            yield match


def _marks(text: str) -> Iterator[int]:
    at = text.find("@")
    while at >= 0:
        yield at
        at = text.find("@", at + 1)


class Spans:
    """Intervals that can be asked whether one of them meets or holds another, by binary search."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        spans = sorted(spans)
        self.starts = [start for start, _ in spans]
        self.furthest = list(accumulate((end for _, end in spans), max))  # end of the first 1, 2, 3 ... intervals

    def meets(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.furthest[before - 1] > start

    def holds(self, start: int, end: int) -> bool:
        before = bisect_right(self.starts, start)
        return before > 0 and self.furthest[before - 1] >= end


def pattern_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """(start, kind, end) of every span that passes its check, in order, and the (start, end) that failed."""
    spans, failed = [(m.start(), 0, m.end()) for m in _addresses(text, _EMAIL, _marks(text))], []
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        for match in pattern.finditer(text):
            found = match.group()
            if kind == 1:
                good = all(map(_small, found.split(".")))
            else:
                digits = "".join(_GROUP.findall(found))
                good = 14 <= len(digits) <= 19 and _luhn(digits) if kind == 2 else len(digits) in PHONE_DIGITS
            if good:
                spans.append((match.start(), kind, match.end()))
            elif kind != 1:
                failed.append(match.span())
    return sorted(spans), failed


def _opening(text: str, start: int) -> int:
    """Where a number begins whose first digit is at ``start``."""
    while start and text[start - 1] in "(+":
        start -= 1
    return start


def candidates(text: str, known: Spans = Spans(())) -> Iterator[tuple[int, int, list[float]]]:
    """(start, end, features) of every run of digit groups of up to 19 digits, and of every spelled address.

    Those that meet a ``known`` span are left out.
    """
    for match in _NUMBERS.finditer(text):
        groups = [(g.start() + match.start(), g.end() + match.start()) for g in _GROUP.finditer(match.group())]
        before = _HINTS.search(text, max(0, match.start() - 20), match.start())
        hint = before.lastindex if before else 0
        dates = {at for d in _DATE.finditer(text, match.start(), match.end()) for at in range(*d.span())}
        for i in range(len(groups)):
            start = _opening(text, groups[i][0])
            sizes, digits = [], 0
            for low, end in groups[i:i + 19]:
                sizes.append(end - low)
                digits += end - low
                if digits > 19 or low in dates:
                    break
                if (digits >= 7 or len(sizes) == 4 and max(sizes) <= 3) and not known.meets(start, end):
                    yield start, end, _features(text, start, end, sizes, hint)
    for match in _addresses(text, _SPELLED, (m.start() for m in _AT.finditer(text))):
        if known.meets(*match.span()):
            continue
        name = match.group()
        parts = re.split(r" ?(?:\(dot\)|\[dot\]|\.) ?", name)
        yield (*match.span(), [1.0, len(parts), len(parts[-1]), float(" @" in name or "@ " in name or ". " in name)]
               + [0.0] * 12)


def _features(text: str, start: int, end: int, sizes: list[int], hint: int) -> list[float]:
    inside = text[start:end]
    digits = "".join(c for c in inside if c.isdigit())
    return [0.0, len(digits), len(sizes), sizes[0], sizes[-1], max(sizes), inside.count("."), inside.count("-"),
            inside.count(" "), inside.count("("), float(inside.startswith("+")),
            float(len(digits) >= 14 and _luhn(digits)), float(all(map(_small, _GROUP.findall(inside)))),
            float(start > 0 and text[start - 1].isalnum()), float(end < len(text) and text[end].isalnum()), float(hint)]


# ---------------------------------------------------------------- boosted trees

def _fit_tree(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int):
    """A regression tree as nested (feature, cut, low, high) tuples, with Newton steps as leaves."""
    leaf = float(gradient.sum() / (weight.sum() + 1.0))
    if depth == 0 or len(x) < 4:
        return leaf
    best = (gradient.sum() ** 2 / (weight.sum() + 1.0) + 1e-6, None, None)
    for feature in range(x.shape[1]):
        values, at = np.unique(x[:, feature], return_inverse=True)
        g, w = np.cumsum(np.bincount(at, gradient))[:-1], np.cumsum(np.bincount(at, weight))[:-1]
        if len(g):
            gain = g ** 2 / (w + 1.0) + (gradient.sum() - g) ** 2 / (weight.sum() - w + 1.0)
            top = int(np.argmax(gain))
            if gain[top] > best[0]:
                best = (gain[top], feature, (values[top] + values[top + 1]) / 2)
    _, feature, cut = best
    if feature is None:
        return leaf
    low = x[:, feature] <= cut
    return (feature, cut, _fit_tree(x[low], gradient[low], weight[low], depth - 1),
            _fit_tree(x[~low], gradient[~low], weight[~low], depth - 1))


def _apply_tree(tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    feature, cut, low, high = tree
    return np.where(x[:, feature] <= cut, _apply_tree(low, x), _apply_tree(high, x))


@dataclass
class Booster:
    start: float
    trees: list
    least: float = np.inf

    def score(self, x: np.ndarray) -> np.ndarray:
        return self.start + RATE * sum((_apply_tree(t, x) for t in self.trees), np.zeros(len(x)))


def fit_booster(x: np.ndarray, truth: np.ndarray) -> Booster:
    """Boost trees on the logistic loss; the threshold comes from a random fifth of the examples, which isn't learned."""
    back = np.random.default_rng(0).permutation(len(x)) % 5 == 0
    learned, wanted = x[~back], truth[~back].astype(float)
    share = np.clip(wanted.mean(), 1e-3, 1 - 1e-3)
    model = Booster(float(np.log(share / (1 - share))), [])
    score = np.full(len(learned), model.start)
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-score))
        model.trees.append(_fit_tree(learned, wanted - chance, chance * (1 - chance), DEPTH))
        score += RATE * _apply_tree(model.trees[-1], learned)
    score, right = model.score(x[back]), truth[back]
    levels = np.unique(score[right])
    precise = [s for s in levels if right[score >= s].mean() >= PRECISION]
    model.least = max(0.0, float(min(precise))) if precise else np.inf
    return model


def train(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          training_bytes: int = TRAINING_BYTES) -> list[Booster | None]:
    """One model per kind, from a bounded sample of the documents that hold a digit or an @."""
    rows = docs.where(F.col(text_column).rlike("[0-9@]"))
    sample = training_texts(rows.withColumn("unlabelled", F.lit(0)) if "unlabelled" not in rows.columns else rows,
                            "unlabelled", training_bytes, id_column, text_column)
    return learn(text for text, _ in sample)


def learn(texts: Iterable[str]) -> list[Booster | None]:
    """One model per kind, from the patterns' spans in the texts."""
    x, kinds = [], []
    for text in texts:
        for features, kind in _examples(text):
            x.append(features)
            kinds.append(kind)
        if len(x) >= MOST_CANDIDATES:
            break
    x, kinds = np.array(x, float), np.array(kinds)
    return [fit_booster(x, kinds == k) if (kinds == k).sum() >= 10 else None for k in range(len(KINDS))]


def _examples(text: str) -> Iterator[tuple[list[float], int]]:
    """(features, kind) of the candidates that something is known about; -1 is none of the kinds."""
    spans, failed = pattern_spans(text)
    known = {(start, end): kind for start, kind, end in spans}
    phones = [(start, end) for start, kind, end in spans if kind == 3]
    broken, dialled = Spans(failed), Spans(phones)
    for start, end, features in candidates(text):
        kind = known.get((start, end), -1)
        neither = features[1] >= PHONE_DIGITS.stop and not features[LUHN]
        if kind >= 0 or not (broken.holds(start, end) and not neither or dialled.meets(start, end)):
            yield features, kind
    for start, end in phones:
        yield from _phone_forms(text[max(0, start - 20):start], text[start:end])


def _phone_forms(before: str, number: str) -> Iterator[tuple[list[float], int]]:
    """Examples of a number in its national forms, and counter-examples that end too early or too late."""
    groups = [g.start() for g in _GROUP.finditer(number)]
    forms = [number[1:]]
    for at in groups[1:2]:
        parts = _GROUP.findall(number, at)
        forms += [number[_opening(number, at):], *(mark.join(parts) for mark in "-. "), "0" + " ".join(parts)]
    for form in dict.fromkeys(forms):
        text = f"{before}{form} {number[1:]}"
        whole = len(before), len(before) + len(form)
        for start, end, features in candidates(text):
            if (start, end) == whole:
                yield features, 3
            elif start >= whole[0] and text[start:end] not in forms and (
                    start == whole[0] and end > whole[1] or features[1] not in PHONE_DIGITS):
                yield features, -1


def find_spans(text: str, models: list[Booster | None]) -> tuple[list, list]:
    """(start, kind, end) of the patterns' spans, and of all spans."""
    base, _ = pattern_spans(text)
    free = candidates(text, Spans((start, end) for start, _, end in base))
    scored = []
    while proposed := list(islice(free, SCORED)):
        x = np.array([c[2] for c in proposed])
        for kind, model in enumerate(models):
            if model is not None:
                score = model.score(x)
                scored += [(-score[i], proposed[i][0] - proposed[i][1], proposed[i][0], kind, proposed[i][1])
                           for i in np.flatnonzero(score >= model.least)]
    taken = []  # in order and free of overlaps
    for _, _, start, kind, end in sorted(scored):
        at = bisect_left(taken, (end,))
        if not at or taken[at - 1][2] <= start:
            taken.insert(at, (start, kind, end))
    return base, sorted(base + taken)


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with every span replaced by its kind in brackets."""
    out, at = [], 0
    for start, kind, end in spans:
        if end > at:
            out += [text[at:max(at, start)], f"[{KINDS[kind]}]"]
            at = end
    return "".join(out) + text[at:]


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       redacted: bool = False) -> DataFrame:
    """Find personal data in every text.

    Columns: the ID column; ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, the
    patterns' spans by kind, and ``base_sha256``, their digest; ``spans``, all
    spans as kind:start:end.  With ``redacted``, also the redacted text.
    """
    models = docs.sparkSession.sparkContext.broadcast(train(docs, id_column, text_column))
    counts = [f"n_{kind}" for kind in KINDS]
    names = ["id", *counts, "base_sha256", "spans"] + ["redacted"] * redacted

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [t or "" for t in part.column("text").to_pylist()]
                found = [find_spans(t, models.value) for t in texts]
                columns = [part.column("id")]
                columns += [pa.array([sum(s[1] == k for s in base) for base, _ in found], pa.int64())
                            for k in range(len(KINDS))]
                columns += [pa.array([hashlib.sha256(written(base).encode()).hexdigest() for base, _ in found], pa.string()),
                            pa.array([written(spans) for _, spans in found], pa.string())]
                if redacted:
                    columns.append(pa.array([redact(t, spans) for t, (_, spans) in zip(texts, found)], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = ", ".join([f"id {docs.schema[id_column].dataType.simpleString()}", *(f"{c} bigint" for c in counts),
                        *(f"{c} string" for c in names[len(KINDS) + 1:])])
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(run, schema).withColumnRenamed("id", id_column)
