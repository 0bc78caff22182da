"""Deduplication operators against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from ledgerspark.llm import embedding_dedup, exact_dedup, simhash, suffix_dedup

WORDS = "the a whale boat sea tour guide island harbour wave gull storm rope sail north east".split()


def _text(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, nulls, empty texts, a very long text and multi-byte text."""
    rng = random.Random(4)
    texts = [_text(rng, rng.randrange(1, 90)) for _ in range(40)]
    passage = _text(rng, 14)
    texts += texts[:6] + [t + " end" for t in texts[:6]] + [None, "", "", None, "été " * 40, "été " * 60]
    texts += [f"{_text(rng, 5)} {passage} {_text(rng, 4)}" for _ in range(5)] + [_text(rng, 9000), "x" * 49, "x" * 50, "x" * 200]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return list(zip(ids, texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The extra columns have names that the operators use inside.
    return spark.createDataFrame([(i, t, "k", 7, i % 3) for i, t in rows],
                                 "doc_id bigint, text string, key string, copies int, id bigint").repartition(5)


def _components(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_exact_copies(docs, rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    want = {(i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
             hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows}
    for capacity in (exact_dedup.BUCKET_KEYS, 3):
        assert {tuple(r) for r in exact_dedup.label_copies(docs, bucket_keys=capacity).collect()} == want
    kept = exact_dedup.drop_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())


def test_directory_splits_only_full_buckets():
    histogram = {0: 9, 1: 1, 2: 1, 3: 1, 7: 2}
    assert exact_dedup.grow_directory(histogram, 3, 100) == [0]
    assert exact_dedup.grow_directory(histogram, 3, 4) == [0, 1, 2, 2, 3, 3, 3, 3]


def test_near_copies(docs, rows):
    mark = {i: simhash.fingerprint(t) & (2 ** 64 - 1) for i, t in rows}
    want = _components(list(mark), lambda a, b: (mark[a] ^ mark[b]).bit_count() <= 3)
    found = {r.doc_id: r for r in simhash.near_groups(docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == want
    assert all(r.fingerprint == f"{mark[i]:016x}" for i, r in found.items())
    kept = simhash.drop_near_copies(docs.unionByName(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_dense_groups_are_connected():
    rng = np.random.default_rng(0)
    marks = np.uint64(12345) ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64))
    keys = np.zeros(300, np.int64)
    a, b = simhash.link_within_keys(keys, marks, 3)
    assert len(a) == 299 and all(int(x).bit_count() <= 64 for x in marks[a] ^ marks[b])


def test_repeated_passages(docs, rows):
    first = {}
    for i, t in rows:
        raw = (t or "").encode()
        for p in range(len(raw) - 49):
            first[raw[p:p + 50]] = min(i, first.get(raw[p:p + 50], i))
    for r in suffix_dedup.remove_repeats(docs, texts=True).collect():
        raw = (dict(rows)[r.doc_id] or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 49):
            if first[raw[p:p + 50]] < r.doc_id:
                gone[p:p + 50] = b"\1" * 50
        assert bytes(r.kept) == bytes(x for x, g in zip(raw, gone) if not g)
        assert (r.n_bytes, r.n_removed) == (len(raw), sum(gone))
        assert r.n_spans == sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))


def test_copies_of_a_passage_are_settled_without_sorting_their_suffixes(monkeypatch):
    rng = random.Random(6)
    passage, other = _text(rng, 40).encode(), _text(rng, 40).encode()
    texts = [passage] * 50 + [other[:90] + passage[20:]]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0] + [len(t) for t in texts])
    first, last, _, key = suffix_dedup.anchor_runs(data, offsets)
    ids = np.searchsorted(offsets, first, side="right") - 1
    sorted_, sort = [], suffix_dedup.equal_suffixes
    monkeypatch.setattr(suffix_dedup, "equal_suffixes", lambda data, starts: sorted_.append(len(starts)) or sort(data, starts))
    low, high, open_low, open_high, _ = suffix_dedup._repeated_runs(data, first, last, key, ids)
    gone = {p for a, b in zip(low, high) for p in range(a, b + 1)}
    seen, expected = {}, set()
    for d, (text, begin) in enumerate(zip(texts, offsets)):
        for p in range(len(text) - 49):
            if seen.setdefault(text[p:p + 50], d) < d:
                expected.add(int(begin) + p)
    assert gone == expected
    assert sum(int(b - a) + 1 for a, b in zip(open_low, open_high)) == len(data) - 49 * len(texts) - len(gone)
    assert sum(sorted_) < 2 * len(passage)


def test_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [0.0, 1.0, 0.0]), (5, [0.0, 1.0, 0.1]), (6, [2.0]), (7, [3.0])]
    for kind in ("float", "double"):
        table = spark.createDataFrame(rows, f"vec_id bigint, embedding array<{kind}>")
        found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_vectors(table).collect()}
        assert found == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (1, 6), 7: (1, 6)}


def test_a_clean_text_stays_when_its_id_is_that_of_a_near_copy(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:-1])), (2, "something else that nobody wrote"), (3, "alone"), (3, "alone"),
            (None, "alone"), (None, "alone")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, near int")
    kept = sorted((r.doc_id or 0, r.text[:9]) for r in simhash.drop_near_copies(docs).collect())
    assert kept == [(0, "alone"), (1, "w0 w1 w2 "), (2, "something"), (3, "alone")]


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 12))
    vectors = [v.tolist() for v in np.concatenate([base, base[:9] + 0.05, base[:9] * 3, base[:5], base[:5]])]
    odd = [None, [0.0] * 12, [None] + [1.0] * 11, [float("nan")] + [1.0] * 11, [float("inf")] * 12, [1.0], [1e300] * 12]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id bigint, embedding array<double>")
    good = np.array(vectors + [[1.0] * 12])
    ids = [*range(len(vectors)), len(vectors) + 6]
    good /= np.linalg.norm(good, axis=1, keepdims=True)
    near = good @ good.T >= 0.9
    at = {i: k for k, i in enumerate(ids)}
    want = _components(ids, lambda a, b: near[at[a], at[b]])
    for r in embedding_dedup.near_vectors(table).collect():
        links = int(near[at[r.vec_id]].sum()) - 1 if r.vec_id in at else 0
        group = want.get(r.vec_id, r.vec_id)
        assert (r.n_links, r.component_id, r.kept) == (links, group, group == r.vec_id)


@pytest.mark.parametrize("hashes", [1, 2, 3, 4])
def test_near_pairs_are_found_however_many_hashes_a_key_joins(hashes):
    rng = np.random.default_rng(6)
    pairs = np.stack([np.linalg.qr(rng.normal(size=(64, 2)))[0].T for _ in range(1500)])
    near = 0.9 * pairs[:, 0] + np.sqrt(1 - 0.9 ** 2) * pairs[:, 1]
    tables = embedding_dedup.tables_needed(hashes, 64, 0.9)
    x, y = (embedding_dedup.bucket_keys(v, hashes, tables) for v in (pairs[:, 0], near))
    assert (x[:, :, None] == y[:, None, :]).any(axis=(1, 2)).mean() >= 0.99


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    for job in (exact_dedup.label_copies, exact_dedup.drop_copies, simhash.near_groups, simhash.drop_near_copies,
                suffix_dedup.remove_repeats):
        assert job(none).count() == 0
    assert embedding_dedup.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
