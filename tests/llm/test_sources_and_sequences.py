"""Source audit, vector codes and packing against plain versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerspark.llm import bpe, packing, source_audit, vector_codes

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


def plain_audit(rows, least_documents, listed):
    """The report by its definition, term by term and pair by pair."""
    n, held, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in ((t or "", la or "", s or "") for _, t, la, s in rows):
        terms = [lower(t) for t in TERM.findall(text)]
        groups.add((lang, source))
        n[lang, source].update(terms)
        held[lang].update(set(terms))
    out = set()
    for lang, source in groups:
        kept = [t for t, d in held[lang].items() if d >= least_documents]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 5) // total for t in kept}

        own = shares(n[lang, source])
        others = {s: shares(n[lang, s]) for la, s in groups if la == lang and s != source}
        whole = shares(sum((n[lang, s] for la, s in groups if la == lang), Counter()))
        pairs = [(sum(abs(own[t] - p[t]) for t in kept), s) for s, p in others.items()]
        terms = [(own[t] - whole[t], t) for t in kept if n[lang, source][t] and own[t] > whole[t]]
        for part, values, most in (("pair", pairs, None), ("term", terms, listed)):
            for rank, (value, item) in enumerate(sorted(values, key=lambda v: (-v[0], v[1].encode()))[:most], 1):
                out.add((lang, source, part, item, value, rank))
    return out


@pytest.mark.parametrize("tile", [(4096, 512), (20, 3)])
def test_source_audit_equals_its_definition(spark, monkeypatch, tile):
    monkeypatch.setattr(source_audit, "TILE_TERMS", tile[0])
    monkeypatch.setattr(source_audit, "TILE_SOURCES", tile[1])
    rng = random.Random(1)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(120)] + ["Über", "über", "ÜBER", "日本", "don't", "x_y"]
    rows = [(i, " ".join(rng.choices(words[k * 9:k * 9 + 50], k=rng.randrange(40))), "en", f"s{k}")
            for i in range(400) for k in [rng.randrange(9)]]
    rows += [(1, None, None, None), (1, "rare", "xx", "a"), (1, "", "xx", None), (2, "wa " * 3000, "en", "s1"), (2, "7 !", "en", "Z")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, lang string, source string, term int")
    found = source_audit.audit_sources(docs.repartition(3), least_documents=8, listed_terms=5).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_audit(rows, 8, 5)
    assert source_audit.audit_sources(docs.limit(0)).count() == 0


def test_long_texts_give_the_same_terms(monkeypatch):
    monkeypatch.setattr(source_audit, "TEXT_BYTES", 5)
    text = "Abc défghij  k-l " * 20
    found = [t.decode() for terms in source_audit.terms_of(text.encode()) for t in terms]
    assert found == [lower(t) for t in TERM.findall(text)]


def plain_codes(vectors, entries=256, rounds=4):
    """Codes, errors and codebooks by their definition; ``vectors`` is sorted by ID."""
    x = np.floor(1024 * np.array(vectors, float)).astype(int)
    x = x.reshape(len(x), 4, -1)
    books = x[:entries].swapaxes(0, 1).copy()
    for last in [False] * rounds + [True]:
        distances = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        best = distances.argmin(axis=2)
        if not last:
            for part in range(4):
                for entry in set(best[:, part]):
                    books[part, entry] = x[best[:, part] == entry, part].sum(axis=0) // (best[:, part] == entry).sum()
    return ["".join(f"{e:02x}" for e in row) for row in best.tolist()], distances.min(axis=2).sum(axis=1).tolist(), books


def test_vector_codes_equal_their_definition(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    x = (centres[rng.integers(40, size=1500)] + rng.normal(size=(1500, 16)) / 20).astype(np.float32)
    x[300:800] = x[300]  # one vector holds a third of all rows
    label = [None if i % 7 == 0 else i % 3 for i in range(1500)]
    rows = [(i, v.tolist(), lab, 1) for i, (v, lab) in enumerate(zip(x, label))]
    odd = [(-1, None, 1, 1), (-2, [None] + [1.0] * 15, 1, 1), (-3, [float("nan")] * 16, 1, 1), (-4, [float("inf")] * 16, 1, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int, error int")
    found, books = vector_codes.compress(table.repartition(4))
    found = sorted(found.collect())
    codes, errors, expected = plain_codes(x)
    assert [(r.vec_id, r.code, r.error) for r in found] == list(zip(range(1500), codes, errors))
    assert np.array_equal(books, expected)
    sums = Counter()
    for lab, error in zip(label, errors):
        sums[lab] += error
    assert [r.label_error for r in found] == [sums[lab] for lab in label]


def test_vector_codes_of_few_and_odd_vectors(spark):
    schema = "vec_id bigint, embedding array<double>, label int"
    nothing, _ = vector_codes.compress(spark.createDataFrame([(1, None, 1)], schema))
    assert nothing.count() == 0 and nothing.columns == ["vec_id", "code", "error", "label_error"]
    few, books = vector_codes.compress(spark.createDataFrame([(1, [1.0, 2.0, 3.0], 1), (1, [], None), (2, [-0.5], 1)], schema))
    assert [(r.vec_id, r.error) for r in sorted(few.collect())] == [(1, 0), (1, 0), (2, 0)] and books.shape == (4, 3, 1)
    with pytest.raises(Exception, match="too large"):
        vector_codes.compress(spark.createDataFrame([(1, [1e300], 1)], schema))


def test_the_curve_visits_neighbours_in_turn():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = vector_codes.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("sizes", [[], [7], [1024], [512, 512, 1], [600] * 50, list(range(1, 1024))])
def test_packing_holds_every_item_without_padding(sizes):
    sequences = packing.pack(sizes)
    held = sorted((item, start, start + size) for s in sequences for item, start, size in s)
    for item, size in enumerate(sizes):
        cuts = [(a, b) for i, a, b in held if i == item]
        assert cuts[0][0] == 0 and cuts[-1][1] == size and all(x[1] == y[0] for x, y in zip(cuts, cuts[1:]))
    lengths = [sum(p[2] for p in s) for s in sequences]
    assert all(n & (n - 1) == 0 for n in lengths) and sum(n < 1024 for n in lengths) <= 10


def test_items_go_into_the_first_sequence_with_room():
    rng = random.Random(2)
    sizes = sorted((rng.randrange(1, 1024) for _ in range(500)), reverse=True)
    tree, room = packing.RoomTree(len(sizes), 1024), [1024] * len(sizes)
    for size in sizes:
        first = next(i for i, r in enumerate(room) if r >= size)
        assert tree.place(size) == first
        room[first] -= size


def test_packed_pieces_give_back_every_document(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["tide", "harbour", "boat", "ÿ"], k=rng.choice([1, 30, 400, 3000]))) for _ in range(150)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(500, None), (501, ""), (None, "no key"), (7, "same key")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, ids int")
    found = packing.pack_documents(docs.repartition(3), group_documents=40, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(bpe.default_vocabulary())
    expected = Counter((i, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0])) for i, t in rows)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and zlib.crc32(r.ids) == r.ids_crc32
        documents[r.doc_id, r.doc_tokens].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    pieced = Counter((i, tuple(x for _, ids in sorted(parts) for x in ids)) for (i, _), parts in documents.items())
    assert pieced == expected
    for pieces in sequences.values():
        pieces.sort()
        total = sum(size for _, size in pieces)
        assert [at for at, _ in pieces] == np.cumsum([0, *(s for _, s in pieces[:-1])]).tolist()
        assert total <= 1024 and total & (total - 1) == 0
    assert packing.pack_documents(docs.limit(0)).count() == 0
