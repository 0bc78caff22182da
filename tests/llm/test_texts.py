"""Mixing, tokenising and classifying small made-up texts, odd ones among them."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerspark.llm import bpe, language_id, mixing, pii, quality, token_shards

# Made-up texts that are hard to split: mixed white space, special-token text, several scripts.
ODD = [None, "", "  ", "a  b", "x    y", "<|endoftext|>", "q <|endoftext|>  r  ", "don't  we'll\r\n\r\n  ok\t\tgo  ",
       "日本語 テキスト 。", "\x1c \x1c  a", "\U0001f642 \U0001f642", "a" * 3000 + " " * 500 + "x"]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(ODD)], "doc_id bigint, text string, ids string, n int")


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(bpe.default_vocabulary())
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in ODD]
    return ids, [tokenizer.decode(i, skip_special_tokens=False) for i in ids]


@pytest.mark.parametrize("table_words", [1 << 18, 2])
def test_round_trip_equals_the_tokenizers_library(texts, expected, table_words):
    rows = sorted(bpe.round_trip(texts, texts=True, table_words=table_words).collect(), key=lambda r: r.doc_id)
    assert [r.ids for r in rows] == expected[0]
    assert [r.decoded for r in rows] == expected[1]
    assert bpe.round_trip(texts.limit(0)).count() == 0


def test_shards_give_back_every_document(spark, texts, expected):
    shards = token_shards.write_shards(texts.repartition(4), bucket_keys=5)
    wanted = texts.select("doc_id").unionByName(spark.createDataFrame([(-5,), (10 ** 9,), (None,)], "doc_id bigint"))
    rows = sorted(token_shards.read_ids(shards, wanted).collect(), key=lambda r: r.doc_id)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [[*i, 0] for i in expected[0]]
    assert [r.start for r in rows] == np.cumsum([0, *(len(i) + 1 for i in expected[0][:-1])]).tolist()
    empty = token_shards.write_shards(texts.limit(0))
    assert token_shards.read_ids(empty, texts).count() == 0


def test_shards_give_back_documents_that_share_or_lack_a_key(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "c"), (1, "d"), (1, "e f g"), (2, None)], "doc_id bigint, text string")
    shards = token_shards.write_shards(docs)
    rows = token_shards.read_all(shards).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 2), (0, 3), (1, 2), (1, 4), (2, 1)]
    assert sum(r.n_tokens for r in rows) == max(r.start + r.n_tokens for r in rows) and len({r.start for r in rows}) == 5
    assert token_shards.read_ids(shards, docs).count() == 2


def test_perfect_hash_has_no_gap():
    h1, h2 = np.random.default_rng(0).integers(-2 ** 63, 2 ** 63 - 1, (2, 5000))
    levels = token_shards.perfect_hash(h1, h2)
    assert sorted(token_shards.find_slots(levels, h1, h2)) == list(range(5000))


def test_mix_meets_its_targets(spark):
    rng = random.Random(0)
    rows = [(i, " ".join(["w"] * rng.randrange(0, 40)), rng.choice(["a", "a", "a", "b", "c", "d", None]), 1) for i in range(3000)]
    docs = spark.createDataFrame(rows + [(3000, None, "e", 1)], "doc_id bigint, text string, source string, size int")
    found = mixing.mix_sizes(docs).toPandas().set_index("doc_id")
    source = {r[0]: r[2] or "~" for r in rows} | {3000: "e"}
    sums = found.groupby(source).agg({"size": "sum", "target": "first", "taken": "sum"})
    # Targets by repeated sharing: a source stops at twice its size, the rest goes to the others by weight.
    weight = dict(zip(["a", "b", "c", "d", "e", "~"], [5, 2, 1, 5, 2, 1]))
    want, left = {}, 1.5 * sums["size"].sum()
    open_ = set(weight)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if 2 * sums["size"][s] <= level * weight[s]}
        for s in full or open_:
            want[s] = 2 * sums["size"][s] if full else level * weight[s]
        left -= sum(want[s] for s in full)
        open_ = open_ - full if full else set()
    assert all(abs(sums["target"][s] - want[s]) < 1e-6 for s in weight)
    assert (abs(sums["taken"] - sums["target"]) <= 0.02 * sums["target"] + 1).all()
    assert (found["taken"] <= 2 * found["size"]).all()
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == found["copies"].sum()
    assert mixing.mix(docs.limit(0)).count() == 0 == mixing.mix_sizes(docs.limit(0)).count()


def _speech(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n))


def test_languages_are_told_apart_on_held_out_documents(spark):
    rng = random.Random(1)
    tongues = {"x": ["ka", "to", "mi", "ru"], "y": ["str", "ung", "ach", "ein"], "z": ["éa", "oux", "que", "lè"]}
    rows = [(i, _speech(rng, tongues[t], rng.randrange(5, 60)), t) for i, t in enumerate(rng.choices("xyz", k=400))]
    rows += [(400, None, "x"), (401, "123 !?", "y"), (402, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify(docs).collect()}
    held = [i for i, _, _ in rows[:400] if found[i].held_out]
    assert len(held) > 50 and sum(found[i].lang_pred == rows[i][2] for i in held) >= 0.97 * len(held)
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in (400, 401, 402))
    kept = language_id.drop_unidentified(docs)
    assert kept.columns == docs.columns and 390 <= kept.count() <= 400
    assert language_id.identify(docs.limit(0)).count() == 0


def test_no_text_is_dropped_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b", None), (2, "été", None), (3, "12", None), (4, None, None)],
                                 "doc_id bigint, text string, lang string")
    assert sorted(r.doc_id for r in language_id.drop_unidentified(docs).collect()) == [1, 2]


def test_rare_languages_are_learned_from_a_bounded_sample(spark):
    rng = random.Random(7)
    tongues = {"x": ["ka", "to", "mi", "ru"], "y": ["str", "ung", "ach", "ein"], "z": ["éa", "oux", "que", "lè"]}
    rows = [(i, _speech(rng, tongues[t], 60), t) for i, t in enumerate(["x", "y"] * 3000 + ["z"] * 30)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.train(docs, training_bytes=100_000)
    assert model.languages == ["x", "y", "z"]
    found = docs.where("lang = 'z'").select(language_id.predict(docs.text, model).alias("found")).select("found.*").collect()
    assert sum(r.lang_pred == "z" and not r.rejected for r in found) >= 29


def test_quality_grades_follow_the_ratings(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        grade = rng.choice([0, 1, 2, 2])
        words = _speech(rng, ["ka", "to", "mi", "ru"], 40).split()
        # Made up: rude words mark the lowest grade, symbols the middle one.
        words = words + ["vilewort"] * 2 if grade == 0 else [w + "%%" for w in words] if grade == 1 else words
        rows.append((i, " ".join(words), grade))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(600, None)], "doc_id bigint, text string")
    ratings = spark.createDataFrame([(i, g) for i, _, g in rows[:400]], "doc_id bigint, grade int")
    found = {r.doc_id: r for r in quality.grade_documents(docs, ratings).collect()}
    right = [found[i].kept == (g == 2) for i, _, g in rows[400:]]
    assert len(found) == 601 and sum(right) >= 0.95 * len(right)
    assert all(r.kept for r in quality.grade_documents(docs, ratings.limit(0)).collect())


def test_personal_data_spans(spark):
    # Made-up addresses and numbers.
    rng = random.Random(3)
    phone = lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    rows = [(i, f"words {phone()} more jo.{i}@mail.example.com and {rng.randrange(1, 255)}.2.3.4 or {i} of 2024-01-{i % 28 + 1:02}")
            for i in range(200)]
    rows += [(900, None), (901, f"call {phone()} {phone()[1:]} now"), (902, "a@b.c%x@d.e 1.2.3.256 +12"), (903, "4111 1111 1111 1111")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r for r in pii.find_personal_data(docs, redacted=True).collect()}
    assert all((found[i].n_email, found[i].n_ip, found[i].n_card, found[i].n_phone) == (1, 1, 0, 1) for i in range(200))
    assert found[0].redacted.startswith("words [phone] more [email] and [ip] or 0 of 2024")
    assert found[900].spans == ""
    assert found[901].n_phone == 0 and found[901].spans.startswith("phone:5:22")
    assert found[902].spans == "email:0:5,email:5:11"
    assert found[903].n_card == 1


@pytest.mark.parametrize("form, alone", [("+1 ({}) 555-{}", "({}) 555-{}"), ("+33 {:.1} 12 34 {:.2} 78", "0{:.1} 12 34 {:.2} 78")])
def test_phone_numbers_in_national_form(form, alone):
    # Made-up numbers.
    rng = random.Random(5)
    parts = [(str(rng.randrange(200, 999)), str(rng.randrange(1000, 9999))) for _ in range(120)]
    models = pii.learn(f"words {form.format(*p)} more, {i} of 2024-01-{i % 28 + 1:02}" for i, p in enumerate(parts))
    redacted = lambda text: pii.redact(text, pii.find_spans(text, models)[1])
    assert all(redacted(alone.format(*p)) == "[phone]" for p in parts)
    assert redacted(f"call {alone.format('555', '4567')} now") == "call [phone] now"
    assert redacted("on 2024-01-05 10:22 we met 12 of 345") == "on 2024-01-05 10:22 we met 12 of 345"


def test_numbers_of_many_digit_groups_are_proposed():
    # A made-up number.
    text = "01 23 45 67 89 01"
    assert (0, len(text)) in {c[:2] for c in pii.candidates(text)}


def test_personal_data_in_tables_with_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "no numbers here", 1), (3, "", 1)], "doc_id bigint, text string, spans int")
    assert [(r.doc_id, r.spans) for r in sorted(pii.find_personal_data(docs).collect())] == [(1, ""), (2, ""), (3, "")]
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_personal_data_in_very_long_texts():
    # Made-up addresses beside runs that would take hours if every start were tried.
    models = pii.learn(f"call +1 555 555 {i:04} or 10.0.0.{i % 250} on 2024-01-{i % 28 + 1:02}" for i in range(200))
    run = "a" * 1_000_000
    base, spans = pii.find_spans(f"{run} x@y.org {run}@ {run}", models)
    assert base == spans == [(1_000_001, 0, 1_000_008)]
    assert len(pii.find_spans("10.0.0.1, " * 20_000, models)[0]) == 20_000
