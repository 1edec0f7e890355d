"""Language-model scores: exact word counts, context that matters, and better than counting alone."""

from __future__ import annotations

import itertools
import math
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstar.llm import attention, language_model
from shopstar.llm.words import WordEncoder, tokenizer_file
from tests.llm.rows import documents, made_up_text


def test_scores_of_all_texts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(language_model, "TRAINER_SYMBOLS", 30_000)
    rng = random.Random(4)
    song = made_up_text(rng, 60).split()
    texts = [" ".join((song * 5)[i % 60 : i % 60 + rng.randint(1, 200)]) for i in range(150)] + [None, "", " ", "Only\x00 ONCE ü x  ", made_up_text(rng, 9_000)]
    docs = documents(spark, texts, "chunk word n")
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 > 0, tokenizer_file()).collect()}
    split = [(t or "").encode().lower().split() + [None] for t in texts]
    counts = Counter(w for i, t in enumerate(split) if i % 5 for w in t)
    total, floor = sum(counts.values()), 0.1 * (len(counts) + 1)
    for i, t in enumerate(split):
        assert (got[i]["n_tokens"], got[i]["train_tokens"]) == (len(t), total)
        assert got[i]["n_known"] == sum(counts[w] > 0 for w in t)
        want = sum(math.log10((counts[w] + 0.1) / (total + floor)) for w in t)
        assert abs(got[i]["base_score"] - want) < 1e-6 * len(t)
        assert got[i]["score"] < 0
    held_out = [got[i] for i in range(0, 150, 5)]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert language_model.score_texts(docs.limit(0), F.lit(True), tokenizer_file()).count() == 0


def _shuffle_files(spark) -> set[str]:
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {f for folder in folders for _, _, files in os.walk(folder) for f in files if f.startswith("shuffle_")}


def test_learning_leaves_no_shuffle_files(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TRAINER_SYMBOLS", 2_000)
    rng = random.Random(8)
    docs = documents(spark, [made_up_text(rng, 100) for _ in range(40)])
    before = _shuffle_files(spark)
    scored = language_model.score_texts(docs, F.lit(True), tokenizer_file())
    until = time.time() + 20
    while (left := _shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.2)
    assert not left
    assert scored.count() == 40


def test_training_reads_whole_texts(spark):
    rng = random.Random(6)
    texts = [made_up_text(rng, n) for n in (1, 64, 65, 700, 1_500)] + ["", made_up_text(rng, 300)]
    with open(tokenizer_file(), encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    docs = documents(spark, texts).selectExpr("doc_id", "text", "int(doc_id < 6) AS training")
    got = [b""] * len(texts)
    for r in language_model.training_runs(docs, vocabulary).orderBy("doc_id", "at").collect():
        got[r["doc_id"]] += r["run"]
    want = [np.frombuffer(ids, "<u4").tolist() for ids in WordEncoder(vocabulary.value).encode(texts[:6])]
    assert [(np.frombuffer(runs, "<u4") // 2).tolist() for runs in got] == [*([*ids, language_model.TEXT_END] for ids in want), []]


def test_every_symbol_of_the_training_texts_has_its_place(spark):
    symbols = np.arange(0, 6_000, 3)
    runs = [(i, 0, np.random.default_rng(i).permutation(symbols).astype("<u4").tobytes()) for i in range(3)]
    model = language_model.LanguageModel(spark.createDataFrame(runs, "doc_id long, at long, run binary"))
    place = model.places(symbols)
    assert len(set(place)) == len(symbols) and attention.RARE not in place and place.max() < model.side**2
    assert ((place < model.start_classes * model.side) == (symbols % 2 == 0)).all()
    assert (model.places(np.array([1, 5_999, 90_000])) == attention.RARE).all()


@pytest.fixture(scope="module")
def toy_model(spark):
    """Learned from made-up texts of three first and two further symbols, ten words each."""
    rng, runs = np.random.default_rng(5), []
    for i in range(300):
        found = [s for _ in range(10) for s in (rng.integers(3) * 2, *(rng.integers(2, size=rng.integers(3)) * 2 + 1))]
        runs.append((i, 0, np.array([*found, 2 * language_model.TEXT_END], "<u4").tobytes()))
    return language_model.LanguageModel(spark.createDataFrame(runs, "doc_id long, at long, run binary"))


@pytest.mark.parametrize("before", [[], [(0,), (2, 1, 3)], [(4, 9), (8,)], [(0, 1)] * 10])
def test_all_next_words_and_the_end_add_up_to_one(toy_model, before):
    unseen = 10**6
    further = [(), *((a,) for a in (1, 3)), *((a, b) for a in (1, 3) for b in (1, 3)), *itertools.product((1, 3), repeat=3), *itertools.product((1, 3), repeat=4)]
    ways = [(first, *more) for first in (0, 2, 4) for more in further] + [(2 * language_model.TEXT_END,)]
    total = 0
    for word in ways:
        text = [*before, word] if word == ways[-1] else [*before, word, (2 * language_model.TEXT_END,)]
        places = toy_model.places(np.array([s for w in text for s in w]))
        total += np.exp(toy_model.spellings([places], np.array([len(w) for w in text]))[len(before)])
    rare = toy_model.places(np.array([unseen, 2 * language_model.TEXT_END]))
    rare_share = np.exp(toy_model.spellings([rare], np.array([1, 1]))[0])
    assert 0.93 < total < 1.0001 and rare_share < 1e-4


def test_text_ends_are_learned(toy_model):
    end, word = 2 * language_model.TEXT_END, [0]
    lengths = np.ones(11, int)
    at_ten = toy_model.spellings([toy_model.places(np.array([*word * 10, end]))], lengths)[-1]
    assert at_ten > np.log(0.02)


def test_texts_score_the_same_alone_and_together(toy_model):
    rng = np.random.default_rng(2)
    texts = [[tuple([rng.integers(3) * 2, *(rng.integers(3, size=rng.integers(3)) * 2 + 1)]) for _ in range(n)] + [(2 * language_model.TEXT_END,)] for n in (0, 1, 5, 40, 900)]
    places = [toy_model.places(np.array([s for w in t for s in w])) for t in texts]
    lengths = [np.array([len(w) for w in t]) for t in texts]
    together = toy_model.spellings(places, np.concatenate(lengths))
    alone = np.concatenate([toy_model.spellings([p], n) for p, n in zip(places, lengths)])
    assert np.allclose(together, alone, atol=1e-4)


def test_probabilities_sum_to_one_and_see_only_the_past():
    w, rng = attention.new_weights(1), np.random.default_rng(1)
    text = rng.integers(1, attention.SYMBOLS, 40)
    ways = [np.append(text[:20], s) for s in range(attention.SYMBOLS)]
    inputs, targets, opens, real = attention.blocks(ways)
    got = attention.log_probabilities(w, inputs, targets, opens)[real].reshape(-1, 21)
    assert abs(np.exp(got[:, 20]).sum() - 1) < 1e-3
    assert np.allclose(got[:, :20], got[0, :20], atol=1e-4)
    changed = text.copy()
    changed[5] += 1 if changed[5] < 9 else -1
    a, b = (attention.log_probabilities(w, *attention.blocks([t])[:3])[:40] for t in (text, changed))
    assert np.allclose(a[:5], b[:5]) and not np.allclose(a[6:16], b[6:16])
