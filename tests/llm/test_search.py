"""Ranked search against scores worked out for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shopstar.llm import search
from tests.llm.rows import DOC_SCHEMA, documents, made_up_text

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def plain_ranking(docs, queries, limit):
    found = {i: Counter(t) for i, text in docs if (t := plain_terms(text))}
    n_docs, n_words = len(found), sum(c.total() for c in found.values())
    df = Counter(term for c in found.values() for term in c)
    out = []
    for item, text in queries:
        scores = []
        for i, counts in found.items():
            m = 50 + 50 * counts.total() * n_docs // n_words
            shares = (
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                for t in set(plain_terms(text)) if counts[t]
            )
            scores.append((-sum(shares), i))
        best = sorted(s for s in scores if s[0] < 0)[:limit]
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return out


def corpus(rng):
    texts = [None, "", " .,;", "Über-maß ÜBER 日本 日本", "İx ſ K", "a_b a-b A\x7fb", made_up_text(rng, 30_000)]
    texts += [made_up_text(rng, rng.randint(1, 120)) + " The the" for _ in range(500)]
    return texts + texts[20:60] * 2


def questions(rng, texts):
    own = [(i, " ".join(rng.choice(texts[6:]).split()[:25]) + " the unknownword") for i in range(25)]
    return [*own, (100, None), (101, "?!"), (102, "über 日本 ix B"), (103, "nothinglikeit")]


@pytest.mark.parametrize("limit, sizes", [(50, {}), (7, {"BLOCK_DOCS": 100, "SPAN": 8, "LONG": 6}), (7, {"QUERY_ROWS": 10})])
def test_ranking_equals_that_of_all_scores(spark, monkeypatch, limit, sizes):
    rng = random.Random(8)
    texts = corpus(rng)
    queries = questions(rng, texts)
    docs = documents(spark, texts, "rank score item_id n words")
    rows = spark.createDataFrame([(*q, "x") for q in queries], "item_id long, text string, doc_id string")
    if sizes.get("QUERY_ROWS"):
        monkeypatch.setattr(search, "QUERY_ROWS", sizes["QUERY_ROWS"])
    got = sorted(tuple(r) for r in search.best_documents(docs, rows, limit).collect())
    assert got == sorted(plain_ranking(list(enumerate(texts)), queries, limit))


@pytest.mark.parametrize("span, long", [(8, 6), (16, 0), (256, 10_000)])
def test_windows_are_skipped_without_loss(monkeypatch, span, long):
    monkeypatch.setattr(search, "SPAN", span)
    monkeypatch.setattr(search, "LONG", long)
    rng = random.Random(9)
    texts = corpus(rng)
    docs = [(i, search.terms(t)) for i, t in enumerate(texts) if search.terms(t)]
    number = {t: i for i, t in enumerate(sorted({t for _, found in docs for t in found}), 1)}
    n_words = sum(len(t) for _, t in docs)
    df = Counter(t for _, found in docs for t in set(found))
    parts = [search.Block(search.index_block(*zip(*docs[at : at + 90]), number), len(docs), n_words) for at in range(0, len(docs), 90)]
    queries = questions(rng, texts)
    got = []
    for item, text in queries:
        best = search.Best(10)
        weights = {number[t]: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[t] + 1))) for t in set(search.terms(text)) if t in number}
        for part in parts:
            part.search(weights, best)
        got += [(item, rank, int(i), int(s)) for rank, (i, s) in enumerate(zip(best.ids, best.scores), 1)]
    assert got == plain_ranking(list(enumerate(texts)), queries, 10)


def test_missing_and_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "red blue", None, None, None), (5, "red", None, None, None), (5, "red", None, None, None), (6, "x y", None, None, None)], DOC_SCHEMA)
    items = spark.createDataFrame([(None, "blue"), (1, "red"), (1, "red"), (1, "blue")], "item_id long, text string")
    rows = [tuple(r)[:3] for r in search.best_documents(docs, items).orderBy("item_id", "rank").collect()]
    assert rows == [(None, 1, None), (1, 1, None), (1, 2, 5), (1, 3, 5)]
    assert search.best_documents(docs.limit(0), items).count() == 0
    assert search.best_documents(docs, items.limit(0)).count() == 0


def test_ties_go_by_id_also_across_blocks():
    best = search.Best(2)
    best.add(np.array([5, 5, 4]), np.array([9, 7, 1]))
    best.add(np.array([5, 3]), np.array([2, 0]))
    assert best.ids.tolist() == [2, 7]
