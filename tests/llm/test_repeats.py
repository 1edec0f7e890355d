"""Shared passages against a comparison of all word windows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from shopstar.llm import repeats
from tests.llm.rows import DOC_SCHEMA, documents, made_up_text


def covered(texts, n):
    """Words of each document that lie in a run of n words which another document has too."""
    where, out = defaultdict(set), defaultdict(set)
    split = [(t or "").lower().split() for t in texts]
    for i, w in enumerate(split):
        for a in range(len(w) - n + 1):
            where[tuple(w[a : a + n])].add((i, a))
    for places in where.values():
        if len({i for i, _ in places}) > 1:
            for i, a in places:
                out[i] |= set(range(a, a + n))
    return out


@pytest.mark.parametrize("partitions", ["1", "40"])
def test_finds_exactly_the_shared_passages(spark, partitions):
    rng = random.Random(6)
    shared = [made_up_text(rng, n) for n in (49, 50, 51, 80, 300)]
    texts = [made_up_text(rng, rng.randint(0, 150)) for _ in range(40)]
    for i, passage in enumerate(shared * 4):
        texts.append(f"{made_up_text(rng, i)} {passage} {made_up_text(rng, 2 * i)}")
    copy = texts[-1]
    texts += [copy, copy.upper(), copy.replace(" be ", " x "), "la " * 70, "la " * 90 + "end", shared[3], None, "", "ab cd " * 200]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = repeats.repeated_passages(documents(spark, texts, "key at start edge")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    got = defaultdict(set)
    for r in rows:
        assert r["other_id"] != r["doc_id"] and r["n_words"] >= 50
        got[r["doc_id"]] |= set(range(r["start_word"], r["start_word"] + r["n_words"]))
    assert got == covered(texts, 50)


def test_own_words_before_a_common_notice(spark):
    rng = random.Random(8)
    notice = made_up_text(rng, 40)
    own = [made_up_text(rng, 20) for _ in range(20)]
    texts = [f"{made_up_text(rng, 30)} {notice} {made_up_text(rng, 5)}" for _ in range(100)]
    texts += [f"{made_up_text(rng, 6)} open{i} {own[i % 20]} {notice} close{i} {made_up_text(rng, 9)}" for i in range(60)]
    got = {tuple(r) for r in repeats.repeated_passages(documents(spark, texts)).collect()}
    assert got == {(100 + i, 7, 60, 100 + i % 20 + 20 * (i < 20)) for i in range(60)}


def test_every_stretch_keeps_a_suffix():
    hashes = np.random.default_rng(1).integers(0, 2**64, 3_000, dtype=np.uint64)
    at, _ = repeats.chosen_suffixes(hashes, 50)
    assert max(np.diff(np.concatenate([[-1], at, [3_000 - repeats.RUN + 1]]))) <= 43 and len(at) < 200
    assert len(repeats.chosen_suffixes(hashes[:49], 50)[0]) == 0 and len(repeats.chosen_suffixes(hashes[:50], 50)[0]) == 1


def test_odd_rows(spark):
    text = made_up_text(random.Random(1), 60)
    rows = [(1, text, None, None, None), (1, text, None, None, None), (None, text, None, None, None)]
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    assert repeats.repeated_passages(docs).count() == 0
    assert repeats.repeated_passages(docs.limit(0)).count() == 0
