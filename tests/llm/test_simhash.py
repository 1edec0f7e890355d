"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from shopstar.llm import simhash
from tests.llm.rows import DOC_SCHEMA, documents, made_up_text


def plain_fingerprint(text):
    found = (text or "").encode().lower().split()
    runs = [b" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes, distance):
    group = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j in range(i):
            if (int(a) ^ int(codes[j])).bit_count() <= distance and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def clustered_codes(seed, n):
    rng = np.random.default_rng(seed)
    codes = list(rng.integers(0, 2**63, n // 3, dtype=np.uint64))
    while len(codes) < n:
        flips = rng.choice(64, rng.integers(1, 6), replace=False)
        codes.append(codes[rng.integers(len(codes))] ^ np.uint64(sum(1 << int(b) for b in flips)))
    return np.unique(np.array(codes, np.uint64))


def test_fingerprint_of_plain_and_odd_texts():
    rng = random.Random(1)
    for text in [None, "", " \n\t", "One", "one TWO", "a b c", "ÄÖ ü x  y", made_up_text(rng, 500)]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("seed", range(3))
def test_index_finds_every_link(seed):
    codes = clustered_codes(seed, 900)
    np.random.default_rng(seed).shuffle(codes)
    first = simhash.link_codes(codes, 3)
    found, want = {}, {}
    for i, (a, b) in enumerate(zip(first, plain_groups(codes, 3))):
        found.setdefault(a, set()).add(i)
        want.setdefault(b, set()).add(i)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, want.values()))


@pytest.mark.parametrize("group_rows", [100_000, 20])
def test_groups_are_whole_also_when_split(spark, group_rows):
    codes = clustered_codes(7, 400)
    df = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long")
    got = {r["code"]: r["component"] for r in simhash.fingerprint_groups(df, 3, group_rows).collect()}
    groups = plain_groups(codes, 3)
    signed = codes.view(np.int64)
    for g in set(groups):
        members = [int(signed[i]) for i, x in enumerate(groups) if x == g]
        assert {got.get(m, m) for m in members} == {min(members)}


def test_components_of_copies_and_odd_rows(spark):
    rng = random.Random(2)
    texts = [made_up_text(rng, 120) for _ in range(12)]
    texts += [texts[3], texts[3].upper(), texts[5].replace("an", "ax", 1), None, "", "   "]
    docs = documents(spark, texts, "code component id")
    got = {r["doc_id"]: r for r in simhash.simhash_components(docs).collect()}
    codes = [plain_fingerprint(t) for t in texts]
    assert [int(got[i]["fingerprint"], 16) for i in range(len(texts))] == codes
    assert [got[i]["component_id"] for i in range(len(texts))] == plain_groups(codes, 3)
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(plain_groups(codes, 3))


def test_missing_and_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d", None, None, None), (4, "a b c d", None, None, None)] * 2, DOC_SCHEMA)
    assert {(r["doc_id"], r["component_id"]) for r in simhash.simhash_components(docs).collect()} == {(None, 4), (4, 4)}
    assert simhash.drop_near_copies(docs).count() == 3
    assert simhash.simhash_components(docs.limit(0)).count() == 0
