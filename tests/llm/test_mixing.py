"""Source weights against the closed form, and the mixed order's budgets and balance."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from shopstar.llm.mixing import exponent, mix_sources
from tests.llm.rows import DOC_SCHEMA, documents


def test_exponent_meets_its_target(spark):
    shares = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "share double")
    assert exponent(shares, max_repeat=2.0) == pytest.approx(1 - math.log(2) / math.log(7), abs=1e-7)
    assert exponent(shares, max_repeat=100.0) == 0.0
    a = exponent(shares, target_entropy=1.0)
    z = sum(p**a for p in (0.7, 0.2, 0.1))
    assert -sum(p**a / z * math.log(p**a / z) for p in (0.7, 0.2, 0.1)) == pytest.approx(1.0, abs=1e-6)
    assert exponent(shares, target_entropy=0.1) == 1.0
    assert exponent(shares, target_entropy=9.0) == 0.0


@pytest.mark.parametrize("block_tokens", [10_000_000, 50])
def test_budgets_and_order(spark, block_tokens):
    sources = ["big"] * 8 + ["small"] * 2
    docs = documents(spark, ["five words in each text"] * 1000, "tokens place block", sources)
    got = mix_sources(docs, max_repeat=2.5, block_tokens=block_tokens)
    assert got.columns == [*docs.columns, "mix_epoch", "mix_position"]
    rows = sorted(got.collect(), key=lambda r: r["mix_position"])
    read = defaultdict(Counter)
    for r in rows:
        read[r["source"]][r["doc_id"]] += 1
    assert len(read["big"]) == 800 and set(read["big"].values()) == {1}
    assert len(read["small"]) == 200 and set(read["small"].values()) == {2, 3}
    assert abs(sum(read["small"].values()) - 500) <= 1
    for part in (rows[:300], rows[500:800]):
        assert sum(r["source"] == "small" for r in part) / 300 == pytest.approx(500 / 1300, abs=0.09)


def test_odd_rows(spark):
    rows = [(1, "a b", None, "x", None), (1, "a b", None, "x", None), (None, None, None, None, None), (3, "", None, "", None)]
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    first = [r for r in mix_sources(docs).collect() if r["mix_epoch"] == 0]
    assert Counter(r["doc_id"] for r in first) == {1: 2, None: 1, 3: 1}
    assert mix_sources(docs.limit(0)).count() == 0
    twice = mix_sources(mix_sources(docs))
    assert twice.columns == [*docs.columns, "mix_epoch", "mix_position"] and twice.count() >= 4
