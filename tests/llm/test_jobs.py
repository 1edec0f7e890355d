"""The corpus jobs over whole tables: splits, limits and digests worked out again by plain code."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from shopstar.llm import jobs
from tests.llm.test_infilling import plain
from tests.llm.test_search import plain_ranking
from tests.llm.test_secret_scan import expected


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_dir

    return data_dir(request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


def test_secrets(spark, folder, texts):
    want = []
    for doc_id, text in texts:
        spans = expected(text)
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(s[0] == kind for s in spans) for kind in ("assign", "access", "hex")]
        want.append((doc_id, *counts, sha(listed), listed))
    got = jobs.secrets_in_documents(spark, folder)
    assert got.columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    assert in_order(got.collect()) == in_order(want)


def test_ranked_documents(spark, folder, texts):
    if len({i for i, _ in texts}) < len(texts):
        pytest.skip("the plain ranking needs distinct ids")
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    got = jobs.ranked_documents(spark, folder)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert in_order(got.collect()) == in_order(plain_ranking(texts, items, 50))


def test_infilled_documents(spark, folder, texts):
    want = []
    for doc_id, text in texts:
        n, form, prefix, middle, output = plain(doc_id, text)
        want.append((doc_id, n, form, prefix, middle, sha(output), sha(text or "")))
    got = jobs.infilled_documents(spark, folder)
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert in_order(got.collect()) == in_order(want)


def test_quality_scores_hold_out_a_quarter(spark, folder, texts):
    rows = jobs.quality_scores(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(i for i, _ in texts)
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.7)


def test_neighbours_of_every_twentieth_vector(spark, folder):
    ids = {r[0] for r in spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding IS NOT NULL").select("vec_id").collect()}
    rows = jobs.nearest_neighbours(spark, folder).collect()
    assert {r["query_id"] for r in rows} <= {i for i in ids if i % 20 == 0}
    assert all(r["vec_id"] != r["query_id"] and 1 <= r["rank"] <= 20 for r in rows)
