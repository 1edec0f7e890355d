"""Fill-in-the-middle texts against a plain pattern match over characters."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from shopstar.llm import infilling
from tests.llm.rows import DOC_SCHEMA, documents, made_up_text

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SHARED = made_up_text(random.Random(0), 900)


def odd_texts():
    rng = random.Random(4)
    texts = [None, "", " ", "\n\t ", "a", " a", "a ", "é　ü \x0b x\x1cy", "a <P> b", "<<S", "<S> x", "tail <", "x" * 9_000, " " * 9_000]
    texts += [made_up_text(rng, rng.randint(1, 60)) for _ in range(60)]
    texts += [made_up_text(rng, 5) + " " + SHARED + sep for sep in ("", " ", "\n\n", " ß")] * 4
    return [*texts, " \n ".join(["日本 語x"] * 40_000)]


def plain(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    h = [int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or h[2] % 100 >= 50 or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_and_restored_texts(spark):
    texts = odd_texts()
    made = infilling.fill_in_middle(documents(spark, texts, "n form output made"))
    made = made.withColumn("restored", infilling.restored_text(made["output"], made["form"]))
    rows = {r["doc_id"]: r for r in made.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert tuple(rows[i])[1:6] == plain(i, text)
        assert rows[i]["restored"] == (text or "")
    assert {r["form"] for r in rows.values()} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_every_cut_is_found_through_chunks(limit):
    counts = infilling.ChunkCounts(limit)
    for text in odd_texts()[:-1]:
        raw = (text or "").encode()
        units, ends = infilling.Units(raw, counts), [0]
        for unit in UNIT.findall(text or ""):
            ends.append(ends[-1] + len(unit.encode()))
        assert [units.end(n) for n in range(units.count + 1)] == ends


def test_shared_passages_give_shared_chunks(monkeypatch):
    def chunks(text):
        ends = infilling.chunk_ends(text)
        return [text[a:b] for a, b in zip([0, *ends], ends)]

    a, b = (start + SHARED.encode() for start in (b"one ", b"another start, "))
    whole = chunks(b)
    assert b"".join(whole) == b
    assert len(set(chunks(a)) & set(whole)) >= len(whole) - 3
    monkeypatch.setattr(infilling, "SLICE", 1_000)
    assert chunks(b) == whole


def test_missing_and_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d", None, None, None), (2**60 + 1, "a b", None, None, None)] * 2, DOC_SCHEMA)
    rows = infilling.fill_in_middle(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n"]) for r in rows) == [(0, 4), (0, 4), (2**60 + 1, 2), (2**60 + 1, 2)]
    assert tuple(next(r for r in rows if r["doc_id"]))[1:] == plain(2**60 + 1, "a b")
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0
