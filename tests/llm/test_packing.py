"""Packing: exact token spans, gapless sequences and few of them."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from shopstar.llm import packing
from shopstar.llm.words import tokenizer_file
from tests.llm.rows import DOC_SCHEMA, documents, made_up_text

ODD = [None, "", " ", "Ünïcode Straße ΑΣ ΟΔΟΣ", "it's 'S we'LL x y a\x00b", "<|endoftext|> <|startoftext|>x", "a<|endoftext|>b", "A<|EndOfText|>B Xy<|endoftext|>Zé <|endoftext", "é İx 12,345!!"]


def test_pieces_and_places(spark):
    rng = random.Random(3)
    texts = [*ODD, *(made_up_text(rng, rng.randint(1, 90)) for _ in range(60)), made_up_text(rng, 700)]
    rows = [r.asDict() for r in packing.pack_documents(documents(spark, texts, "length piece"), tokenizer_file(), 64).collect()]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted(pieces[i], key=lambda r: r["piece"])
        assert [r["start"] for r in own] == list(range(0, len(ids), 64))
        assert [r["ids_crc32"] for r in own] == [zlib.crc32(ids[s : s + 64].tobytes()) for s in range(0, len(ids), 64)]
        assert sum(r["length"] for r in own) == len(ids)
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 64
    assert len(places) <= packing.bins_needed(np.array([r["length"] for r in rows]), 64) + 1


def test_bound_never_exceeds_what_packing_needs():
    rng = np.random.default_rng(1)
    for _ in range(200):
        lengths = rng.integers(1, 101, rng.integers(1, 60))
        bins, _ = packing.best_fit_decreasing(lengths, 100)
        assert packing.bins_needed(lengths, 100) <= bins.max() + 1
    assert packing.bins_needed(np.array([60, 60, 60]), 100) == 3


def test_groups_exchange_documents(spark):
    lengths = [55, 45] * 40 + [30] * 9
    pieces = spark.createDataFrame([(i, 0, 0, n, i) for i, n in enumerate(lengths)], packing.PIECES)
    packed = packing.pack_pieces(pieces, 100, group_pieces=10)
    assert packed.count() == len(lengths)
    room = packed.groupBy("sequence_id").sum("length").collect()
    assert max(r[1] for r in room) <= 100
    alone = packing._pack(pieces, 9, 0, 100).select("sequence_id").distinct().count()
    assert len(room) <= alone


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b", None, None, None), (2**60 + 1, "a b", None, None, None)] * 2, DOC_SCHEMA)
    rows = packing.pack_documents(docs, tokenizer_file()).collect()
    assert sorted((r["doc_id"] or 0, r["offset"]) for r in rows) != [] and len(rows) == 4
    assert {r["doc_id"] for r in rows} == {None, 2**60 + 1}
    assert packing.pack_documents(docs.limit(0), tokenizer_file()).count() == 0
