"""Lines shared by many sites against an exact count."""

from __future__ import annotations

import random

from shopstar.llm.boilerplate import drop_widespread_lines
from tests.llm.rows import DOC_SCHEMA, documents, made_up_text


def test_only_widespread_lines_go(spark):
    rng = random.Random(5)
    sites = [f"site{i}" for i in range(40)]
    spread = {f"shared by {n}": n for n in (2, 6, 7, 8, 9, 10, 39)}
    texts = []
    for i in range(80):
        lines = [made_up_text(rng, 8), ""] + [line for line, n in spread.items() if i % 40 < n] + [made_up_text(rng, 5)]
        texts.append("\n".join(lines))
    docs = documents(spark, texts, "line_hash hashes row site first_id", sites)
    got = drop_widespread_lines(docs, 8)
    assert got.columns == [*docs.columns, "removed_lines"]
    for r in got.collect():
        gone = {line for line, n in spread.items() if n >= 8 and r["doc_id"] > 0}
        want = [line for line in texts[r["doc_id"]].split("\n") if line not in gone]
        assert r["text"] == "\n".join(want)
        assert r["removed_lines"] == len(texts[r["doc_id"]].split("\n")) - len(want)


def test_odd_rows_stay(spark):
    rows = [(i, "  banner line\r\nown " + str(i), None, f"s{i}", None) for i in range(9)]
    rows += [(None, "banner line", None, "s1", None), (20, None, None, "s2", None), (21, "", None, None, None), (22, "banner line", None, None, None)]
    rows += [rows[3]]
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    got = sorted(((-1 if r["doc_id"] is None else r["doc_id"], r["text"], r["removed_lines"]) for r in drop_widespread_lines(docs, 8).collect()), key=str)
    want = [(0, "  banner line\r\nown 0", 0), *((i, f"own {i}", 1) for i in range(1, 9)), (3, "own 3", 1)]
    want += [(-1, "banner line", 0), (20, None, 0), (21, "", 0), (22, "", 1)]
    assert got == sorted(want, key=str)
    assert drop_widespread_lines(docs.limit(0)).count() == 0
    again = drop_widespread_lines(drop_widespread_lines(docs, 8), 8)
    assert again.columns == [*docs.columns, "removed_lines"]
    assert {r["removed_lines"] for r in again.collect()} == {0}
