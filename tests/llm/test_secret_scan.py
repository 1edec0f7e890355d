"""Secret spans against plain patterns. All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

from shopstar.llm import secret_scan
from tests.llm.rows import DOC_SCHEMA, documents, made_up_text

PLAIN = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 1, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}


def digits(value: int, alphabet: bytes, width: int) -> str:
    out = ""
    for _ in range(width):
        value, digit = divmod(value, len(alphabet))
        out = chr(alphabet[digit]) + out
    return out


def host_token(rng: random.Random, start: str) -> str:
    body = "".join(rng.choices(secret_scan.BASE62.decode(), k=30))
    return f"{start}_{body}{digits(zlib.crc32(body.encode()), secret_scan.BASE62, 6)}"


def wallet_key(seed: int) -> str:
    raw = bytes.fromhex("0488ade4") + random.Random(seed).randbytes(74)
    total = hashlib.sha256(hashlib.sha256(raw).digest()).digest()[:4]
    return digits(int.from_bytes(raw + total, "big"), secret_scan.BASE58, 111)


def expected(text):
    found = []
    for place, (kind, (pattern, group, least)) in enumerate(PLAIN.items()):
        found += [(m.start(), place, kind, m.end()) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def mixed_texts(n: int) -> list[str]:
    parts = [
        "password", "PassWd", "secret", "secretoken", "API_KEY", "apikey", "toKen", "ſecret", "=", ":", " ", "  ", '"', "'", "abc", "a1b2c3",
        "AKIA", "akia", "AKIA" + "Q7" * 9, "AB" * 12, "ab" * 12, "0f" * 13, "é", "日本", "x" * 9, "\n", "g", "F", "token=token=abcdef",
    ]
    rng = random.Random(5)
    return ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(n)]


def test_spans_equal_those_of_plain_patterns(spark):
    texts = [None, "", " ", *mixed_texts(1_500), made_up_text(random.Random(1), 50_000) + " token: abc123" + "é" * 10 + "0a" * 40_000]
    rows = {r["doc_id"]: r["secrets"] for r in secret_scan.find_secrets(documents(spark, texts, "secrets kind start")).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(s) for s in rows[i]] == expected(text), text


def test_tokens_count_only_with_a_right_checksum():
    rng, keywords = random.Random(2), secret_scan.keyword_automaton()
    for start in ("ghp", "ghs", "npm"):
        good = host_token(rng, start)
        wrong = good[:-1] + ("A" if good[-1] != "A" else "B")
        text = f"Straße {good}, {wrong} {good}x"
        spans = [s for s in secret_scan.secret_spans(text, keywords) if s["kind"] == "host_token"]
        assert [text[s["start"] : s["end"]] for s in spans] == [good]
    key = wallet_key(3)
    wrong = key[:50] + ("2" if key[50] != "2" else "3") + key[51:]
    spans = secret_scan.secret_spans(f"{wrong} é {key}", keywords)
    assert key.startswith("xprv") and [(s["kind"], s["start"], s["end"]) for s in spans] == [("wallet_key", 114, 225)]


def test_missing_and_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "token=abcdef", None, None, None), (4, None, None, None, None)] * 2, DOC_SCHEMA)
    rows = secret_scan.find_secrets(docs).collect()
    assert sorted((r["doc_id"] or 0, len(r["secrets"])) for r in rows) == [(0, 1), (0, 1), (4, 0), (4, 0)]
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0
