"""Finding passwords, access keys and tokens in texts.

One pass of an Aho-Corasick automaton over a text reports where a keyword stands. A regular expression
is then tried only there, anchored at the keyword's first byte, so texts without keywords cost no more
than that pass. Tokens that carry their own checksum count only if it holds, which leaves
placeholders and chance matches out.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.words import spread

SPANS = "array<struct<kind string, start long, end long>>"

# Digits of two number systems: base 62 as code hosts write checksums, base 58 as wallets write keys.
BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = b"123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def _number(digits: bytes, alphabet: bytes) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


def crc_holds(found: re.Match) -> bool:
    """Access tokens of code hosts: the last six digits are the CRC-32 of the 30 before them."""
    return zlib.crc32(found[1]) == _number(found[2], BASE62)


def wallet_sum_holds(found: re.Match) -> bool:
    """Extended private keys of wallets: 78 bytes, then the first four of their double SHA-256."""
    value = _number(found[0], BASE58)
    if value >> 8 * 82:
        return False
    raw = value.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(raw[:78]).digest()).digest()[:4] == raw[78:]


class Kind(NamedTuple):
    """What one kind of secret looks like. ``holds`` decides on a match; a match that fails still uses up its text."""

    name: str
    keywords: list[str]
    pattern: re.Pattern
    holds: Callable[[re.Match], bool]


_HEX = "0123456789abcdef"
KINDS = [
    Kind(
        "assign", ["password", "passwd", "secret", "token", "apikey", "api_key"],
        re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        lambda found: len(found[1]) >= 6,
    ),
    Kind("access", ["AKIA"], re.compile(rb"AKIA[A-Z0-9]+"), lambda found: len(found[0]) >= 20),
    Kind("hex", ["".join(p) for p in itertools.product(_HEX, repeat=4)], re.compile(rb"[0-9a-f]+"), lambda found: len(found[0]) >= 24),
    Kind("host_token", ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"], re.compile(rb"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"), crc_holds),
    Kind("wallet_key", ["xprv"], re.compile(rb"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![0-9A-Za-z])"), wallet_sum_holds),
]


def keyword_automaton() -> ahocorasick.Automaton:
    """Lower-case keywords, each with its length and the kinds it may start."""
    starts: dict[str, list[int]] = {}
    for number, kind in enumerate(KINDS):
        for word in kind.keywords:
            starts.setdefault(word.lower(), []).append(number)
    found = ahocorasick.Automaton()
    for word, kinds in starts.items():
        found.add_word(word, (len(word), kinds))
    found.make_automaton()
    return found


def byte_spans(raw: bytes, keywords: ahocorasick.Automaton) -> Iterator[tuple[int, int, int]]:
    """(start, number of the kind, end) in bytes: per kind the leftmost matches that don't overlap.

    No keyword of a kind lies inside another of that kind, so their ends come in the order of their starts.
    """
    done = [0] * len(KINDS)
    for last, (length, kinds) in keywords.iter(raw.lower().decode("latin-1")):
        start = last + 1 - length
        for kind in kinds:
            if start >= done[kind] and (found := KINDS[kind].pattern.match(raw, start)):
                done[kind] = found.end()
                if KINDS[kind].holds(found):
                    yield start, kind, found.end()


def secret_spans(text: str | None, keywords: ahocorasick.Automaton) -> list[dict]:
    """Spans of all secrets in characters, by start and then in the order of KINDS; the end is exclusive."""
    raw = (text or "").encode("utf-8", "replace")
    spans = sorted(byte_spans(raw, keywords))
    places, at, characters = {}, 0, 0
    for place in sorted({p for start, _, end in spans for p in (start, end)}):
        characters += len(raw[at:place].decode())
        places[place], at = characters, place
    return [{"kind": KINDS[kind].name, "start": places[start], "end": places[end]} for start, kind, end in spans]


_AUTOMATON: list[ahocorasick.Automaton] = []


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) for every row of ``docs`` (doc_id, text); secrets lists (kind, start, end) in characters.

    Texts without secrets, empty and null ones get an empty list. Ids may be null or repeat: every row stays.
    An empty table gives an empty result.
    """

    @F.pandas_udf(SPANS)
    def secrets(texts: pd.Series) -> pd.Series:
        if not _AUTOMATON:
            _AUTOMATON.append(keyword_automaton())
        return pd.Series([secret_spans(text, _AUTOMATON[0]) for text in texts], dtype=object)

    texts = spread(docs.sparkSession, docs.select("doc_id", F.col("text").cast("string")))
    return texts.select("doc_id", secrets("text").alias("secrets"))
