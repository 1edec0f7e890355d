"""Fill-in-the-middle training texts: a document's parts moved so that a model learns to write the middle.

Cuts fall between words, so every text needs its word count and then the place of its n-th word.
Both come from summaries of chunks. A rolling hash ends a chunk wherever the last bytes hash to a
small value, so passages that many documents share give the same chunks wherever they stand. A
chunk's summary is worked out once and then found again by the chunk's content. Summaries add up:
whether a word ends between two chunks follows from the bytes at their ends.
"""

from __future__ import annotations

import bisect
import hashlib
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.llm.words import spread

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"

WINDOW, MIN_CHUNK, SLICE = 16, 128, 1 << 18
_SMALL = np.uint64(1 << 56)
_BASE = 0x9E3779B97F4A7C15
_SPACE = frozenset(b" \t\n\v\f\r")


def _powers(base: int) -> np.ndarray:
    powers = np.full(SLICE + WINDOW, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def chunk_ends(raw: bytes) -> list[int]:
    """Where the text's chunks end: after windows whose hash is small, at least MIN_CHUNK bytes apart."""
    ends, last = [], 0
    for start in range(0, len(raw), SLICE):
        part = np.frombuffer(raw, np.uint8, min(SLICE + WINDOW - 1, len(raw) - start), start)
        if len(part) < WINDOW:
            break
        sums = np.cumsum(part * _UP[: len(part)], dtype=np.uint64)
        window = sums[WINDOW - 1 :].copy()
        window[1:] -= sums[:-WINDOW]
        found = (np.flatnonzero(window * _DOWN[: len(window)] < _SMALL) + start + WINDOW).tolist()
        at = bisect.bisect_left(found, last + MIN_CHUNK)
        while at < len(found):
            last = found[at]
            ends.append(last)
            at = bisect.bisect_left(found, last + MIN_CHUNK, at)
    if last < len(raw):
        ends.append(len(raw))
    return ends


class ChunkCounts:
    """Word ends per chunk, remembered by the chunk's content.

    A word ends at the white space after it. Memory is bounded: beyond ``limit`` bytes of chunks the
    store is emptied, which changes the speed but no result.
    """

    def __init__(self, limit: int = 64 << 20):
        self.limit, self.size = limit, 0
        self.known: dict[bytes, int] = {}

    def inner_ends(self, chunk: bytes) -> int:
        """Words that end within the chunk, at white space that isn't its first byte."""
        found = self.known.get(chunk)
        if found is None:
            found = len(chunk.split()) - (chunk[-1] not in _SPACE)
            if self.size > self.limit:
                self.known.clear()
                self.size = 0
            self.known[chunk] = found
            self.size += len(chunk) + 100
        return found


class Units:
    """The units of one text: every word with the white space before it, and white space at the end."""

    def __init__(self, raw: bytes, counts: ChunkCounts):
        self.raw, self.ends = raw, chunk_ends(raw)
        self.starts = [0, *self.ends[:-1]]
        ended = (
            counts.inner_ends(raw[a:b]) + (a > 0 and raw[a] in _SPACE and raw[a - 1] not in _SPACE)
            for a, b in zip(self.starts, self.ends)
        )
        self.ended = list(itertools.accumulate(ended))
        self.count = self.ended[-1] + 1 if raw else 0

    def end(self, n: int) -> int:
        """Byte at which the n-th unit ends, counted from 1; 0 for none."""
        if n in (0, self.count):
            return len(self.raw) if n else 0
        chunk = bisect.bisect_left(self.ended, n)
        left = n - (self.ended[chunk - 1] if chunk else 0)
        start = max(self.starts[chunk] - 1, 0)
        part = np.frombuffer(self.raw, np.uint8, self.ends[chunk] - start, start)
        space = (part == 32) | ((part >= 9) & (part <= 13))
        return start + 1 + int(np.flatnonzero(space[1:] & ~space[:-1])[left - 1])


def rearranged(doc_id: int | None, text: str | None, counts: ChunkCounts, seed: int, percent: int, suffix_first: int) -> tuple:
    """(units, form, characters of prefix, of middle, output) of one text."""
    text = text or ""
    units = Units(text.encode("utf-8", "replace"), counts)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    cut_a, cut_b, chosen, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or chosen % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return units.count, "plain", None, None, text
    first, second = sorted(units.end(cut % (units.count + 1)) for cut in (cut_a, cut_b))
    prefix, middle, suffix = (part.decode() for part in (units.raw[:first], units.raw[first:second], units.raw[second:]))
    if order % 100 < suffix_first:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return units.count, form, len(prefix), len(middle), output


_COUNTS = ChunkCounts()


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of ``docs`` (doc_id, text).

    ``percent`` of the documents, drawn by a hash of ``seed`` and doc_id, are cut at two places between
    words: ``suffix_first`` percent of these in the form spm (suffix, prefix, middle), the rest in psm.
    The others stay plain, as do empty texts and texts that hold one of the marks. n counts the units
    between which cuts can fall. A null text counts as empty, a null doc_id as an empty one in the hash.
    Repeated rows stay and get the same output; an empty table gives an empty result.
    """

    @F.pandas_udf(RESULT)
    def arrange(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [rearranged(i, t, _COUNTS, seed, percent, suffix_first) for i, t in zip(ids, texts)]
        made = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return made.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    texts = spread(docs.sparkSession, docs.select("doc_id", F.col("text").cast("string")))
    made = texts.select("doc_id", arrange(F.col("doc_id").cast("string"), "text").alias("made"))
    return made.select("doc_id", "made.*")


def restored_text(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made this output."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    psm = F.concat(parts[1], parts[3], parts[2])
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(F.concat(parts[2], parts[3], parts[1]))
