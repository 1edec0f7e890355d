"""Words and subword ids of texts, for use inside Python tasks."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.session import ensure_checkpoint_dir

WORD_TOKENIZER = "word_bpe_49k.json"
_BREAK = "\x00"
_LAST = object()


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the word tokenizer in ``folder``, which defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def words(text: str | None) -> list[bytes]:
    """The text's runs of anything but ASCII white space, as UTF-8 with A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().split()


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of an id written as text, modulo ``divisor``: a split that every run repeats."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


NO_ID = -(2**63)


def id_in(column: str = "doc_id") -> Column:
    """The id as a long for pandas, which has no null integers: a null goes as the smallest long."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID)).alias(column)


def id_out(column: str = "doc_id") -> Column:
    """The id that ``id_in`` has sent, a null again where it was one."""
    return F.nullif(F.col(column), F.lit(NO_ID)).alias(column)


def stored(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, so that nothing above is computed again."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Deal rows out evenly when the files have fewer splits than the cluster has cores."""
    cores = spark.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


class WordEncoder:
    """Subword ids of words, remembered from text to text.

    The tokenizer treats every word on its own, so a text's ids are its words' ids in a row, and
    a word needs encoding only once. Memory is bounded: after ``limit`` words the store is
    emptied and filled anew, which changes the speed but no result.
    """

    def __init__(self, tokenizer_json: str, limit: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.end = self._ids(_BREAK)
        self.limit = limit
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def split(self, text: str | None) -> list[bytes]:
        """The text's words; those that hold a special token's letters keep their case, as it counts only as written."""
        raw = (text or "").encode("utf-8", "replace")
        folded = raw.lower()
        if not any(mark in folded for mark in self.special):
            return folded.split()
        return [w if any(mark in w.lower() for mark in self.special) else w.lower() for w in raw.split()]

    def learn(self, texts: list[list[bytes]]) -> None:
        """Encode the words not yet known, many per call, parted by a word that none of them holds."""
        if len(self.known) > self.limit:
            self.known.clear()
        new = [w.decode() for w in set().union(*texts).difference(self.known)]
        plain = [w for w in new if _BREAK not in w]
        if len(plain) < len(new):
            self.known.update((w.encode(), np.array(self._ids(w), "<u4").tobytes()) for w in new if _BREAK in w)
        joined = [f" {_BREAK} ".join(plain[i : i + 256]) for i in range(0, len(plain), 256)]
        at = 0
        for got in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False):
            ids = np.array([*got.ids, *self.end], "<u4")
            raw, start = ids.tobytes(), 0
            for end in (4 * np.flatnonzero(ids == self.end[0])).tolist():
                self.known[plain[at].encode()] = raw[start:end]
                start, at = end + 4, at + 1

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        waiting, size = [], 0
        for text in itertools.chain(texts, [_LAST]):
            if text is not _LAST:
                waiting.append(self.split(text))
                size += len(waiting[-1])
            if text is _LAST or size > 200_000:
                self.learn(waiting)
                known = self.known
                for found in waiting:
                    yield b"".join([known[w] for w in found])
                waiting, size = [], 0


_ENCODERS: dict[int, WordEncoder] = {}


def encoder(tokenizer_json: str) -> WordEncoder:
    """This Python worker's encoder, kept from task to task."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(tokenizer_json)
    return _ENCODERS[key]
