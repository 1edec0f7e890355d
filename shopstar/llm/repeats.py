"""Passages that documents share, found with a sparse suffix array.

Of every stretch of words only the suffixes that start at its smallest hashed word run are kept, so equal
passages keep the same suffixes wherever they stand. Suffixes whose first run no other document has are
dropped early. The rest are sorted, and neighbours are compared word by word to the right and to the left.

A suffix that many documents have can share its passage with one that isn't its neighbour. All windows
around such suffixes are compared instead, by a 128-bit hash of their words, so no passage is lost and no
group of equal ones is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.llm.words import spread, words
from shopstar.session import run_dir

RUN = 8


def word_hashes(text: str | None) -> np.ndarray:
    import xxhash

    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words(text))), ">u8").astype(np.uint64)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    table = padded.reshape(-1, width)
    so_far = np.minimum.accumulate(table, axis=1).ravel()
    to_come = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_come[:n], so_far[width - 1 : width - 1 + n])


def chosen_suffixes(hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and keys of the word runs that are smallest in some stretch of ``min_words`` words."""
    width, n = min_words - RUN + 1, len(hashes) - RUN + 1
    if n < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys = np.zeros(n, np.uint64)
    for i in range(RUN):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    least = np.pad(_least(keys, width), width - 1, constant_values=0)
    at = np.flatnonzero(~_least(~least, width) == keys)
    return at, keys[at].view(np.int64)


def _joined(a: np.ndarray, b: np.ndarray, factor: int) -> np.ndarray:
    mixed = (a ^ (a >> np.uint64(32))) * np.uint64(factor) + b
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)


def window_hashes(hashes: np.ndarray, width: int, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A hash of each ``width`` words in a row, put together from those of 1, 2, 4, ... words."""
    n = len(hashes) - width + 1
    out, start, size = np.zeros(n, np.uint64), 0, 1
    while size <= width:
        if width & size:
            out = _joined(out, hashes[start : start + n], factor)
            start += size
        hashes = _joined(hashes[:-size], hashes[size:], factor)
        size *= 2
    return out.view(np.int64)


def _equal_words(a: str, b: str) -> int:
    """How many words two texts have in common from their start."""
    a, b = a.split(" "), b.split(" ")
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _extended(suffixes: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, start, stop, other_id) of the long matches between suffixes that are neighbours in their order."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                if last is not None and last.key == row.key:
                    after, before = _equal_words(last.later, row.later), _equal_words(last.earlier, row.earlier) - 1
                    if after + before >= min_words:
                        for one, other in ((last, row), (row, last)):
                            found.append((one.doc_id, one.at - before, one.at + after, other.doc_id))
                last = row
            yield pd.DataFrame(found, columns=["doc_id", "start", "stop", "other_id"])

    ordered = suffixes.repartition("key").sortWithinPartitions("key", "later")
    return ordered.mapInPandas(compare, "doc_id long, start long, stop long, other_id long")


def _equal_windows(windows: DataFrame, min_words: int, path: str) -> DataFrame:
    """(doc_id, start, stop, other_id) of the windows that another document has too."""
    same = ["hash", "check"]
    nth = F.dense_rank().over(Window.partitionBy(*same).orderBy("doc_id"))
    first_two = windows.select(*same, "doc_id").withColumn("nth", nth).where("nth <= 2")
    holders = first_two.groupBy(*same).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("next")).where("low < next")
    holders.write.parquet(f"{path}/holders")
    other = F.when(F.col("doc_id") == F.col("low"), F.col("next")).otherwise(F.col("low"))
    met = windows.join(holders.sparkSession.read.parquet(f"{path}/holders"), same)
    return met.select("doc_id", F.col("at").alias("start"), (F.col("at") + min_words).alias("stop"), other.alias("other_id"))


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """doc_id, start_word, n_words and other_id of stretches that other documents repeat.

    Passages have at least ``min_words`` words, compared without regard to A-Z case and white space;
    overlapping ones make one stretch. other_id is the smallest other doc_id that has ``min_words`` of it.
    Repeats within a document don't count, nor do rows without a doc_id or text.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).dropna()

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [chosen_suffixes(word_hashes(t), min_words) for t in batch["text"]]
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(at) for at, _ in found])
            empty = np.zeros(0, np.int64)
            yield pd.DataFrame({"key": np.concatenate([empty, *(k for _, k in found)]), "doc_id": ids, "at": np.concatenate([empty, *(a for a, _ in found)])})

    chosen = spread(spark, texts).mapInPandas(choose, "key long, doc_id long, at long")
    path = run_dir(spark, "suffixes")
    chosen.write.parquet(f"{path}/chosen")
    chosen = spark.read.parquet(f"{path}/chosen")
    shared = chosen.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"))
    shared = shared.where("low < high").select("key", (F.col("n") == 2).alias("pair"))
    at = [F.collect_set(F.when(kind, F.col("at"))).alias(name) for kind, name in ((F.col("pair"), "pairs"), (~F.col("pair"), "places"))]
    wanted = chosen.join(shared, "key").groupBy("doc_id").agg(*at)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Suffixes that one other document has, with the words around them; for the others every window that holds them."""
        for batch in batches:
            for doc, text, pairs, places in zip(batch["doc_id"], batch["text"], batch["pairs"], batch["places"]):
                hashes = word_hashes(text)
                chosen_at, keys = chosen_suffixes(hashes, min_words)
                kept = np.isin(chosen_at, pairs)
                if kept.any():
                    found = [w.decode() for w in words(text)]
                    at, back = chosen_at[kept], found[::-1]
                    later = [" ".join(found[a : a + min_words]) for a in at]
                    # An empty word in front lets texts without any words before the suffix compare as well.
                    earlier = [" ".join(["", *back[len(back) - a : len(back) - a + min_words - RUN]]) for a in at]
                    yield pd.DataFrame({"doc_id": doc, "at": at, "key": keys[kept], "later": later, "earlier": earlier, "hash": None, "check": None})
                at = np.intersect1d(chosen_at, places)
                if len(at):
                    starts = np.unique(at[:, None] - np.arange(min_words - RUN + 1))
                    starts = starts[(starts >= 0) & (starts <= len(hashes) - min_words)]
                    both = window_hashes(hashes, min_words)[starts], window_hashes(hashes, min_words, 0xC2B2AE3D27D4EB4F)[starts]
                    yield pd.DataFrame({"doc_id": doc, "at": starts, "key": None, "later": None, "earlier": None, "hash": both[0], "check": both[1]})

    cuts = "doc_id long, at long, key long, later string, earlier string, hash long, check long"
    texts.join(wanted, "doc_id").mapInPandas(cut, cuts).write.parquet(f"{path}/cuts")
    pieces = spark.read.parquet(f"{path}/cuts")
    alike = _extended(pieces.where("key IS NOT NULL").select("doc_id", "at", "key", "later", "earlier"), min_words)
    alike = alike.unionByName(_equal_windows(pieces.where("hash IS NOT NULL").select("doc_id", "at", "hash", "check"), min_words, path))
    by_start = Window.partitionBy("doc_id").orderBy("start", "stop")
    reached = F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (
        alike.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
        .withColumn("stretch", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "stretch")
        .agg(F.min("start").alias("start_word"), (F.max("stop") - F.min("start")).alias("n_words"), F.min("other_id").alias("other_id"))
        .drop("stretch")
    )
