"""The best documents for each of a set of queries, by exact BM25-like scores in whole numbers.

Every task indexes its documents in blocks: per query term, which documents hold it and how often. The
blocks' counts add up to the corpus statistics, and then each block is searched on its own. A block's
short lists are summed first, term at a time, into one array of scores. From there on this array is one
more list with a known bound, beside the long lists, and the documents are visited in order, a window
at a time. A window is skipped if the bounds of all its lists can't reach the query's best scores so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.llm.words import NO_ID, id_in, id_out, spread, stored

BLOCK_DOCS, BLOCK_BYTES, SPAN = 4_096, 32 << 20, 256
LONG = BLOCK_DOCS // 16
QUERY_ROWS, QUERY_BYTES = 5_000, 4 << 20
INDEX = "n long, words long, terms array<int>, found array<int>, ids binary, lengths binary, places binary, counts binary"

# ASCII characters other than letters and digits part terms; only A-Z are lower-cased.
_TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def index_block(ids: list[int], texts: list[list[bytes]], number: dict[bytes, int]) -> dict:
    """Where and how often the numbered terms occur in these documents, by term and then by document."""
    hits = [np.fromiter(filter(None, map(number.get, text)), np.int64) for text in texts]
    place = np.repeat(np.arange(len(texts)), [len(h) for h in hits])
    keys, counts = np.unique(np.concatenate(hits) * BLOCK_DOCS + place, return_counts=True)
    held, found = np.unique(keys // BLOCK_DOCS, return_counts=True)
    lengths = np.array([len(text) for text in texts], np.int64)
    return {
        "n": len(texts), "words": int(lengths.sum()), "terms": held.tolist(), "found": found.tolist(),
        "ids": np.array(ids, np.int64).tobytes(), "lengths": lengths.astype("u4").tobytes(),
        "places": (keys % BLOCK_DOCS).astype("u2").tobytes(), "counts": counts.astype("u4").tobytes(),
    }


class Best:
    """The highest scores of one query so far; equal ones in the order of ids."""

    def __init__(self, limit: int):
        self.limit, self.least = limit, 1
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        new = scores >= self.least
        if new.any():
            scores, ids = np.append(self.scores, scores[new]), np.append(self.ids, ids[new])
            order = np.lexsort((ids, -scores))[: self.limit]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.limit:
                self.least = int(self.scores[-1])


class Block:
    """The lists of one indexed block, with each posting's score before its term's weight."""

    def __init__(self, row: dict, n_docs: int, n_words: int):
        self.ids = np.frombuffer(row["ids"], np.int64)
        sizes = np.frombuffer(row["lengths"], "u4").tolist()
        norms = np.array([50 + 50 * size * n_docs // n_words for size in sizes], np.int64)
        self.places = np.frombuffer(row["places"], "u2")
        counts = np.frombuffer(row["counts"], "u4").astype(np.int64)
        self.impacts = 1_000_000_000 * counts // (1_000 * counts + 20 * norms[self.places])
        ends = np.cumsum(row["found"]).tolist()
        self.lists = dict(zip(row["terms"], zip([0, *ends], ends)))
        self.width = -(-len(sizes) // SPAN) * SPAN
        long = [term for term, (start, end) in self.lists.items() if end - start > LONG]
        self.long = {term: i for i, term in enumerate(long)}
        self.table = np.zeros((len(long), self.width), np.int64)
        for i, term in enumerate(long):
            at = slice(*self.lists[term])
            self.table[i, self.places[at]] = self.impacts[at]
        self.bounds = self.table.reshape(len(long), self.width // SPAN, SPAN).max(axis=2)

    def search(self, weights: dict[int, int], best: Best) -> None:
        """Add this block's documents to ``best``; ``weights`` has the query's terms."""
        held = [term for term in weights if term in self.lists]
        if not held:
            return
        summed = np.zeros(self.width, np.int64)
        for term in held:
            if term not in self.long:
                at = slice(*self.lists[term])
                summed[self.places[at]] += weights[term] * self.impacts[at]
        rows = np.array([self.long[term] for term in held if term in self.long], np.int64)
        factors = np.array([weights[term] for term in held if term in self.long], np.int64)
        bounds = summed.reshape(-1, SPAN).max(axis=1) + factors @ self.bounds[rows]
        for window in np.flatnonzero(bounds >= best.least).tolist():
            if bounds[window] >= best.least:
                at = slice(window * SPAN, min((window + 1) * SPAN, len(self.ids)))
                best.add(summed[at] + factors @ self.table[rows, at], self.ids[at])


def _index(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = terms(text)
                if found:
                    ids.append(doc_id)
                    texts.append(found)
                    size += len(text)
                if len(ids) == BLOCK_DOCS or size > BLOCK_BYTES:
                    yield pd.DataFrame([index_block(ids, texts, number)])
                    ids, texts, size = [], [], 0
        if ids:
            yield pd.DataFrame([index_block(ids, texts, number)])

    return stored(docs.mapInPandas(blocks, INDEX))


def _search(docs: DataFrame, queries: DataFrame, limit: int) -> DataFrame | None:
    """(query, doc_id, score): the best documents of every task, for queries that fit in memory."""
    wanted: dict[int, set[bytes]] = {}
    for row in queries.collect():
        wanted.setdefault(row["item_id"], set()).update(terms(row["text"]))
    number = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())), 1)}
    index = _index(docs, number)
    n_docs, n_words = index.agg(F.sum("n"), F.sum("words")).first()
    if not n_docs:
        return None
    held = index.select(F.explode(F.arrays_zip("terms", "found")).alias("held"))
    held = held.groupBy("held.terms").agg(F.sum("held.found")).collect()
    weight = {term: math.floor(1_000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for term, df in held}
    weighed = {
        query: {number[t]: w for t in found if (w := weight.get(number[t], 0)) > 0} for query, found in wanted.items()
    }

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {query: Best(limit) for query in weighed}
        for batch in batches:
            for row in batch.to_dict("records"):
                block = Block(row, n_docs, n_words)
                for query, weights in weighed.items():
                    block.search(weights, best[query])
        for query, found in best.items():
            yield pd.DataFrame({"item_id": NO_ID if query is None else query, "doc_id": found.ids, "score": found.scores})

    return index.mapInPandas(search, "item_id long, doc_id long, score long").select(id_out("item_id"), id_out(), "score")


def best_documents(docs: DataFrame, queries: DataFrame, limit: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``limit`` best of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text).

    A document's score sums, over the query's distinct terms, the term's weight times a share that grows
    with its occurrences and falls with the document's length. Only scores above 0 count; equal scores
    go by doc_id, null first. Null and empty texts have no terms. Rows that repeat an item_id make one
    query of all their terms; documents that repeat a doc_id are ranked each on its own. Queries are
    searched in sets of bounded size, all documents for each. Empty tables give an empty result.
    """
    spark = docs.sparkSession
    texts = spread(spark, docs.select(id_in(), F.col("text").cast("string")))
    queries = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    rows, size = queries.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    sets = max(1, math.ceil(max(rows / QUERY_ROWS, (size or 0) / QUERY_BYTES)))
    parts = [queries.where(F.pmod(F.xxhash64("item_id"), F.lit(sets)) == i) for i in range(sets)]
    found = [part for part in (_search(texts, part, limit) for part in parts) if part is not None]
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = found[0]
    for part in found[1:]:
        best = best.unionByName(part)
    order = F.col("score").desc(), F.col("doc_id")
    share = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= limit)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return best.where(F.col("rank") <= limit).select("item_id", "rank", "doc_id", "score")
