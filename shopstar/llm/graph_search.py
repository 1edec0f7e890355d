"""Approximate nearest neighbours by inner product, over a pruned neighbour graph per shard.

Distinct vectors are dealt over shards. In each, greedy searches through the graph so far propose
neighbours for every vector, and pruning keeps those that no closer one already stands
for, within a factor, so that edges lead in different directions. A query walks each shard's graph with a
beam of its best vectors so far. One extra coordinate turns the largest inner product into the smallest
distance; scores are inner products of the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.llm.vectors import matrix, unit, usable
from shopstar.llm.words import stored

DEGREE, BEAM, EXPAND, RELAXED = 32, 64, 4, 1.2


def lifted(rows: np.ndarray) -> np.ndarray:
    """Rows over the largest length, with a last coordinate that makes every length 1."""
    rows = rows / max(np.abs(rows).max(initial=0), 1e-300)
    rows = rows / max(np.linalg.norm(rows, axis=1).max(initial=0), 1e-300)
    rest = np.sqrt(np.maximum(1 - np.square(rows).sum(axis=1, keepdims=True), 0))
    return np.concatenate([rows, rest], axis=1).astype(np.float32)


def _once(ids: np.ndarray) -> np.ndarray:
    """Each row sorted, with repeated ids replaced by -1."""
    ids = np.sort(ids, axis=1)
    ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
    return ids


def beam_search(points: np.ndarray, graph: np.ndarray, entry: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """For each query the ``beam`` nearest points met, nearest first; -1 where there are fewer."""
    n, line = len(queries), np.arange(len(queries))[:, None]
    met = np.zeros((n, len(points) + 1), bool)  # the last column stands for -1
    met[:, -1] = True
    best, far = np.full((n, beam), -1), np.full((n, beam), np.inf, np.float32)
    open_ = np.zeros((n, beam), bool)
    new = np.broadcast_to(entry, (n, len(entry))).copy()
    while True:
        new[met[line, new]] = -1
        met[line, new] = True
        gap = 1 - np.matmul(points[new], queries[:, :, None])[:, :, 0]
        gap[new < 0] = np.inf
        both, ids = np.concatenate([far, gap], axis=1), np.concatenate([best, new], axis=1)
        order = np.argpartition(both, beam - 1, axis=1)[:, :beam]
        far, best = both[line, order], ids[line, order]
        open_ = np.concatenate([open_, new >= 0], axis=1)[line, order] & (best >= 0)
        if not open_.any():
            order = far.argsort(axis=1, kind="stable")
            return best[line, order]
        next_ = np.argsort(np.where(open_, far, np.inf), axis=1)[:, :EXPAND]
        chosen = np.where(open_[line, next_], best[line, next_], -1)
        open_[line, next_] = False
        around = np.where(chosen[:, :, None] >= 0, graph[chosen], -1)
        new = _once(around.reshape(n, -1))


def prune(points: np.ndarray, own: np.ndarray, proposed: np.ndarray, relaxed: float) -> np.ndarray:
    """Up to DEGREE of each row's proposed neighbours: nearest first, without those much nearer to one chosen before."""
    proposed = _once(np.where(proposed == own[:, None], -1, proposed))
    line, chosen = np.arange(len(own)), np.full((len(own), DEGREE), -1)
    around = points[proposed]
    gap = 1 - np.matmul(around, points[own][:, :, None])[:, :, 0]
    gap[proposed < 0] = np.inf
    between = 1 - np.matmul(around, around.transpose(0, 2, 1))
    for k in range(DEGREE):
        at = gap.argmin(axis=1)
        left = np.isfinite(gap[line, at])
        if not left.any():
            break
        chosen[left, k] = proposed[line, at][left]
        gap[relaxed**2 * between[line, at] <= gap] = np.inf
        gap[line, at] = np.inf
    return chosen


def build_graph(points: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours [points, DEGREE], -1 where there are fewer, and the points at which searches begin."""
    rng, n = np.random.default_rng(seed), len(points)
    graph = rng.integers(0, n, (n, DEGREE))
    middle = int((points @ points.mean(axis=0)).argmax())
    entry = np.unique(np.append(rng.integers(0, n, 15), middle))
    for relaxed in (1.0, RELAXED):
        order = rng.permutation(n)
        for own in np.split(order, range(256, n, 256)):
            near = beam_search(points, graph, entry, points[own], BEAM)
            graph[own] = prune(points, own, np.concatenate([near, graph[own]], axis=1), relaxed)
            source, target = np.repeat(own, DEGREE), graph[own].ravel()
            source, target = source[target >= 0], target[target >= 0]
            by = np.argsort(target, kind="stable")
            source, target = source[by], target[by]
            found, first, count = np.unique(target, return_index=True, return_counts=True)
            place = np.arange(len(target)) - np.repeat(first, count)
            back = np.full((len(found), min(DEGREE, count.max(initial=1))), -1)
            fits = place < back.shape[1]
            back[np.repeat(np.arange(len(found)), count)[fits], place[fits]] = source[fits]
            for part in np.array_split(np.arange(len(found)), len(found) // 512 + 1):
                graph[found[part]] = prune(points, found[part], np.concatenate([graph[found[part]], back[part]], axis=1), relaxed)
    return graph, entry


@dataclass
class Shard:
    """A shard's vectors in node order with their ids, its graph, and the nodes at which searches begin."""

    original: np.ndarray
    ids: np.ndarray
    graph: np.ndarray
    entry: np.ndarray

    @classmethod
    def of(cls, nodes: pd.DataFrame, width: int) -> Shard:
        original = matrix(nodes["embedding"], width).astype(np.float32)
        return cls(original, nodes["ids"].to_numpy(), np.stack(nodes["near"]), nodes["node"].to_numpy()[nodes["entry"].astype(bool)])

    @classmethod
    def joined(cls, parts: list[Shard]) -> Shard:
        return cls(*(np.concatenate([getattr(p, f.name) for p in parts]) for f in fields(cls)))

    @cached_property
    def points(self) -> np.ndarray:
        return lifted(self.original.astype(np.float64))

    def nearest(self, queries: pd.DataFrame, k: int, beam: int) -> pd.DataFrame:
        """(query_id, vec_id, score) of the ``k`` nearest vectors found for each query but itself."""
        wanted = matrix(queries["embedding"], self.original.shape[1])
        aims = np.concatenate([unit(wanted), np.zeros((len(wanted), 1))], axis=1).astype(np.float32)
        asking, out = np.array([ids[0] for ids in queries["ids"]]), []
        for start in range(0, len(wanted), 256):
            part = slice(start, start + 256)
            for own, query, near in zip(asking[part], wanted[part], beam_search(self.points, self.graph, self.entry, aims[part], beam)):
                near = near[near >= 0]
                scores = (self.original[near] * query).sum(axis=1)
                found = [(own, v, s) for at, s in zip(near, scores) for v in self.ids[at] if v != own]
                out += sorted(found, key=lambda r: (-r[2], r[1]))[:k]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


def shard_count(n: int, shard_rows: int) -> int:
    """Shards for ``n`` vectors: of ``shard_rows`` up to 100 shards, then larger ones, up to 20 times that.

    Every query visits every shard, so with shards of one size the visits would grow with the table's square.
    """
    return max(1, round(n / shard_rows / min(max((n / shard_rows / 100) ** 0.5, 1), 20)))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 10_000, beam: int = 128) -> DataFrame:
    """query_id, rank, vec_id and score: each query's ``k`` nearest rows of ``vectors`` but itself.

    Both tables have vec_id and embedding. Nearest is the largest inner product, ties go to the
    smaller vec_id. Rows without an id or usable numbers take no part; repeated rows count once.
    A task holds one shard's graph, and the queries stream past it.
    """
    ready = usable("embedding") & F.col("vec_id").isNotNull()

    def rows(df: DataFrame) -> DataFrame:
        df = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"))
        return df.where(ready).distinct()

    same = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = stored(
        rows(vectors).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    asked = stored(rows(queries))
    n, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    width = max(width or 1, asked.agg(F.max(F.size("embedding"))).first()[0] or 1)
    shards = shard_count(n, shard_rows)

    def build(group: pd.DataFrame) -> pd.DataFrame:
        graph, entry = build_graph(lifted(matrix(group["embedding"], width)))
        group["node"], group["near"] = np.arange(len(group)), list(graph.astype(np.int32))
        group["entry"] = np.isin(group["node"], entry)
        return group

    schema = "shard long, embedding array<float>, ids array<long>, node int, near array<int>, entry boolean"
    index = stored(
        distinct.select(F.pmod(F.xxhash64("embedding"), F.lit(shards)).alias("shard"), "embedding", "ids").groupBy("shard").applyInPandas(build, schema)
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, parts, shard = None, [], None
        for batch in batches:
            for number, rows in batch.groupby("shard"):
                if number != held:
                    held, parts, shard = number, [], None
                asks = rows["node"] < 0
                if not asks.all():
                    parts.append(Shard.of(rows[~asks], width))
                if asks.any() and parts:
                    shard = shard or Shard.joined(parts)
                    parts = [shard]
                    yield shard.nearest(rows[asks], k, beam)

    # The sort puts a shard's nodes before its queries, which have node -1 and come last.
    every_shard = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    query = asked.select(every_shard.alias("shard"), "embedding", F.array("vec_id").alias("ids"), F.lit(-1).alias("node"))
    met = index.unionByName(query, allowMissingColumns=True).repartition(shards, "shard").sortWithinPartitions("shard", F.col("node") < 0, "node")
    found = met.mapInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
