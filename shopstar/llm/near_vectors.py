"""Near-duplicate embeddings through an inverted multi-index.

Each half of a vector has its own codebook, and a pair of codes is a cell of their product grid. A
vector lives in one cell and visits the cells nearest to it, in the order of its distance to
their borders, up to a reach at which the target share of vectors at the similarity
threshold is met. Vectors that meet in a cell are compared exactly. Copies are compared once, and
a cell with many vectors is worked on in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.forest import merge
from shopstar.llm.vectors import matrix, unit, usable
from shopstar.llm.words import spread, stored
from shopstar.operators.identity import connected_components

PAIRS_AT_ONCE = 2**19
GUEST = "cell long, home boolean, id long, label string, copies long, embedding array<float>"


def _codebook(rows: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Centres by k-means; fewer than ``size`` where the rows have fewer values."""
    centres = np.unique(rows[rng.permutation(len(rows))[: 4 * size]], axis=0)
    centres = centres[rng.permutation(len(centres))[:size]]
    for _ in range(10):
        own = (np.square(centres).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
        for c in range(len(centres)):
            if (own == c).any():
                centres[c] = rows[own == c].mean(axis=0)
    return centres


@dataclass
class Grid:
    """The codebooks of both halves, and how far from a vector its search goes."""

    books: tuple[np.ndarray, np.ndarray]
    width: int
    reach: float = np.inf

    def borders(self, rows: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Per half, each row's squared distance to every code's region; and each row's cell."""
        halves, codes = np.split(rows, [self.width // 2], axis=1), []
        borders = []
        for half, book in zip(halves, self.books):
            far = np.square(book).sum(axis=1) - 2 * half @ book.T
            near = far.argmin(axis=1)
            apart = 2 * np.sqrt(np.square(book[:, None] - book[None]).sum(axis=2))
            gap = (far - far.min(axis=1, keepdims=True)) / np.maximum(apart[near], 1e-12)
            gap[np.arange(len(near)), near] = 0
            borders.append(np.square(gap))
            codes.append(near)
        return borders, codes[0] * len(self.books[1]) + codes[1]

    def visits(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(row numbers, cells): the n-th nearest code of the first half with all codes of the second within reach."""
        (first, second), _ = self.borders(rows)
        order = first.argsort(axis=1)
        for n in range(order.shape[1]):
            code = order[:, n]
            left = self.reach - first[np.arange(len(rows)), code]
            if (left < 0).all():
                return
            row, other = np.nonzero(second <= left[:, None])
            yield row, code[row] * second.shape[1] + other

    def visited(self, borders: list[np.ndarray], row: np.ndarray, cell: np.ndarray) -> np.ndarray:
        first, second = np.divmod(cell, len(self.books[1]))
        return borders[1][row, second] <= self.reach - borders[0][row, first]


def fit_grid(sample: np.ndarray, cells: int, threshold: float, recall: float) -> Grid:
    """Codebooks for about ``cells`` cells, and the reach that finds ``recall`` of vectors just at the threshold."""
    rng = np.random.default_rng(0)
    half = sample.shape[1] // 2
    size = max(1, round(cells**0.5))
    grid = Grid((_codebook(sample[:, :half], size, rng), _codebook(sample[:, half:], size, rng)), sample.shape[1])
    turn = rng.normal(size=sample.shape)
    turn = unit(turn - (turn * sample).sum(axis=1, keepdims=True) * sample)
    borders, _ = grid.borders(sample)
    first, second = np.divmod(grid.borders(threshold * sample + (1 - threshold**2) ** 0.5 * turn)[1], len(grid.books[1]))
    at = np.arange(len(sample))
    grid.reach = float(np.quantile(borders[0][at, first] + borders[1][at, second], recall)) * (1 + 1e-9)
    return grid


def _compare(group: pd.DataFrame, grid: Grid, threshold: float) -> pd.DataFrame:
    """(id, links, root) of the vectors that link in this pair of a cell's blocks; each pair counts in one place only."""
    within = group["part"].iloc[0] == group["other"].iloc[0]
    group = group.sort_values(["home", "id"], ascending=[False, True], ignore_index=True)
    rows, ids, copies = unit(matrix(group["embedding"], grid.width)), group["id"].to_numpy(), group["copies"].to_numpy()
    cell, home, labels = int(group["cell"].iloc[0]), group["home"].to_numpy(), pd.factorize(group["label"])[0]
    borders, own_cell = grid.borders(rows)
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for label in np.unique(labels[home]):
        members = np.flatnonzero(labels == label)
        homes = members[home[members]]
        members = members if within else members[~home[members]]
        step = max(1, PAIRS_AT_ONCE // len(members)) if len(members) else len(homes)
        for start in range(0, len(homes), step):
            part = homes[start : start + step]
            a, b = np.nonzero(rows[part] @ rows[members].T >= threshold)
            a, b = part[a], members[b]
            elsewhere = (own_cell[b] != cell) & grid.visited(borders, a, own_cell[b])
            once = np.where(home[b], a < b, ~elsewhere | (cell < own_cell[b]))
            a, b = a[once], b[once]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            merge(root, a, b)
    found = links > 0
    return pd.DataFrame({"id": ids[found], "links": links[found], "root": ids[root[found]]})


def in_blocks(guests: DataFrame, part_rows: int) -> DataFrame:
    """The guests dealt to pairs (part, other) of their cell's blocks of about ``part_rows`` vectors.

    In a pair, the vectors at home in block ``part`` meet the visitors of block ``other`` and, up to their
    own block, the cell's own vectors of block ``other``. So all that can link meet once, and no pair
    grows with its cell. ``home`` marks the vectors of ``part``.
    """
    sizes = guests.groupBy("cell").agg(
        F.ceil(F.count_if("home") / part_rows).alias("own_blocks"),
        F.greatest(F.ceil(F.count_if(~F.col("home")) / part_rows), F.lit(1)).alias("visitor_blocks"),
    )
    block = F.pmod(F.xxhash64("id"), F.when(F.col("home"), F.col("own_blocks")).otherwise(F.col("visitor_blocks")))
    as_home = "transform(filter(sequence(0L, greatest(block, visitor_blocks - 1)), n -> home), n -> struct(block AS part, n AS other, true AS home))"
    as_guest = "transform(filter(sequence(if(home, block + 1, 0L), own_blocks), n -> n < own_blocks), n -> struct(n AS part, block AS other, false AS home))"
    return (
        guests.join(sizes.where("own_blocks > 0"), "cell")
        .withColumn("block", block)
        .selectExpr("cell", "id", "label", "copies", "embedding", f"inline(concat({as_home}, {as_guest}))")
    )


def near_vectors(
    vectors: DataFrame, threshold: float = 0.93, recall: float = 0.999, sample_rows: int = 20_000, cell_rows: int = 4_096, part_rows: int = 20_000
) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label).

    Vectors of one label link at a cosine of at least ``threshold``. component_id is the smallest
    vec_id reachable over links; it is kept. Vectors without a label, id or usable numbers link
    with nothing. A repeated row gets the same result each time and counts once. The codebooks
    are fitted on at most ``sample_rows`` vectors.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"), F.col("label").cast("string"))
    takes_part = usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    distinct = stored(
        rows.where(takes_part).distinct().groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    n, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if n:
        sample = distinct.orderBy(F.xxhash64("id", "label"), "id").limit(sample_rows).select("embedding").toPandas()
        grid = fit_grid(unit(matrix(sample["embedding"], width)), max(1, n // cell_rows), threshold, recall)
    else:
        grid = None

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = unit(matrix(batch["embedding"], grid.width))
            own = grid.borders(points)[1]
            for row, cell in grid.visits(points):
                out = batch.iloc[row]
                yield out.assign(cell=cell, home=own[row] == cell)[[c.split()[0] for c in GUEST.split(", ")]]

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return _compare(group, grid, threshold)

    guests = spread(spark, distinct).mapInPandas(visit, GUEST)
    found = stored(in_blocks(guests, part_rows).groupBy("cell", "part", "other").applyInPandas(compare, "id long, links long, root long"))
    edges = found.where("id <> root").select(F.col("id").alias("src"), F.col("root").alias("dst")).distinct()
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    named = (
        distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(connected_components(ends, edges), "id", "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    linked = rows.where(takes_part).join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~takes_part).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
