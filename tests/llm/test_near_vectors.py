"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from shopstar.llm.near_vectors import GUEST, in_blocks, near_vectors


def made_up_vectors(seed, n, dims=16):
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(n, dims)).astype(np.float32)
    for i in range(n // 3, n):
        rows[i] = rows[rng.integers(i // 2 + 1)] + rng.normal(0, rng.choice([0.05, 0.15, 0.3]), dims)
    rows[n - 5 :] = rows[3]
    return rows, rng.integers(0, 3, n)


def brute_force(rows, labels, threshold):
    x = rows.astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= threshold) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    group = np.arange(len(x))
    while True:
        new = np.minimum(group, np.where(near, group, len(x)).min(axis=1))
        if (new == group).all():
            return near.sum(axis=1), group
        group = new


@pytest.mark.parametrize("cell_rows,part_rows", [(4_096, 20_000), (8, 10)])
def test_links_and_components(spark, cell_rows, part_rows):
    rows, labels = made_up_vectors(1, 500)
    df = spark.createDataFrame([(i, r.tolist(), int(y), 0, "x") for i, (r, y) in enumerate(zip(rows, labels))], "vec_id long, embedding array<float>, label int, id int, cell string")
    got = {r["vec_id"]: r for r in near_vectors(df, recall=1.0, cell_rows=cell_rows, part_rows=part_rows).collect()}
    links, group = brute_force(rows, labels, 0.93)
    found = np.array([got[i]["n_links"] for i in range(len(rows))])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum()
    if cell_rows > 500:
        assert (found == links).all()
        assert [got[i]["component_id"] for i in range(len(rows))] == group.tolist()
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())


@pytest.mark.parametrize("n_home,n_visitors", [(300, 500), (300, 0), (20, 700), (0, 100)])
def test_blocks_of_a_full_cell_meet_once(spark, n_home, n_visitors):
    guests = spark.createDataFrame([(7, i < n_home, i, "x", 1, [1.0]) for i in range(n_home + n_visitors)], GUEST)
    pairs = defaultdict(list)
    for r in in_blocks(guests, 50).collect():
        pairs[r["part"], r["other"]].append((r["id"], r["home"]))
    met = Counter()
    for (part, other), rows in pairs.items():
        assert len(rows) < 4 * 50
        for a in (i for i, home in rows if home):
            met.update((min(a, b), max(a, b)) for b, home in rows if (a < b if home else True) and (part == other or not home))
    assert met == Counter((a, b) for a in range(n_home) for b in range(a + 1, n_home + n_visitors))


def test_odd_vectors_link_with_nothing(spark):
    v = [1.0, 2.0]
    rows = [(1, v, 1), (2, v, 1), (2, v, 1), (3, v, None), (4, None, 1), (5, [0.0, 0.0], 1), (6, [1.0, None], 1), (7, [float("nan"), 1.0], 1), (8, [float("inf"), 1.0], 1), (9, [], 1), (10, v, 2), (None, v, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {(r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in near_vectors(df).collect()}
    assert got == {(1, 1, 1, True), (2, 1, 1, False), *((i, 0, i, True) for i in range(3, 11)), (None, 0, None, True)}
    assert near_vectors(df.limit(0)).count() == 0
