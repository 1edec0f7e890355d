"""The quality network learns what labels mark and scores whole texts."""

from __future__ import annotations

import random

import numpy as np

from shopstar.llm import quality
from tests.llm.rows import documents, made_up_text


def labelled(seed, n):
    rng = random.Random(seed)
    good = [made_up_text(rng, rng.randint(20, 300)) for _ in range(n)]
    return [(t, 1) if i % 3 else (t.upper().replace(" ", "!! "), 0) for i, t in enumerate(good)]


def test_held_out_accuracy_and_odd_texts(spark):
    rows = labelled(1, 90)
    docs = documents(spark, [t for t, _ in rows] + [None, ""], "score label quality")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)] + [(90, 1), (91, None), (None, 1)], "doc_id long, quality int")
    network = quality.train_quality(docs, labels)
    test = labelled(2, 60)
    assert np.mean([(network.score(t) >= 0.7) == y for t, y in test]) > 0.95
    kept = quality.drop_poor_texts(docs, network)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert sum((i in ids) == bool(y) for i, (_, y) in enumerate(rows)) > 85
    assert all(0 <= network.score(t) <= 1 for t in (None, "", "x", "y" * 100_000))


def test_chunks_cover_every_byte():
    network = quality.ByteNetwork()
    data = np.random.default_rng(0).integers(0, 256, 5_000).astype(np.uint8)
    for size in (5, 511, 512, 513, 1016, 1017, 1021, 5_000):
        best = network.strongest(data[:size])[0].max(axis=0)
        runs = np.lib.stride_tricks.sliding_window_view(data[:size], quality.WIDTH)
        want = sum(network.weights["filters"][k][runs[:, k]] for k in range(quality.WIDTH)).max(axis=0)
        assert np.allclose(best, want, atol=1e-5)


def test_gradients_match_differences():
    network, rng = quality.ByteNetwork(3), np.random.default_rng(3)
    data = quality.as_bytes(made_up_text(random.Random(3), 200))
    grads = network.gradients(data, 1, 1.0)

    def loss():
        margin = network._forward(network.strongest(data)[0])[2]
        return np.log1p(np.exp(-margin))

    for name, g in grads.items():
        w = network.weights[name]
        at = tuple(rng.choice(np.argwhere(np.abs(g) > 1e-4))) if (np.abs(g) > 1e-4).any() else None
        if at:
            w[at] += 1e-2
            up = loss()
            w[at] -= 2e-2
            down = loss()
            w[at] += 1e-2
            assert abs((up - down) / 2e-2 - g[at]) < 0.05 * abs(g[at]) + 2e-3, name


def test_without_labels_or_rows(spark):
    docs = documents(spark, ["a b"])
    network = quality.train_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert 0 <= network.score("a b") <= 1
    assert quality.drop_poor_texts(docs.limit(0), network).count() == 0
