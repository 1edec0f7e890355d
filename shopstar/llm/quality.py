"""Text quality from a small convolutional network over raw bytes, trained and run in numpy.

A text is cut into overlapping chunks that cover all of it. Learned filters slide over every
byte of a chunk; each filter's strongest answer stays. A second layer turns a chunk's answers
into a few features, and their mean over the chunks gives the text's probability.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.llm.words import spread

WIDTH, CHUNK, FILTERS, HIDDEN = 5, 512, 24, 8
STEP = CHUNK - WIDTH + 1  # chunks overlap, so that every run of WIDTH bytes lies whole in one


class ByteNetwork:
    """Weights: ``filters`` [WIDTH, 256, FILTERS] by place and byte, then two dense layers."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {
            "filters": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
            "filter_bias": np.zeros(FILTERS, np.float32),
            "dense": rng.normal(0, 0.3, (FILTERS, HIDDEN)).astype(np.float32),
            "dense_bias": np.full(HIDDEN, 0.1, np.float32),
            "out": rng.normal(0, 0.3, HIDDEN).astype(np.float32),
            "out_bias": np.zeros(1, np.float32),
        }

    def strongest(self, data: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each chunk's largest answer per filter, [chunks, FILTERS], and at which byte of ``data``."""
        w = self.weights["filters"]
        starts = np.arange(0, max(1, len(data) - WIDTH + 1), STEP)
        best, place = np.empty((len(starts), FILTERS), np.float32), np.empty((len(starts), FILTERS), np.int64)
        for i, start in enumerate(starts):
            chunk = data[start : start + CHUNK]
            n = len(chunk) - WIDTH + 1
            answers = w[0].take(chunk[:n], axis=0)
            for k in range(1, WIDTH):
                answers += w[k].take(chunk[k : k + n], axis=0)
            if where:
                place[i] = answers.argmax(axis=0) + start
            best[i] = answers.max(axis=0)
        return best, place if where else None

    def _forward(self, best: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        w = self.weights
        answers = np.maximum(best + w["filter_bias"], 0)
        features = np.maximum(answers @ w["dense"] + w["dense_bias"], 0)
        return answers, features, float(features.mean(axis=0) @ w["out"] + w["out_bias"][0])

    def score(self, text: str | None) -> float:
        """The probability of label 1; a null text counts as empty."""
        margin = self._forward(self.strongest(as_bytes(text))[0])[2]
        return float(1 / (1 + np.exp(-np.clip(margin, -60, 60))))

    def gradients(self, data: np.ndarray, label: int, weight: float) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss for one text."""
        w = self.weights
        best, place = self.strongest(data, where=True)
        answers, features, margin = self._forward(best)
        error = np.float32(weight * (1 / (1 + np.exp(-np.clip(margin, -60, 60))) - label))
        to_features = (features > 0) * (error * w["out"] / len(features))
        to_answers = (answers > 0) * (to_features @ w["dense"].T)
        filters = np.zeros_like(w["filters"])
        for k in range(WIDTH):
            np.add.at(filters[k], (data[place + k], np.arange(FILTERS)), to_answers)
        return {
            "filters": filters,
            "filter_bias": to_answers.sum(axis=0),
            "dense": answers.T @ to_features,
            "dense_bias": to_features.sum(axis=0),
            "out": error * features.mean(axis=0),
            "out_bias": np.array([error], np.float32),
        }

    def fit(self, texts: list[str | None], labels: list[int], steps: int = 600, batch: int = 16, seed: int = 0) -> ByteNetwork:
        """Adam on batches of whole texts that hold both labels in equal parts.

        With a single label in the data the network learns to give that label.
        """
        rng = np.random.default_rng(seed)
        labels = np.asarray(labels)
        sides = [s for s in (np.flatnonzero(labels == 0), np.flatnonzero(labels == 1)) if len(s)]
        share = [len(s) / len(labels) for s in sides]
        data = [as_bytes(t) for t in texts]
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1 if sides else 1):
            total = {k: np.zeros_like(v) for k, v in self.weights.items()}
            for n in range(batch):
                side = n % len(sides)
                own = data[rng.choice(sides[side])]
                label = int(labels[sides[side][0]])
                for k, g in self.gradients(own, label, 2 * share[side]).items():
                    total[k] += g / batch
            rate = 0.02 * (1 - step / (steps + 1))
            for k, g in total.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= (
                    rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
                ).astype(np.float32)
        return self


def as_bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes with line breaks around them, at least WIDTH in all."""
    raw = b"\n\n" + (text or "").encode("utf-8", "replace") + b"\n\n\n"
    return np.frombuffer(raw, np.uint8)


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 4_000) -> ByteNetwork:
    """A network fitted on the labelled documents, at most ``max_rows`` of them, drawn by hashed id.

    ``labels`` has doc_id and quality (1 good, 0 not); rows with a null in either teach nothing, and of rows
    that repeat a doc_id one does. The texts stay on the cluster: one task fits the network.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("label in (0, 1)")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(known.dropDuplicates(["doc_id"])), "doc_id")
    rows = rows.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "label": []}), *batches]).sort_values("doc_id")
        network = ByteNetwork().fit(found["text"].tolist(), found["label"].astype(int).tolist())
        yield pd.DataFrame({"weights": [pickle.dumps(network.weights)]})

    network = ByteNetwork()
    if fitted := rows.repartition(1).mapInPandas(fit, "weights binary").first():
        network.weights = pickle.loads(fitted["weights"])
    return network


def quality_score(network: ByteNetwork) -> Callable[[Column], Column]:
    """A column function from text to the probability of label 1; null and empty texts get one too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([network.score(t) for t in texts], dtype="float64")

    return lambda text: score(text.cast("string"))


def drop_poor_texts(docs: DataFrame, network: ByteNetwork, least: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns."""
    return spread(docs.sparkSession, docs).where(quality_score(network)(F.col("text")) >= least)
