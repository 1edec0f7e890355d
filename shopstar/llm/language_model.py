"""Scoring texts with a language model learned from the corpus itself.

Three things are learned: how often each word occurs in all training texts, how often each
subword symbol occurs, and a causal self-attention model (see ``attention``) that predicts
symbols from those before. A word's probability mixes its share of the corpus with the model's
probability of its spelling, so known words cost little and unknown ones stay possible.

Symbols that start a word and those that carry one on have classes of their own in the model. The chance
that a word ends is therefore the chance that a starting symbol comes next. With it, the probabilities of all
words and of the text's end add up to one after any beginning.

Training reads every training text as a whole, cut into runs. The runs are dealt over as many trainers
as they fill; all start from one warmed-up model, and their weights are averaged.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.llm import attention
from shopstar.llm.words import encoder, id_in, id_out, spread, stored, words
from shopstar.session import run_dir, short_lived_shuffles

CHUNK_BYTES = 8_000_000
RUN_WORDS = 64
TRAINER_SYMBOLS = 4_000_000
SLICE_WORDS = 200_000
WORD_SHARE = 0.2
# Subword ids beyond every vocabulary used here: for the end of a text, and for words without any subword.
IDS = 1 << 16
TEXT_END, NOTHING = IDS - 1, IDS - 2
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


class Spelling:
    """Symbols of words: a subword id, and whether it carries on the word of the id before."""

    def __init__(self, tokenizer_json: str):
        self.encoder = encoder(tokenizer_json)

    def symbols(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The words' symbols in a row, and how many each word has."""
        self.encoder.learn([found])
        raw = [self.encoder.known[w] or _NOTHING for w in found]
        lengths = np.array([len(r) // 4 for r in raw], np.int64)
        out = np.frombuffer(b"".join(raw), "<u4").astype(np.int64) * 2 + 1
        out[np.cumsum(lengths) - lengths] -= 1
        return out, lengths


_NOTHING = np.array([NOTHING], "<u4").tobytes()


def _word_hash(found: list[bytes]) -> np.ndarray:
    import xxhash

    return np.array([xxhash.xxh64_intdigest(w) for w in found], np.uint64).view(np.int64)


def _written(df: DataFrame, name: str) -> DataFrame:
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def word_counts(texts: DataFrame) -> tuple[DataFrame, int, int]:
    """(chunk, word, count) per chunk and word hash, with the count in all training texts; then all words and distinct ones.

    A chunk sends each of its words once, and counts are added up before chunks look them up.
    """

    def count(group: pd.DataFrame) -> pd.DataFrame:
        taught = group["training"] == 1
        seen = dict.fromkeys(chain.from_iterable(map(words, group["text"][~taught])), 0)
        seen |= Counter(chain.from_iterable(map(words, group["text"][taught])))
        return pd.DataFrame({"chunk": group["chunk"].iloc[0], "word": _word_hash(list(seen)), "n": list(seen.values())})

    found = _written(texts.groupBy("chunk").applyInPandas(count, "chunk long, word long, n long"), "chunk-words")
    counts = _written(found.groupBy("word").agg(F.sum("n").alias("count")), "word-counts")
    total, distinct = counts.agg(F.sum("count"), F.count_if(F.col("count") > 0)).first()
    return _written(found.select("chunk", "word").join(counts, "word"), "chunk-counts"), total or 0, distinct


def training_runs(texts: DataFrame, vocabulary) -> DataFrame:
    """(doc_id, at, run): symbols of every RUN_WORDS words of each training text, ``at`` numbering its runs.

    The last run closes with the text's end.
    """
    end = np.array([2 * TEXT_END], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spelling = Spelling(vocabulary.value)
        for batch in batches:
            for part in _batches(batch["text"].str.len().to_numpy() // 4 + 1, SLICE_WORDS):
                split = list(map(words, batch["text"].iloc[part]))
                spelling.encoder.learn(split)
                runs = [
                    (doc, at, spelling.symbols(found[i : i + RUN_WORDS])[0].astype("<u4").tobytes() + end * (i + RUN_WORDS >= len(found)))
                    for doc, found in zip(batch["doc_id"].iloc[part], split)
                    for at, i in enumerate(range(0, max(1, len(found)), RUN_WORDS))
                ]
                yield pd.DataFrame(runs, columns=["doc_id", "at", "run"])

    taught = spread(texts.sparkSession, texts.where("training = 1").select("doc_id", "text"))
    return _written(taught.mapInPandas(cut, "doc_id long, at long, run binary"), "training-runs")


def _symbol_counts(runs: DataFrame) -> np.ndarray:
    """Counts by symbol; the tokenizer's vocabulary bounds their number."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            own = np.bincount(np.frombuffer(b"".join(batch["run"]), "<u4"))
            total = np.pad(total, (0, max(0, len(own) - len(total))))
            total[: len(own)] += own
        found = np.flatnonzero(total)
        yield pd.DataFrame({"symbol": found, "n": total[found]})

    rows = runs.select("run").mapInPandas(count, "symbol long, n long").groupBy("symbol").agg(F.sum("n")).collect()
    counts = np.zeros(1 + max((r[0] for r in rows), default=0), np.int64)
    for symbol, n in rows:
        counts[symbol] = n
    return counts


def _averaged(models: DataFrame) -> DataFrame:
    """(part, weights) averaged 8 at a time until one is left."""

    def mean(group: pd.DataFrame) -> pd.DataFrame:
        found, sizes = [pickle.loads(w) for w in group["weights"]], group["n"].to_numpy(float)
        weights = {k: sum(m[k] * n for m, n in zip(found, sizes)) / sizes.sum() for k in found[0]}
        out = pickle.dumps({k: v.astype(np.float32) for k, v in weights.items()})
        return pd.DataFrame({"part": [int(group["part"].iloc[0]) // 8], "n": [int(sizes.sum())], "weights": [out]})

    while models.count() > 1:
        models = stored(models.groupBy(F.floor(F.col("part") / 8)).applyInPandas(mean, models.schema))
    return models


class LanguageModel:
    """What scoring needs: the attention weights, the symbols' places in them, and the share of unseen symbols.

    Every symbol of the training texts has its own place. The others share as much probability as
    the symbols that were met once, whatever the context.
    """

    def __init__(self, runs: DataFrame):
        counts = _symbol_counts(runs)
        met = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        starting, further = met[met % 2 == 0], met[met % 2 == 1]
        opening = attention.FIRST_FREE + len(starting)
        side = int(np.ceil((opening + len(further)) ** 0.5))
        while -(-opening // side) + -(-len(further) // side) > side:
            side += 1
        self.side, self.start_classes = side, -(-opening // side)
        self.place = np.full(len(counts), attention.RARE)
        self.place[starting] = np.arange(attention.FIRST_FREE, opening)
        self.place[further] = self.start_classes * side + np.arange(len(further))
        unseen = (np.count_nonzero(counts == 1) + 0.5) / (counts.sum() + 1)
        self.seen, self.unseen = float(np.log(1 - unseen)), float(np.log(unseen / IDS))
        self.weights = self._train(runs, int(counts.sum()))

    def places(self, symbols: np.ndarray) -> np.ndarray:
        """Each symbol's place in the model."""
        known = symbols < len(self.place)
        return np.where(known, self.place[np.where(known, symbols, 0)], attention.RARE)

    def _train(self, runs: DataFrame, total: int) -> dict[str, np.ndarray]:
        trainers = max(1, -(-total // TRAINER_SYMBOLS))
        dealt = runs.withColumn("part", F.pmod(F.xxhash64("doc_id", "at"), F.lit(trainers)))
        places, weights = self.places, attention.new_weights(side=self.side)

        def learn(least_steps: int, rate: float):
            def fit(group: pd.DataFrame) -> pd.DataFrame:
                texts = [places(np.frombuffer(r, "<u4").astype(np.int64)) for r in group["run"].sort_values()]
                part = int(group["part"].iloc[0])
                out = attention.train(weights, texts, least_steps, rate, part)
                return pd.DataFrame({"part": [part], "n": [sum(map(len, texts))], "weights": [pickle.dumps(out)]})

            return fit

        schema = "part long, n long, weights binary"
        for row in dealt.where("part = 0").groupBy("part").applyInPandas(learn(1_000, 0.015), schema).collect():
            weights = pickle.loads(row["weights"])
        if trainers > 1:
            models = stored(dealt.groupBy("part").applyInPandas(learn(1, 0.005), schema))
            weights = pickle.loads(_averaged(models).first()["weights"])
        return weights

    def spellings(self, texts: list[np.ndarray], lengths: np.ndarray) -> np.ndarray:
        """Natural log probability of every word's spelling after what comes before it, the texts' ends included.

        ``texts`` has each text's places, ``lengths`` the number of symbols of every word, in a row.
        """
        inputs, targets, opens, real = attention.blocks(texts)
        out = np.empty((2, *inputs.shape), np.float32)
        for start in range(0, len(inputs), 1_000):
            lead = int(start > 0)
            part = slice(start - lead, start + 1_000)
            got = attention.log_probabilities(self.weights, inputs[part], targets[part], opens[part], mass_of=self.start_classes)
            out[:, start : start + 1_000] = got.reshape(2, -1, attention.BLOCK)[:, lead:]
        symbol, starting = out.reshape(2, -1)[:, real].astype(np.float64)
        rare = targets.ravel()[real] == attention.RARE
        after = np.cumsum(lengths)
        first = np.zeros(len(symbol), bool)
        first[after - lengths] = True
        further = np.log1p(-np.minimum(np.exp(starting), 1 - 1e-9))
        symbol = np.where(rare, self.unseen + np.where(first, 0, further), self.seen + symbol - np.where(first, starting, 0))
        ends = np.isin(after, np.cumsum([len(t) for t in texts]))
        return np.add.reduceat(symbol, after - lengths) + np.where(ends, 0, np.append(starting, 0)[after])


def _batches(sizes: np.ndarray, most: int) -> Iterator[slice]:
    start = 0
    for end in range(1, len(sizes) + 1):
        if end == len(sizes) or sizes[start : end + 1].sum() > most:
            yield slice(start, end)
            start = end


def score_chunk(
    group: pd.DataFrame, counted: pd.DataFrame, lm: LanguageModel, spelling: Spelling, tokens: tuple[int, int, int]
) -> pd.DataFrame:
    """Scores of one chunk's texts; ``tokens``: all training tokens, the distinct ones, and the ends among them."""
    if group.empty:
        return pd.DataFrame({c.split()[0]: [] for c in SCORES.split(", ")})
    total, distinct, ends = tokens
    split = [words(t) for t in group["text"]]
    own = list(dict.fromkeys(chain.from_iterable(split)))
    index = dict(zip(own, range(len(own))))
    found = [np.fromiter(map(index.__getitem__, w), np.int64, len(w)) for w in split]
    del split, index
    by_hash = counted.sort_values("word")
    count = np.append(by_hash["count"].to_numpy()[np.searchsorted(by_hash["word"].to_numpy(), _word_hash(own))] if own else [], ends)
    base = np.log10((count + 0.1) / (total + 0.1 * (distinct + 1)))
    with np.errstate(divide="ignore"):
        share = np.log(WORD_SHARE * count / max(1, total))
    symbols, lengths = spelling.symbols(own) if own else (np.empty(0, np.int64), np.empty(0, np.int64))
    place, lengths = lm.places(np.append(symbols, 2 * TEXT_END)), np.append(lengths, 1)
    starts = np.cumsum(lengths) - lengths
    found = [np.append(f, len(own)) for f in found]
    rows = []
    for part in _batches(np.array([lengths[f].sum() for f in found]), 16_000):
        flat = np.concatenate(found[part])
        n = lengths[flat]
        after = np.cumsum(n)
        at = np.repeat(starts[flat] - (after - n), n) + np.arange(after[-1])
        cuts = np.cumsum([len(f) for f in found[part]])
        spelled = lm.spellings(np.split(place[at], after[cuts[:-1] - 1]), n)
        mixed = np.logaddexp(share[flat], np.log(1 - WORD_SHARE) + spelled)
        sums = [np.add.reduceat(x, np.append(0, cuts[:-1])) for x in ((count[flat] > 0).astype(int), base[flat], mixed / np.log(10))]
        rows.append(np.array([np.diff(np.append(0, cuts)), *sums], float))
    return pd.DataFrame(np.concatenate(rows, axis=1).T, columns=["n_tokens", "n_known", "base_score", "score"]).astype(
        {"n_tokens": "int64", "n_known": "int64"}
    ).assign(doc_id=group["doc_id"].to_numpy())[["doc_id", "n_tokens", "n_known", "base_score", "score"]]


def score_texts(docs: DataFrame, training: Column, tokenizer: str) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score for every row of ``docs`` (doc_id, text).

    ``training`` picks the rows to learn from. Tokens are the text's lower-cased words and one end;
    base_score is log10 of their smoothed shares in the training tokens, score the model's log10
    probability of the text. A null text counts as empty; repeated rows are scored each.
    """
    with open(tokenizer, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(id_in(), text.alias("text"), F.coalesce(training, F.lit(False)).cast("int").alias("training"))
    with short_lived_shuffles(docs.sparkSession):
        sums = texts.agg(F.sum(F.octet_length("text")), F.sum("training")).first()
    chunks, ends = max(1, -(-(sums[0] or 0) // CHUNK_BYTES)), sums[1] or 0
    texts = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))
    with short_lived_shuffles(docs.sparkSession):
        counts, total, distinct = word_counts(texts)
        model = docs.sparkSession.sparkContext.broadcast(LanguageModel(training_runs(texts, vocabulary)))
    total, distinct = total + ends, distinct + (ends > 0)

    def score(group: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        return score_chunk(group, counted, model.value, Spelling(vocabulary.value), (total, distinct, ends))

    scored = texts.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInPandas(score, SCORES)
    return scored.select(id_out(), "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"), "base_score", "score")
