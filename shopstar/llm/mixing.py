"""Mixing sources by temperature: small sources are repeated, large ones are not, up to a limit.

A source with share p of all tokens gets a weight in proportion to p ** a. The exponent a, from 0
(all sources alike) to 1 (as they are), is narrowed down until the weights meet a target entropy
or a limit on repetition. The largest source is read once, so that every document stays.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.llm.words import stored

SMALL_ROWS = 100_000


def _unit(*parts: str) -> F.Column:
    """A number in [0, 1) drawn from the hash of the named columns."""
    return F.xxhash64(*parts).bitwiseAND((1 << 53) - 1) / float(1 << 53)


def exponent(shares: DataFrame, max_repeat: float | None = None, target_entropy: float | None = None) -> float:
    """The exponent that meets the target; ``shares`` has one row per source, with ``share`` over 0.

    With ``max_repeat``: the smallest with which no source is read more often. With
    ``target_entropy`` (natural log): the largest whose weights reach it, or 0 if none does.
    Each step tries 32 exponents at once over the distributed shares and keeps the interval
    between the last that misses and the first that meets the target.
    """
    if (max_repeat is None) == (target_entropy is None):
        raise ValueError("give either max_repeat or target_entropy")
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        tried = [low + (high - low) * i / 32 for i in range(33)]
        power = F.pow("share", F.col("a"))
        rows = (
            shares.select("share", F.explode(F.array(*map(F.lit, tried))).alias("a"))
            .groupBy("a")
            .agg(
                F.sum(power).alias("z"),
                F.sum(power * F.log("share")).alias("logs"),
                F.max(F.pow("share", F.col("a") - 1)).alias("most"),
                F.min(F.pow("share", F.col("a") - 1)).alias("least"),
            )
            .orderBy("a")
            .collect()
        )
        if not rows:
            return 1.0
        if max_repeat is not None:
            met = [r["most"] / r["least"] <= max_repeat * (1 + 1e-12) for r in rows]
            at = met.index(True)
            answer = tried[at]
        else:
            met = [math.log(r["z"]) - r["a"] * r["logs"] / r["z"] >= target_entropy - 1e-12 for r in rows]
            at = len(met) - met[::-1].index(True) if True in met else 0
            answer = tried[max(0, at - 1)]
        if at in (0, len(tried)):
            return answer
        low, high = tried[at - 1], tried[at]
    return answer


def mix_sources(
    docs: DataFrame,
    max_repeat: float | None = 1.5,
    target_entropy: float | None = None,
    block_tokens: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """``docs`` (doc_id, text, source) in the order and number in which to train on them.

    Each source runs through whole permutations of its documents and a part of one more, cut
    where its token budget ends. The last columns replace any of their names: mix_epoch (0 for a row's first reading) and
    mix_position in [0, 1): in this order, every stretch holds the sources by their weights.
    Tokens are words; a null or empty text counts as one. Null and empty sources are one source.
    """
    name = F.coalesce(F.col("source").cast("string"), F.lit(""))
    tokens = F.greatest(F.size(F.split(F.trim(F.coalesce("text", F.lit(""))), "\\s+")), F.lit(1)).cast("long")
    key = [name.alias("mix_source"), F.xxhash64("doc_id", "text").alias("row_hash")]
    sizes = stored(docs.select(*key, tokens.alias("tokens")))
    totals = stored(sizes.groupBy("mix_source").agg(F.sum("tokens").alias("source_tokens")))
    everything = totals.agg(F.sum("source_tokens")).first()[0] or 1
    shares = totals.withColumn("share", F.col("source_tokens") / everything)
    a = exponent(shares, max_repeat, target_entropy)
    largest = shares.agg(F.max("share")).first()[0] or 1.0
    plan = totals.withColumn("repeats", F.pow(F.lit(largest) * everything / F.col("source_tokens"), F.lit(1 - a)))
    # Few sources are sent to every task, so that the rows of a large one needn't meet in one place.
    near = F.broadcast if totals.count() <= SMALL_ROWS else lambda rows: rows
    whole, part = F.floor(F.col("repeats") + 1e-9).cast("int"), F.col("repeats") - F.floor(F.col("repeats") + 1e-9)
    plan = plan.withColumn("whole", whole).withColumn("budget", F.when(part > 1e-9, part).otherwise(0) * F.col("source_tokens"))

    def placed(rows: DataFrame) -> DataFrame:
        """Each row's place in the permutation of its epoch, and the block of about block_tokens around it."""
        return rows.withColumn("seed", F.lit(seed)).withColumn("place", _unit("row_hash", "mix_epoch", "seed")).withColumn(
            "block", F.floor(F.col("place") * F.ceil(F.col("source_tokens") / block_tokens))
        )

    partial = placed(sizes.join(near(plan), "mix_source").where("budget > 0").withColumn("mix_epoch", F.col("whole")))
    blocks = partial.groupBy("mix_source", "budget", "block").agg(F.sum("tokens").alias("block_tokens"))
    before = F.sum("block_tokens").over(Window.partitionBy("mix_source").orderBy("block")) - F.col("block_tokens")
    ends = (
        blocks.withColumn("room", F.col("budget") - before)
        .where((F.col("room") >= 0) & (F.col("room") < F.col("block_tokens")))
        .select("mix_source", "block", "room")
    )
    used = F.sum("tokens").over(Window.partitionBy("mix_source").orderBy("place", "row_hash"))
    cuts = (
        partial.join(near(ends), ["mix_source", "block"])
        .withColumn("fits", used <= F.col("room"))
        .groupBy("mix_source")
        .agg(F.coalesce(F.min(F.when(~F.col("fits"), F.col("place"))), F.lit(1.0)).alias("end_place"))
    )
    plan = near(stored(plan.join(cuts, "mix_source", "left")))
    epochs = F.sequence(F.lit(0), F.when(F.col("budget") > 0, F.col("whole")).otherwise(F.col("whole") - 1))
    read = placed(docs.select(*key, F.struct("*").alias("row")).join(plan, "mix_source").withColumn("mix_epoch", F.explode(epochs)))
    position = (F.col("mix_epoch") + F.col("place")) / F.col("repeats")
    return read.where((F.col("mix_epoch") < F.col("whole")) | (F.col("place") < F.col("end_place"))).select(
        *(F.col("row")[c].alias(c) for c in docs.columns if c not in ("mix_epoch", "mix_position")), "mix_epoch", position.alias("mix_position")
    )
