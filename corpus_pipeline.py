"""From raw documents to packed training sequences, in five stages.

Each stage is written as Parquet and read again before the next, so a lost executor never
costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm import boilerplate, mixing, packing, quality, simhash
from shopstar.llm.words import tokenizer_file
from shopstar.session import ensure_checkpoint_dir, run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality network, trained on the folder's labels, accepts."""
    raw, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return quality.drop_poor_texts(docs, quality.train_quality(raw, labels))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many sources share; n_chars follows the text."""
    changed = boilerplate.drop_widespread_lines(docs)
    n_chars = F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return changed.withColumn("n_chars", n_chars).drop("removed_lines")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each SimHash group."""
    return simhash.drop_near_copies(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, those of small sources up to 1.5 times, in mixed order within each file."""
    mixed = mixing.mix_sources(docs)
    return mixed.sortWithinPartitions("mix_position").drop("mix_epoch", "mix_position")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every reading's place in training sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_texts),
    ("boilerplate", remove_boilerplate),
    ("near copies", keep_one_of_near_copies),
    ("mixing", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns what the last one wrote."""
    ensure_checkpoint_dir(spark)
    out = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
