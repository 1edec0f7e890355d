"""The corpus jobs over a folder of parquet tables: documents, labels, embeddings and pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm import (
    boilerplate, graph_search, infilling, language_model, mixing, near_vectors, packing, quality, repeats, search, secret_scan, simhash,
)
from shopstar.llm.words import id_remainder, spread, tokenizer_file


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score per document; a quarter of the labels, drawn by hashed id, is held out for testing."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = id_remainder("doc_id", 4) == 2
    network = quality.train_quality(docs, labels.where(~held_out))
    scored = spread(spark, docs.select("doc_id", "text")).select(
        "doc_id", held_out.alias("held_out"), quality.quality_score(network)(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without the lines that eight or more sources share."""
    return boilerplate.drop_widespread_lines(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which to read documents, small sources up to 1.5 times."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.drop("text")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_components(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a tenth of them, drawn by hashed id, teaches nothing."""
    docs = _table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 10) == 0
    scored = language_model.score_texts(docs, ~held_out, tokenizer_file())
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings that share a label and a cosine of at least 0.93."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every one whose vec_id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return graph_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of 50 words or more that a document shares with others."""
    return repeats.repeated_passages(_table(spark, folder, "documents"))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens per document: counts, all spans, and a digest of those without checksums."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    plain = ("assign", "access", "hex")
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in plain]
    return found.select("doc_id", *counts, F.sha2(_listed(of(*plain)), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    return search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), 50)


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle form, cuts and digests of every document's output and of the text restored from it."""
    made = infilling.fill_in_middle(_table(spark, folder, "documents"))
    restored = infilling.restored_text(F.col("output"), F.col("form"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    return made.select(*made.columns[:-1], *digests)
