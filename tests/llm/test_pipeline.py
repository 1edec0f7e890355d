"""The corpus pipeline end to end on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_feed_each_other(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    sizes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
        sizes.append(docs.count())
    assert sizes[0] >= sizes[1] >= sizes[2] and sizes[3] >= sizes[2] > 0
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.where("piece = 0").count() == sizes[3]
