"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(rng: random.Random, n_words: int) -> str:
    parts = ["an", "be", "tion", "ou", "re", "th", "le", "ing"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words))


def documents(spark, texts, extra: str = "", sources=None):
    """Documents 0, 1, ... with the given texts; ``extra`` adds columns whose names clash with inner ones."""
    rows = [(i, t, "en", (sources or ["s1", "s2", "s3"])[i % len(sources or "abc")], len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOC_SCHEMA)
    for name in extra.split():
        df = df.selectExpr("*", f"'x' AS {name}")
    return df
