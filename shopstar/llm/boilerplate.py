"""Removing lines that many sites share, such as licence notes, banners and menus.

The number of distinct sites of each line is estimated with a HyperLogLog sketch per line hash.
Sketches merge, so each task sends one small row per line and no line gathers its copies in one
place. Only lines whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.llm.words import stored

SKETCH_LOG2 = 10


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _hash(line: Column) -> Column:
    """Lines are compared without the white space around them; blank lines get no hash."""
    bare = F.btrim(line, F.lit(" \t\r"))
    return F.when(bare != "", F.xxhash64(bare))


def line_hashes(docs: DataFrame, site: str = "source") -> DataFrame:
    """(site, doc_id, line_hash) for every line that isn't blank."""
    hashes = F.filter(F.transform(_lines(F.col("text")), _hash), lambda h: h.isNotNull())
    return docs.select(F.col(site).cast("string").alias("site"), "doc_id", F.explode(hashes).alias("line_hash"))


def widespread_lines(lines: DataFrame, min_sites: int = 8) -> DataFrame:
    """(line_hash, first_id): lines on at least ``min_sites`` sites and the smallest doc_id that has each.

    ``lines`` comes from line_hashes; rows with a null site or doc_id don't count.
    """
    lines = lines.dropna()
    margin = 4 * 1.04 / math.sqrt(2**SKETCH_LOG2)
    shared = lines.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LOG2))).alias("about"), F.min("doc_id").alias("first_id")
    )
    shared = stored(shared.where(F.col("about") >= math.floor(min_sites * (1 - margin))))
    sure = F.col("about") > math.ceil(min_sites * (1 + margin))
    close = shared.where(~sure).select("line_hash", "first_id")
    # A line's many copies on one site become one row in every task before they are dealt out.
    exact = (
        lines.select("line_hash", "site").distinct().join(close, "line_hash")
        .groupBy("line_hash", "first_id").agg(F.count("site").alias("sites"))
    )
    return stored(
        shared.where(sure).select("line_hash", "first_id").unionByName(
            exact.where(F.col("sites") >= min_sites).select("line_hash", "first_id")
        )
    )


def drop_widespread_lines(docs: DataFrame, min_sites: int = 8, site: str = "source") -> DataFrame:
    """``docs`` (doc_id, text, site) without the lines that at least ``min_sites`` sites share.

    The document with the smallest doc_id keeps its copy of such a line, so no text is lost from
    the whole; elsewhere every copy goes. The last column, removed_lines, counts them and replaces one of
    that name. All rows and other columns stay. Null texts stay null, blank lines stay, and rows without a doc_id stay as they are.
    """
    lines = stored(line_hashes(docs, site))
    shared = widespread_lines(lines, min_sites)
    drops = (
        lines.join(shared, "line_hash").where(F.col("doc_id") != F.col("first_id"))
        .groupBy("doc_id").agg(F.collect_set("line_hash").alias("hashes"))
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(drops, "doc_id", "left")
    lines = _lines(F.col("row.text"))
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("hashes", _hash(line)), F.lit(False)))
    changed = F.col("hashes").isNotNull()
    text = F.when(changed, F.array_join(kept, "\n")).otherwise(F.col("row.text"))
    removed = F.when(changed, F.size(lines) - F.size(kept)).otherwise(0)
    done = rows.select("row", text.alias("text"), removed.cast("int").alias("removed_lines"))
    columns = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "removed_lines"]
    return done.select(*columns, F.col("removed_lines"))
