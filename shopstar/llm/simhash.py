"""SimHash near-duplicates, found through a hierarchical index over Gray-ordered fingerprints.

Fingerprints that differ in at most d bits agree in full on one of d + 1 bit blocks. Each
distinct fingerprint goes to one group per block, chosen by the leading bits of that block.
Inside a group the fingerprints are sorted by their Gray rank, which puts similar bit patterns
side by side, and 32 neighbours at a time share a node that holds the bits on which they all
agree. Two nodes whose shared patterns differ in more than d bits are dropped with everything
below them. Groups that one pattern fills beyond a bound are split by further bits of the
fingerprint in the same way, so no group grows without limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.forest import merge
from shopstar.llm.words import id_in, id_out, spread, stored, words
from shopstar.operators.identity import connected_components

FANOUT = 32


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash over the text's word shingles, repeats included; 0 without words.

    A bit is set if it is set in more than half of the shingles' XXH64 values (seed 42).
    Fewer words than ``shingle`` make one shingle.
    """
    import xxhash

    found = words(text)
    if not found:
        return 0
    runs = map(b" ".join, zip(*(found[i:] for i in range(shingle)))) if len(found) >= shingle else [b" ".join(found)]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(r, 42) for r in runs]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at : at + 65_536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _nodes(shared: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parents of each FANOUT nodes in a row: the positions on which all agree, and their bits there."""
    starts = np.arange(0, len(bits), FANOUT)
    all_shared = np.bitwise_and.reduceat(shared, starts)
    differ = np.bitwise_or.reduceat(bits, starts) ^ np.bitwise_and.reduceat(bits, starts)
    shared_above = all_shared & ~differ
    return shared_above, bits[starts] & shared_above


def link_codes(codes: np.ndarray, distance: int) -> np.ndarray:
    """For each of the distinct codes, the position of the first code in its group of linked codes."""
    order = np.argsort(gray_rank(codes), kind="stable")
    levels = [(np.full(len(codes), ~np.uint64(0)), codes[order])]
    while len(levels[-1][1]) > FANOUT:
        levels.append(_nodes(*levels[-1]))
    root = np.arange(len(codes))
    top = np.arange(len(levels[-1][1]))
    a, b = (x.ravel() for x in np.meshgrid(top, top))
    todo = [(len(levels) - 1, a[a <= b], b[a <= b])]
    while todo:
        level, a, b = todo.pop()
        if len(a) > 4_096 * (1 if level else 1_024):
            half = len(a) // 2
            todo += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        shared, bits = levels[level]
        near = np.bitwise_count((bits[a] ^ bits[b]) & shared[a] & shared[b]) <= distance
        a, b = a[near], b[near]
        if level == 0:
            merge(root, a[a < b], b[a < b])
            continue
        below = len(levels[level - 1][1])
        step = np.arange(FANOUT)
        a = np.broadcast_to((a[:, None] * FANOUT + step)[:, :, None], (len(a), FANOUT, FANOUT)).ravel()
        b = np.broadcast_to((b[:, None] * FANOUT + step)[:, None, :], (len(b), FANOUT, FANOUT)).ravel()
        keep = (a <= b) & (b < below)
        todo.append((level - 1, a[keep], b[keep]))
    first = np.empty(len(codes), np.int64)
    first[order] = order[root]
    return first


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _parts(positions: list[int], count: int) -> list[int]:
    """The bit positions split into ``count`` masks."""
    return [_signed(sum(1 << int(p) for p in part)) for part in np.array_split(positions, count)]


def _grouped(codes: DataFrame, distance: int, group_rows: int) -> DataFrame:
    """(mask, bits, code): each code once per way in which it can agree with a linked one, in bounded groups."""
    n = codes.count()
    lead = max(1, int(np.ceil(np.log2(max(1, n / 4_096)))))
    blocks = [[int(p) for p in part] for part in np.array_split(range(63, -1, -1), distance + 1)]
    masks = [part[:lead] for part in blocks]
    free = {_parts(m, 1)[0]: [p for p in range(63, -1, -1) if p not in m] for m in masks}
    keyed = codes.select(F.explode(F.array(*map(F.lit, free))).alias("mask"), "code")
    done = None
    while True:
        keyed = keyed.withColumn("bits", F.col("code").bitwiseAND(F.col("mask")))
        full = stored(keyed.groupBy("mask", "bits").count().where(F.col("count") > group_rows).select("mask", "bits"))
        met = {r["mask"] for r in full.select("mask").distinct().collect()}
        fits = keyed.join(full, ["mask", "bits"], "left_anti") if met else keyed
        done = fits if done is None else done.unionByName(fits)
        finer = {m: free[m] for m in met if len(free[m]) > distance}
        if not met:
            return done
        if len(finer) < len(met):
            done = done.unionByName(keyed.where(~F.col("mask").isin(list(finer))).join(full, ["mask", "bits"], "left_semi"))
            if not finer:
                return done
        free, options = {}, []
        for mask, positions in finer.items():
            parts = _parts(positions, distance + 1)
            for part in parts:
                free[mask | part] = [p for p in positions if not (part >> p) & 1]
            options += [F.lit(mask), F.array(*(F.lit(mask | part) for part in parts))]
        keyed = (
            keyed.where(F.col("mask").isin(list(finer)))
            .join(full, ["mask", "bits"], "left_semi")
            .select(F.explode(F.element_at(F.create_map(*options), F.col("mask"))).alias("mask"), "code")
        )


def fingerprint_groups(codes: DataFrame, distance: int = 3, group_rows: int = 100_000) -> DataFrame:
    """(code, component) for every distinct ``code`` that has a link; component is the group's smallest code."""

    def links(group: pd.DataFrame) -> pd.DataFrame:
        own = group["code"].drop_duplicates().to_numpy()
        first = link_codes(own.view(np.uint64), distance)
        linked = first != np.arange(len(own))
        return pd.DataFrame({"src": own[linked], "dst": own[first[linked]]})

    edges = stored(
        _grouped(codes, distance, group_rows).groupBy("mask", "bits").applyInPandas(links, "src long, dst long").distinct()
    )
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return connected_components(ends, edges).withColumnRenamed("id", "code")


def simhash_components(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id reachable over links of at most ``distance`` differing
    bits. A null text counts as empty; texts without words share fingerprint 0. Rows with a null
    doc_id keep their row and never name a component unless every member lacks an id, when
    component_id is null. Repeated rows stay; an empty table gives an empty result.
    """

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "code": codes.view(np.int64)})

    texts = spread(docs.sparkSession, docs.select(id_in(), F.col("text").cast("string")))
    coded = stored(texts.mapInPandas(prints, "doc_id long, code long").select(id_out(), "code"))
    codes = stored(coded.groupBy("code").agg(F.min("doc_id").alias("first_id")))
    groups = fingerprint_groups(codes.select("code"), distance)
    named = codes.join(groups, "code", "left").withColumn("component", F.coalesce("component", "code"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = named.join(smallest, "component").select("code", "component_id")
    return coded.join(names, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One document of each SimHash group, that with the smallest doc_id; all columns stay.

    Rows that repeat a kept doc_id count as copies: one of them stays. Rows without a doc_id stay.
    """
    found = simhash_components(docs, shingle, distance)
    copies = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti")
    named = kept.where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    return named.unionByName(kept.where(F.col("doc_id").isNull()))
