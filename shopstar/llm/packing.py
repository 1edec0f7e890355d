"""Packing tokenised documents into as few fixed-length training sequences as possible.

Pieces are dealt over groups, and each group is packed by best-fit decreasing. Dual feasible
functions give a lower bound on the sequences a group needs; a group that meets its bound is
certified optimal. Groups that miss theirs exchange their documents and are packed again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.words import encoder, id_in, id_out, spread, stored

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """The documents' token ids, each followed by ``end_id``, cut every ``capacity`` tokens.

    ``tokenizer`` is a tokenizer file's path on the driver. Null texts count as empty and give
    the end id alone. One row per piece: its place in the document, length and checksum.
    """
    with open(tokenizer, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary.value).encode
        for batch in batches:
            rows = []
            for at, ids in enumerate(encode(batch["text"])):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    rows.append((at, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["at", "piece", "start", "length", "ids_crc32"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy()[out.pop("at")])
            yield out

    texts = docs.select(id_in(), F.col("text").cast("string"))
    return spread(docs.sparkSession, texts).mapInPandas(cut, PIECES).withColumn("doc_id", id_out())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each item: longest first, each into the fullest bin that still holds it."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n = 0, 0  # bit r of rooms: a bin with room r is open
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, own, n = capacity, n, n + 1
        bins[item], offsets[item] = own, capacity - room
        if room > size:
            open_bins[room - size].append(own)
            rooms |= 1 << (room - size)
    return bins, offsets


def bins_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins for these lengths.

    For each t up to half the capacity, the function that lifts lengths over capacity - t to the
    full capacity and drops those under t to nothing is dual feasible: what any one bin holds
    still sums to at most the capacity. The best t gives the bound.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    n, total = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    t = np.arange(0, capacity // 2 + 1)
    below = np.where(t > 0, total[np.maximum(t, 1) - 1], 0)
    lifted = (n[-1] - n[capacity - t]) * capacity + total[capacity - t] - below
    return int(-(-lifted.max() // capacity))


def _pack(pieces: DataFrame, groups: int, first_group: int, capacity: int) -> DataFrame:
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy(np.int64)
        bins, group["offset"] = best_fit_decreasing(lengths, capacity)
        group["sequence_id"] = group["pack_group"] * 2**32 + bins
        group["spare"] = bins.max() + 1 - bins_needed(lengths, capacity)
        return group

    dealt = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(first_group)), F.lit(groups)) + first_group
    return stored(
        pieces.withColumn("pack_group", dealt).withColumn("doc_id", id_in())
        .groupBy("pack_group")
        .applyInPandas(pack, f"{PIECES}, pack_group long, offset long, sequence_id long, spare long")
        .withColumn("doc_id", id_out())
    )


def pack_pieces(pieces: DataFrame, capacity: int = 4096, group_pieces: int = 200_000) -> DataFrame:
    """``pieces`` (see token_pieces) with sequence_id and offset; repeated rows are packed each.

    A sequence's pieces follow each other without gaps from offset 0. Groups of about
    ``group_pieces`` exchange documents for as long as this saves sequences.
    """
    pieces = stored(pieces)
    groups = -(-max(1, pieces.count()) // group_pieces)
    packed, done, first = _pack(pieces, groups, 0, capacity), None, groups
    while True:
        spare = packed.where("spare > 0").agg(F.countDistinct("pack_group"), F.countDistinct("sequence_id")).first()
        certified = packed.where("spare = 0")
        if spare[0] < 2:
            done = packed if done is None else done.unionByName(packed)
            break
        again = _pack(packed.where("spare > 0").select(*pieces.columns), spare[0], first, capacity)
        saved = spare[1] - again.agg(F.countDistinct("sequence_id")).first()[0]
        kept = certified if saved > 0 else packed
        done = kept if done is None else done.unionByName(kept)
        if saved <= 0:
            break
        packed, first = again, first + spare[0]
    return done.select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) placed in sequences of at most ``capacity`` tokens.

    Other columns are left out. An empty table gives an empty result.
    """
    return pack_pieces(token_pieces(docs, tokenizer, capacity), capacity)
