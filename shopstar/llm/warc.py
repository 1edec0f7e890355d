"""Web pages as WARC archives, and a fixity audit of archive copies over Merkle trees.

Records are hashed, ranges of consecutive records are hashed from them, wider ranges from narrower ones,
and the archive's root from its files. Two copies with one root are equal. Where roots differ, only the
branches that differ are followed down to the damaged records.

A range ends where a hash inside it says so, not after a fixed number of bytes. A record that became longer
or is missing therefore moves the offsets after it, but only changes the ranges around it.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.llm.words import stored

BREAK = "\r\n\r\n"
NEXT = BREAK + "WARC/"
#: Levels of ranges in every file; a range holds 16 parts on average.
LEVELS, BUCKETS = 5, 4_096
NODES = "file string, level int, node long, above long, digest string, offset long, length long, record_id string"
_LENGTH = re.compile(rb"\r\nContent-Length: *(\d+)", re.I)
_ID = re.compile(rb"\r\nWARC-Record-ID: *<([^>\r\n]*)>", re.I)


def write_warc(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """One gzipped WARC file per partition of ``pages`` (page_id, url, html), a resource record per row.

    A null url or html is written as empty; a line break in a url is escaped.
    """
    url = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    html = F.coalesce("html", F.lit(""))
    fields = [
        F.lit("WARC/1.1\r\nWARC-Type: resource"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {date}\r\nContent-Type: text/html"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("Content-Length: "), F.octet_length(html)),
    ]
    record = F.concat(F.concat_ws("\r\n", *fields), F.lit(BREAK), html)
    pages.select(record.alias("value")).write.option("lineSep", BREAK).option("compression", "gzip").text(path)


def split_records(pieces: Iterable[bytes]) -> Iterator[tuple[int, bytes, str]]:
    """(offset, record, record id) from a file cut before every line that could open a record.

    A piece that its header declares longer goes on in the next ones, as a page can hold such a line itself.
    Where no end fits the declared length, the header is damaged and the record ends with its first piece.
    """
    at, waiting, source = 0, [], iter(pieces)
    while True:
        if not waiting:
            waiting = list(itertools.islice(source, 1))
            if not waiting:
                return
        header = waiting[0].partition(BREAK.encode())[0]
        length, name = _LENGTH.search(header), _ID.search(header)
        want = len(header) + 8 + int(length[1]) if length else 0
        size, n = len(waiting[0]), 1
        while size < want < 2**31:
            if n == len(waiting):
                waiting += itertools.islice(source, 1)
            if n == len(waiting):
                break
            size, n = size + len(waiting[n]), n + 1
        n = n if size == want else 1
        record = b"".join(waiting[:n])
        yield at, record, name[1].decode("utf-8", "replace") if name else ""
        at, waiting = at + len(record), waiting[n:]


def file_tree(file: str, records: Iterable[tuple[int, bytes, str]]) -> Iterator[tuple]:
    """One row per record (level 0) and per range; the single range of the last level stands for the file."""
    numbers, hashes = [0] * (LEVELS + 2), [hashlib.sha256() for _ in range(LEVELS + 2)]

    def close(level: int) -> Iterator[tuple]:
        digest = hashes[level].hexdigest()
        yield file, level, numbers[level], numbers[level + 1], digest, None, None, None
        hashes[level] = hashlib.sha256()
        numbers[level] += 1
        if level < LEVELS:
            hashes[level + 1].update(digest.encode())
            if level + 1 < LEVELS and digest[level] == "0":
                yield from close(level + 1)

    for offset, record, name in records:
        digest = hashlib.sha256(record).hexdigest()
        yield file, 0, numbers[0], numbers[1], digest, offset, len(record), name
        numbers[0] += 1
        hashes[1].update(digest.encode())
        if digest[0] == "0":
            yield from close(1)
    open_ranges = hashlib.sha256().digest()
    for level in range(1, LEVELS + 1):
        if level == LEVELS or hashes[level].digest() != open_ranges:
            yield from close(level)


def archive_tree(spark: SparkSession, path: str) -> DataFrame:
    """Records and ranges of every gzipped WARC file under ``path``. A task reads its file record by record.

    ``file`` is the file's name without the run id that Spark puts into the names it writes.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["file"], batch["value"]))
        for file, values in itertools.groupby(rows, key=lambda row: row[0]):
            nodes = file_tree(file, split_records(_whole(value for _, value in values)))
            while part := list(itertools.islice(nodes, 10_000)):
                yield pd.DataFrame(part, columns=[c.split()[0] for c in NODES.split(", ")]).astype({"offset": "Int64", "length": "Int64"})

    name = F.regexp_replace(F.col("_metadata.file_name"), "-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", "")
    lines = spark.read.option("lineSep", NEXT).option("pathGlobFilter", "*.gz").text(path)
    return lines.select(name.alias("file"), F.col("value").cast("binary")).mapInPandas(parse, NODES)


def _whole(values: Iterator[bytes]) -> Iterator[bytes]:
    """The file's bytes again: what the reader took out between two values goes back to both."""
    before, start = next(values), b""
    for value in values:
        yield start + bytes(before) + BREAK.encode()
        before, start = value, b"WARC/"
    yield start + bytes(before)


def _parents(nodes: DataFrame, node: str) -> DataFrame:
    """Hashes of each node's few children, in order."""
    text = F.array_join(F.array_sort(F.collect_list(F.concat_ws(":", "file", "digest"))), "\n")
    return nodes.groupBy(F.expr(node).alias("bucket")).agg(F.sha2(text, 256).alias("digest"))


def _only_in_one(sides: list[DataFrame], *same: str) -> list[DataFrame]:
    """The rows of either side that have no counterpart on the other; repeated ones are counted off against each other."""
    nth = F.row_number().over(Window.partitionBy(*same).orderBy("node"))
    counted = [side.withColumn("nth", nth) for side in sides]
    keys = [side.select(*same, "nth") for side in counted]
    return [stored(a.join(b, [*same, "nth"], "left_anti").select(*sides[0].columns)) for a, b in zip(counted, reversed(keys))]


def audit_copies(spark: SparkSession, first: str, second: str) -> DataFrame:
    """file, offset, length, record_id and fault of the records in which two archive copies differ.

    fault is ``changed``, ``missing`` (only in the first copy) or ``extra`` (only in the second); the place is
    that in the first copy, or of an extra record in the second. Equal copies give no rows, nor do
    records that only stand in another order within their file.
    """
    trees = [stored(archive_tree(spark, path)) for path in (first, second)]
    files = [tree.where(F.col("level") == LEVELS) for tree in trees]
    buckets = [stored(_parents(f, f"pmod(xxhash64(file), {BUCKETS})")) for f in files]
    roots = [_parents(b.withColumn("file", F.col("bucket").cast("string")), "0").first() for b in buckets]
    if roots[0] == roots[1]:
        differing = [f.limit(0) for f in files]
    else:
        both = buckets[0].join(buckets[1].withColumnRenamed("digest", "other"), "bucket", "full_outer")
        wanted = stored(both.where(~F.col("digest").eqNullSafe(F.col("other"))).select("bucket"))
        differing = [f.join(wanted, F.expr(f"pmod(xxhash64(file), {BUCKETS})") == F.col("bucket"), "left_semi") for f in files]
        differing = _only_in_one(differing, "file", "digest")
    for level in range(LEVELS - 1, -1, -1):
        below = []
        for tree, bad in zip(trees, differing):
            up = bad.select("file", F.col("node").alias("above"))
            below.append(tree.where(F.col("level") == level).join(up, ["file", "above"], "left_semi").select(*tree.columns))
        differing = _only_in_one(below, "file", "digest")
    gone, new = _only_in_one(differing, "file", "record_id")
    changed = differing[0].join(gone.select("file", "node"), ["file", "node"], "left_anti")
    faults = [(changed, "changed"), (gone, "missing"), (new, "extra")]
    found = [rows.select("file", "offset", "length", "record_id", F.lit(fault).alias("fault")) for rows, fault in faults]
    return found[0].unionByName(found[1]).unionByName(found[2])
