"""Typed CSV reading in parallel, with malformed records set aside rather than failing or vanishing.

A text in double quotes can hold line breaks, so where a record starts depends on all quotes before it.
Each split of a file therefore first reports what its quotes do to a text that is open when it starts, and
to none. Put together in file order, these reports tell every split whether it starts inside a text, and
the splits are then cut into records in parallel. Pieces of a record that lies in several splits are
joined afterwards.

A quote opens a text at the start of a field and closes it before a comma or the end of a line. A quote
inside a text that can only open one shows that the text before was never closed. The record with the
unclosed quote is then set aside, and reading goes on with the next line.
"""

from __future__ import annotations

import csv
import itertools
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.session import ensure_checkpoint_dir

CORRUPT = "_corrupt_record"
CLOSED, REOPENED = "closed", "reopened"
BATCH_CHARS = 8 << 20

_QUOTES = re.compile('"+')
_REPORT = "file string, start long, header string, after_none boolean, after_open boolean, first string, ended boolean"
_PIECE = "file string, owner long, start long, record string, broken boolean, layout int"


def after_line(line: str, inside: bool) -> tuple[bool, str | None, bool]:
    """(inside a text at the line's end, what first became of the text open at its start, stray quote seen)."""
    began, first, stray = inside, None, False
    for run in _QUOTES.finditer(line):
        odd = (run.end() - run.start()) % 2
        opens = run.start() == 0 or line[run.start() - 1] == ","
        closes = line[run.end() : run.end() + 1] in ("", ",") or line[run.end() :] == "\r"
        if not inside:
            inside = opens and bool(odd)
            stray |= opens and not odd and not closes
        elif odd and closes:
            inside, first = False, first or CLOSED
        elif odd and opens:
            if began and not first:
                return after_line(line, False)[0], REOPENED, False
            stray = True
        elif odd:
            stray = True
    return inside, first, stray


def _report(lines: Iterable[str]) -> tuple[bool, bool, str | None, bool]:
    """What a split's lines do to no text and to an open one; for this one also its first event, and whether its record ends."""
    after_none, after_open, first, ended = False, True, None, False
    for line in lines:
        if '"' in line:
            after_none = after_line(line, after_none)[0]
            after_open, event, _ = after_line(line, after_open)
            first = first or event
            ended |= event == REOPENED
        ended |= not after_open
    return after_none, after_open, first, ended


def text_places(reports: list[tuple]) -> dict[int, tuple[int | None, bool]]:
    """For the splits of one file, by start: the split in which the record open at its start began, and whether a text open at its end closes.

    Splits that neither start nor end inside a text are left out.
    """
    closes = [False]
    for _, _, _, first, _ in reversed(reports):
        closes.append(first == CLOSED or (first is None and closes[-1]))
    closes.reverse()
    places, owner = {}, None
    for i, (start, after_none, after_open, _, ended) in enumerate(reports):
        if owner is not None and not closes[i]:
            owner = None
        if after_none if owner is None else after_open:
            places[start] = owner, closes[i + 1]
            owner = start if owner is None or ended else owner
        else:
            if owner is not None:
                places[start] = owner, False
            owner = None
    return places


def records(lines: Iterable[str], continued: bool = False, closes: bool = False) -> Iterator[tuple[str, bool, bool]]:
    """(record, broken, whole at its end) from one split's lines.

    ``continued`` says that the first record began in an earlier split, ``closes`` that a text open at the end closes in a later one.
    """
    open_lines, opened, inside, broken = [], 0, continued, False

    def give_up() -> Iterator[tuple[str, bool, bool]]:
        yield "\n".join(open_lines[:opened]), True, True
        yield from ((line, after_line(line, False)[2], True) for line in open_lines[opened:])

    for line in lines:
        after, event, stray = after_line(line, inside) if '"' in line else (inside, None, False)
        if event == REOPENED:
            yield from give_up()
            open_lines, broken = [], False
            after, event, stray = after_line(line, False)
            inside = False
        open_lines.append(line)
        broken |= stray
        if after and (event or not inside):
            opened = len(open_lines)
        if not after:
            yield "\n".join(open_lines), broken, True
            open_lines, broken = [], False
        inside = after
    if open_lines:
        if closes:
            yield "\n".join(open_lines), broken, False
        else:
            yield from give_up()


def _splits(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, int, Iterator[str]]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (file, start), lines in itertools.groupby(rows, key=lambda row: row[:2]):
        yield file, start, (line for _, _, line in lines)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size; the text is the fourth column."""
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += 100 + len(row[3] or "")
        if size > BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)


def csv_records(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Every record of the CSV files under ``path``, typed by ``schema``, with its raw text where it doesn't fit.

    Columns are matched by header name, in whatever order a file has them. A record fits if it has the
    right number of fields, all of its values parse and its quotes are closed. Blank lines are no records.
    The lines are stored once in the shared checkpoint folder, so that both passes see the same splits.
    """
    names = schema.fieldNames()
    ensure_checkpoint_dir(spark)
    place = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    lines = spark.read.option("lineSep", "\n").text(path).select(*place, "value").checkpoint()

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start, found in _splits(batches):
            first = next(found).removeprefix("\ufeff") if header and start == 0 else None
            done = [[x] for x in (file, start, first, *_report(found))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(done, report_schema.types)], schema=report_schema)

    report_schema = pa.schema([("file", pa.string()), ("start", pa.int64()), ("header", pa.string()), ("after_none", pa.bool_()), ("after_open", pa.bool_()), ("first", pa.string()), ("ended", pa.bool_())])
    by_file: dict[str, list[tuple]] = {}
    order = {}
    for file, start, first, *effect in sorted(lines.mapInArrow(report, _REPORT).collect(), key=lambda row: row[:2]):
        by_file.setdefault(file, []).append((start, *effect))
        if first is not None:
            order[file] = tuple(next(csv.reader([first.rstrip("\r")]), ()))
    if odd := [h for h in order.values() if sorted(h) != sorted(names)]:
        raise ValueError(f"columns {odd[0]} of a file under {path} are not {names}")
    layouts = [h for h, _ in Counter(order.values()).most_common()] or [tuple(names)]
    # Only splits and files that differ from the usual are listed, so this stays small beside the data.
    layout_of = {file: n for file, h in order.items() if (n := layouts.index(h))}
    places = {file: found for file, reports in by_file.items() if (found := text_places(reports))}

    piece_schema = pa.schema([("file", pa.string()), ("owner", pa.int64()), ("start", pa.int64()), ("record", pa.string()), ("broken", pa.bool_()), ("layout", pa.int32())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for file, start, found in _splits(batches):
                if header and start == 0:
                    next(found)
                owner, closes = places.get(file, {}).get(start, (None, False))
                layout = layout_of.get(file, 0)
                for text, broken, whole in records(found, owner is not None, closes):
                    if owner is not None or not whole:
                        yield file, start if owner is None else owner, start, text, broken, layout
                    elif text.strip("\r"):
                        yield None, None, None, text.removesuffix("\r"), broken, layout
                    owner = None

        return _batches(rows(), piece_schema)

    pieces = lines.mapInArrow(cut, _PIECE)
    whole = pieces.where(F.col("owner").isNull()).select("record", "broken", "layout")
    if places:
        parts = F.array_sort(F.collect_list(F.struct("start", "record")))
        text = F.regexp_replace(F.array_join(F.transform(parts, lambda p: p["record"]), "\n"), r"\r\z", "")
        joined = pieces.where(F.col("owner").isNotNull()).groupBy("file", "owner", "layout")
        joined = joined.agg(text.alias("record"), F.bool_or("broken").alias("broken"))
        whole = whole.unionByName(joined.select("record", "broken", "layout"))

    options = {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "escape": '"', "multiLine": "true",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    }
    parsed = []
    for n, columns in enumerate(layouts):
        fields = ", ".join([*(f"`{c}` {schema[c].dataType.simpleString()}" for c in columns), f"{CORRUPT} string"])
        parsed.append(F.when(F.col("layout") == n, F.from_csv("record", fields, options)).alias(f"as_{n}"))
    typed = whole.select("record", "broken", *parsed)
    values = [F.coalesce(*(F.col(f"as_{n}")[c] for n in range(len(layouts)))).alias(c) for c in [*names, CORRUPT]]
    typed = typed.select("record", "broken", *values)
    misfit = F.when(F.col("broken") | F.col(CORRUPT).isNotNull(), F.col("record"))
    return typed.select(*names, misfit.alias(CORRUPT))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, quarantine: str, header: bool = True) -> DataFrame:
    """Rows of CSV files read with a declared schema; nothing is inferred.

    Records that don't fit the schema are written to ``quarantine`` as parquet, with their raw text
    and whatever fields did parse, before the good rows are returned.
    """
    raw = csv_records(spark, path, schema, header)
    bad = raw.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line"), *schema.fieldNames())
    bad.write.mode("overwrite").parquet(quarantine)
    return raw.where(F.col(CORRUPT).isNull()).select(*schema.fieldNames())


def load_csv(spark: SparkSession, path: str, schema: T.StructType, root: str) -> DataFrame:
    """The typed table of the CSV files, stored under ``root`` and read back.

    One write puts the rows into ``<root>/records/fits=true`` and the malformed records, with their raw text,
    into ``fits=false``. ``<root>/counts`` has the numbers of records.
    """
    raw = csv_records(spark, path, schema).withColumn("fits", F.col(CORRUPT).isNull())
    raw.write.mode("overwrite").partitionBy("fits").parquet(f"{root}/records")
    stored = spark.read.schema(T.StructType([*schema, T.StructField(CORRUPT, T.StringType()), T.StructField("fits", T.BooleanType())]))
    stored = stored.parquet(f"{root}/records")
    counts = stored.agg(F.count("*").alias("read"), F.count_if("fits").alias("loaded"), F.count_if(~F.col("fits")).alias("quarantined"))
    counts.write.mode("overwrite").parquet(f"{root}/counts")
    return stored.where("fits").select(*schema.fieldNames())
