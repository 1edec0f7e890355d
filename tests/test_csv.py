"""CSV files with line breaks in texts, differing column orders and records made malformed for the test."""

from __future__ import annotations

import random

import pytest

from shopstar.sources import csv
from shopstar.sources.csv import load_csv

SCHEMA = "id long, at timestamp_ntz, url string"


@pytest.fixture
def small_splits(spark):
    """Lets one small file be read in many splits; gives a function that lists them."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    yield lambda path: spark.read.text(path).selectExpr("_metadata.file_block_start").distinct().collect()
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _load(spark, folder, **files: str):
    from pyspark.sql import types as T

    (folder / "in").mkdir()
    for name, text in files.items():
        (folder / "in" / f"{name}.csv").write_bytes(text.encode())
    schema = T.StructType.fromDDL(SCHEMA)
    rows = load_csv(spark, str(folder / "in"), schema, str(folder / "out"))
    return {r.id: r.url for r in rows.collect()}, spark.read.parquet(str(folder / "out/counts")).first()


def test_texts_and_column_orders(spark, tmp_path):
    long_url = "/x" * 100_000
    got, counts = _load(
        spark, tmp_path,
        a=f'id,at,url\n1,2024-01-01 00:00:00.000001,"a ""q"", b\r\nc"\n2,2024-01-01 00:00:00.000000, \\y \n3,,\n4,,"{long_url}"\n',
        b='url,id,at\n/home,5,2024-01-01 00:00:00.000000\n',
    )
    assert got == {1: 'a "q", b\r\nc', 2: " \\y ", 3: None, 4: long_url, 5: "/home"}
    assert tuple(counts) == (5, 5, 0)


def test_malformed_records_are_set_aside(spark, tmp_path):
    got, counts = _load(
        spark, tmp_path,
        a="id,at,url\n1,,/a\nx,,/b\n2,,/c,more\n3,\n4,soon,/d\n5,,/e\n",
        b='id,at,url\n6,,/f\n7,,"/unclosed\n8,,/g\n9,,/h\n',
    )
    assert got == {1: "/a", 5: "/e", 6: "/f", 8: "/g", 9: "/h"}
    assert tuple(counts) == (10, 5, 5)


def test_one_file_is_read_by_many_tasks(spark, tmp_path, small_splits):
    rng = random.Random(3)
    # Made-up texts, some of which look like whole records or headers.
    parts = ["a", "é", ",", "\n", '"', "\r\n", "\n77,,/x", ",,", "id,at,url\n", " ", "x" * 300, '",\n"', "\n\n"]
    texts = {i: "".join(rng.choices(parts, k=rng.randint(1, 12))) for i in range(400)}
    quoted = {i: '"{}"'.format(t.replace('"', '""')) if set(t) & set(',"\r\n') else t for i, t in texts.items()}
    got, counts = _load(spark, tmp_path, a="id,at,url\n" + "\n".join(f"{i},,{t}" for i, t in quoted.items()))
    assert len(small_splits(str(tmp_path / "in"))) > 50
    assert got == texts
    assert tuple(counts) == (400, 400, 0)


def test_unclosed_quotes_cost_only_their_own_records(spark, tmp_path, small_splits):
    # Made-up damage: every 23rd record and the last one lack the closing quote.
    lines = [f'{i},,"/a, ""{i}""\nb"' if i % 5 == 0 else f"{i},,/{i}" for i in range(300)]
    bad = [*range(7, 300, 23), 299]
    for i in bad:
        lines[i] = f'{i},,"/never closed'
    got, counts = _load(spark, tmp_path, a="id,at,url\r\n" + "\r\n".join(lines))
    assert got == {i: f'/a, "{i}"\nb' if i % 5 == 0 else f"/{i}" for i in range(300) if i not in bad}
    assert tuple(counts) == (300, 300 - len(bad), len(bad))
    raw = spark.read.parquet(str(tmp_path / "out/records")).where("NOT fits").collect()
    assert sorted(r["_corrupt_record"] for r in raw) == sorted(f'{i},,"/never closed' for i in bad)


@pytest.mark.parametrize("seed", range(30))
def test_splits_never_change_the_records(seed):
    rng = random.Random(seed)
    for _ in range(100):
        lines = "".join(rng.choices(['"', '""', ",", "\n", "a", '"a', 'a"', ',"', '",', "\n"], k=rng.randint(0, 40))).split("\n")
        cuts = sorted({0, *rng.choices(range(len(lines)), k=rng.randint(0, 8))})
        splits = {a: lines[a:b] for a, b in zip(cuts, [*cuts[1:], len(lines)])}
        places = csv.text_places([(start, *csv._report(part)) for start, part in splits.items()])
        done, open_parts = [], {}
        for start, part in splits.items():
            owner, closes = places.get(start, (None, False))
            for text, broken, whole in csv.records(part, owner is not None, closes):
                if owner is not None or not whole:
                    open_parts.setdefault(start if owner is None else owner, []).append((text, broken))
                    if whole:
                        texts, faults = zip(*open_parts.pop(owner))
                        done.append(("\n".join(texts), any(faults)))
                else:
                    done.append((text, broken))
                owner = None if whole else owner
        assert not open_parts
        assert done == [(text, broken) for text, broken, _ in csv.records(lines)]


def test_unknown_columns_are_an_error(spark, tmp_path):
    with pytest.raises(ValueError, match="columns"):
        _load(spark, tmp_path, a="id,when,url\n1,,/a\n")
