"""WARC round trips, and audits that name exactly the damaged records."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopstar.llm import warc

SCHEMA = "page_id long, url string, html string, file string"


def pages(spark, changes=None, n=400):
    rows = [(i, f"http://a.example/{i}", f"<p>page {i} é\r\n\r\nWARC" + "x" * (i * 7 % 3_000), "f") for i in range(n)]
    rows += [(n, None, None, None), (None, "a\r\nb", "", None)] if n else []
    return spark.createDataFrame([(changes or {}).get(r[0], r) for r in rows], SCHEMA).coalesce(3)


def test_audit_names_only_damaged_records(spark, tmp_path):
    def audit(changes=None, drop=()):
        copy = str(tmp_path / f"copy-{len(list(tmp_path.iterdir()))}")
        warc.write_warc(pages(spark, changes).where(~F.coalesce(F.col("page_id").isin(*drop, -1), F.lit(False))), copy)
        return sorted((r["record_id"], r["fault"]) for r in warc.audit_copies(spark, str(tmp_path / "a"), copy).collect())

    warc.write_warc(pages(spark), str(tmp_path / "a"))
    read = warc.archive_tree(spark, str(tmp_path / "a")).where("level = 0").collect()
    assert sorted(r["record_id"] for r in read) == sorted(f"urn:page:{i}" for i in [*range(401), ""])
    assert audit() == []
    assert audit({300: (300, "http://a.example/300", "<q>page 300 é\r\n\r\nWARC" + "x" * 2_100, "f")}) == [("urn:page:300", "changed")]
    # One longer, one shorter and one missing record move everything after them.
    damage = {7: (7, "http://a.example/7", "short", "f"), 150: (150, "http://a.example/150", "long" * 4_000, "f")}
    assert audit(damage, drop=[301]) == [("urn:page:150", "changed"), ("urn:page:301", "missing"), ("urn:page:7", "changed")]


def test_extra_and_repeated_records(spark, tmp_path):
    rows = pages(spark, n=50).coalesce(1)
    warc.write_warc(rows, str(tmp_path / "a"))
    warc.write_warc(rows.unionByName(rows.where("page_id = 9")).coalesce(1), str(tmp_path / "b"))
    for copies, fault in (("ab", "extra"), ("ba", "missing")):
        found = warc.audit_copies(spark, *(str(tmp_path / c) for c in copies)).collect()
        assert [(r["record_id"], r["fault"]) for r in found] == [("urn:page:9", fault)]


def pieces(data: bytes) -> list[bytes]:
    mark = warc.NEXT.encode()
    return list(warc._whole(iter(data.split(mark))))


def test_damaged_headers_and_embedded_records(spark, tmp_path):
    record = "WARC/1.1\r\nWARC-Record-ID: <{}>\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    body = "a page about archives\r\n\r\nWARC/1.1\r\nis how they start"
    parts = [record.format(0, 4, "body"), record.format(1, "x", "body"), record.format(2, 99, "body"), record.format(3, len(body), body), record.format(4, 4, "body")]
    data = "".join(parts).encode()
    assert b"".join(pieces(data)) == data
    got = list(warc.split_records(pieces(data)))
    assert [r[2] for r in got] == ["0", "1", "2", "3", "4"]
    assert [r[1].decode() for r in got] == parts
    assert [r[0] for r in got] == [len("".join(parts[:i])) for i in range(5)]
    warc.write_warc(pages(spark, n=0), str(tmp_path / "e"))
    assert warc.audit_copies(spark, str(tmp_path / "e"), str(tmp_path / "e")).count() == 0
