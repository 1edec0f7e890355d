"""Warehouse folder with versioned tables and all-or-nothing publishing.

Layout under a root folder that every executor can reach::

    <root>/<table>/<run_id>/        one complete parquet version of a table (with _SUCCESS)
    <root>/<table>/<run_id>/month=<yyyy-MM>/    the same for a table kept by month
    <root>/_manifests/<run_id>/     what one published build consists of

A build writes each table into a fresh version folder in overwrite mode, so a retried or
restarted write replaces its own partial output and never appends twice. A version whose
``_SUCCESS`` marker exists is complete and is skipped on restart. The manifest is written
last, only after every table succeeded; readers take the newest complete manifest, so they
never see a mix of old and new tables.

The manifest names the version of every month on its own. An update writes only the months it
changes, and reading a table costs the same after many updates as after one.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Collection, Iterable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH = "month"
NO_MONTH = "none"


class Part(NamedTuple):
    """One line of a manifest: a table, or one month of it, in one version."""

    run_id: str
    table_name: str
    month: str | None
    version: str
    n_rows: int
    columns: str


_MANIFEST = "run_id string, table_name string, month string, version string, n_rows long, columns string"


def new_run_id() -> str:
    """A sortable id for a new build (UTC time to the microsecond)."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds a committed Spark write (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def by_month(df: DataFrame, date_col: str) -> DataFrame:
    """Add the month folder's column and bring each month together before it is written.

    Spark splits a month, or a single busy day, over as many tasks as its size needs.
    """
    month = F.coalesce(F.date_format(date_col, "yyyy-MM"), F.lit(NO_MONTH))
    return df.withColumn(MONTH, month).hint("rebalance", F.col(MONTH))


class Warehouse:
    """Tables of one warehouse root, published together by manifests."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/{version}"

    def write_version(self, df: DataFrame, table: str, version: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as one version of ``table`` unless that version is already complete."""
        path = self.version_path(table, version)
        if not is_complete(self.spark, path):
            writer = df.write.mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
        return path

    def read_version(self, table: str, version: str) -> DataFrame:
        return self.spark.read.parquet(self.version_path(table, version))

    def parts_of(self, run_id: str, table: str, df: DataFrame, version: str, monthly: bool = False) -> list[Part]:
        """Manifest lines of a written version; ``df`` is the table that was written, with its month column if ``monthly``."""
        columns = T.StructType([f for f in df.schema if not monthly or f.name != MONTH]).json()
        path = self.version_path(table, version)
        stored = self.spark.read.schema(df.schema).parquet(path)
        if not monthly:
            return [Part(run_id, table, None, version, stored.count(), columns)]
        months = stored.groupBy(MONTH).agg(F.count(F.lit(1)).alias("n")).collect()
        return [Part(run_id, table, r[MONTH], version, r["n"], columns) for r in months] or [Part(run_id, table, None, version, 0, columns)]

    def publish(self, run_id: str, versions: dict[str, str], monthly: Collection[str] = ()) -> DataFrame:
        """Record the given table versions, with their row counts, as the current warehouse.

        The tables named in ``monthly`` were written with a folder per month.
        """
        parts = []
        for table, version in versions.items():
            df = self.read_version(table, version)
            parts += self.parts_of(run_id, table, df, version, table in monthly)
        return self.publish_parts(run_id, parts)

    def publish_parts(self, run_id: str, parts: Iterable[Part]) -> DataFrame:
        """Record exactly these parts as the current warehouse."""
        path = f"{self.root}/_manifests/{run_id}"
        if not is_complete(self.spark, path):
            lines = [part._replace(run_id=run_id) for part in parts]
            self.spark.createDataFrame(lines, _MANIFEST).coalesce(1).write.mode("overwrite").json(path)
        return self.manifest(run_id)

    def publish_replacing(self, run_id: str, versions: dict[str, str]) -> DataFrame:
        """Publish new versions of some tables; every other table keeps its current version."""
        new = [p for t, v in versions.items() for p in self.parts_of(run_id, t, self.read_version(t, v), v)]
        return self.publish_parts(run_id, [p for p in self.parts() if p.table_name not in versions] + new)

    def parts(self, run_id: str | None = None) -> list[Part]:
        """The manifest lines of a build, of the newest by default; none where nothing is published yet."""
        try:
            lines = self.spark.read.schema(_MANIFEST).json(f"{self.root}/_manifests/*")
            wanted = F.col("run_id") == (run_id or lines.agg(F.max("run_id")).first()[0])
            return [Part(*row) for row in lines.where(wanted).collect()]
        except AnalysisException:
            return []

    def manifest(self, run_id: str | None = None) -> DataFrame:
        """(run_id, table_name, n_rows) of every table of a given build, or of the newest published one."""
        lines = self.spark.createDataFrame(self.parts(run_id), _MANIFEST)
        return lines.groupBy("run_id", "table_name").agg(F.sum("n_rows").alias("n_rows"))

    def read_parts(self, parts: Collection[Part]) -> DataFrame:
        """The rows of some parts of one table, with exactly its own columns."""
        columns = T.StructType.fromJson(json.loads(next(iter(parts)).columns))
        paths = [self.version_path(p.table_name, p.version) + (f"/{MONTH}={p.month}" if p.month else "") for p in parts if p.n_rows]
        return self.spark.read.schema(columns).parquet(*paths) if paths else self.spark.createDataFrame([], columns)

    def tables(self, run_id: str | None = None) -> dict[str, DataFrame]:
        """All tables of one build, the newest by default: a later publish can't mix into them."""
        grouped: dict[str, list[Part]] = {}
        for part in self.parts(run_id):
            grouped.setdefault(part.table_name, []).append(part)
        return {name: self.read_parts(parts) for name, parts in grouped.items()}

    def table(self, name: str, months: Collection[str] | None = None) -> DataFrame:
        """The published version of a table, or only some months of one that is kept by month."""
        parts = [p for p in self.parts() if p.table_name == name]
        if not parts:
            raise KeyError(f"table {name} is not published under {self.root}")
        chosen = [p if months is None or p.month in months else p._replace(n_rows=0) for p in parts]
        return self.read_parts(chosen)


class DuplicateKeyError(RuntimeError):
    """A load would repeat a key of the target table; nothing was written."""


def _require_key(df: DataFrame, key: list[str]) -> None:
    missing = [c for c in key if c not in df.columns]
    if missing:
        raise ValueError(f"the batch lacks the key columns {missing}")


def append_rows(spark: SparkSession, df: DataFrame, path: str, key: list[str]) -> int:
    """Insert rows into the table at ``path`` by column name; a repeated key rejects the whole batch.

    Columns of the table missing from ``df`` are inserted as NULL. The key check (within the
    batch and against the table) runs before anything is written. Returns the rows added.
    """
    try:
        existing = spark.read.parquet(path)
    except AnalysisException:
        existing = None
    cols = existing.columns if existing is not None else df.columns
    _require_key(df, key)
    batch = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(existing.schema[c].dataType).alias(c) for c in cols])
    if not batch.where(reduce(or_, [F.col(c).isNull() for c in key])).isEmpty():
        raise DuplicateKeyError(f"the batch has a NULL in its key {key}")
    if batch.groupBy(*key).count().where(F.col("count") > 1).limit(1).count():
        raise DuplicateKeyError(f"the batch repeats a key {key}")
    if existing is not None and batch.join(existing.select(*key), key, "left_semi").limit(1).count():
        raise DuplicateKeyError(f"the batch repeats a key {key} already in {path}")
    batch.write.mode("append").parquet(path)
    return batch.count()


def append_new_keys(spark: SparkSession, df: DataFrame, path: str, key: list[str]) -> int:
    """Insert only rows whose key is not yet in the table (one row per new key); existing rows win.

    Columns of the table that ``df`` lacks are inserted as NULL; a missing key column is an error.
    """
    _require_key(df, key)
    fresh, before = df.dropDuplicates(key), 0
    try:
        existing = spark.read.parquet(path)
    except AnalysisException:
        existing = None
    if existing is not None:
        before = existing.count()
        added = {f.name: F.lit(None).cast(f.dataType) for f in existing.schema if f.name not in df.columns}
        fresh = fresh.join(existing.select(*key), key, "left_anti").withColumns(added).select(*existing.columns)
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path).count() - before


def reload_table(df: DataFrame, path: str) -> None:
    """Empty a table and load it again (one overwrite; a rerun gives the same table)."""
    df.write.mode("overwrite").parquet(path)
