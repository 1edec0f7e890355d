"""Read the shop source tables with their declared schemas.

A source folder holds one parquet table per name (``<folder>/<name>.parquet``). Reading with
the declared ``StructType`` means nothing is inferred and a drifted source type fails fast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstar import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table, typed by its declared schema when it has one."""
    reader = spark.read
    schema = schemas.ALL_TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_sources(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    """The shop source tables of a folder, keyed by table name."""
    return {n: read_table(spark, folder, n) for n in (names or schemas.SOURCES)}
