"""Landing: consolidate source tables into one warehouse folder with their declared types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar import schemas
from shopstar.operators.quality import conform_schema, typed_value


def land_tables(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table to ``<root>/<name>`` with its declared schema; return rows landed per table.

    Content is unchanged: nothing is dropped, repaired or deduplicated, and a value that doesn't fit its
    type stops the landing. Each write replaces the table (overwrite), so a rerun gives the same tables
    and counts, never appended copies. The counts are read back from what was written.
    """
    first = next(iter(tables.values()))
    spark = first.sparkSession
    counts = []
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        conform_schema(df, schemas.SOURCES[name]).write.mode("overwrite").parquet(path)
        landed = spark.read.schema(schemas.SOURCES[name]).parquet(path)
        counts.append(landed.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows"))
    return reduce(DataFrame.unionByName, counts)


def _faults(df: DataFrame, name: str, schema: T.StructType) -> Column:
    """(column_name, raw_value) of every value of a row that breaks its column's type or length."""
    limits = {column: limit for table, column, limit in schemas.LENGTH_RULES if table == name}
    found = []
    for field in schema:
        if field.name in df.columns:
            raw = F.col(field.name)
            breaks = typed_value(raw, df.schema[field.name].dataType, field.dataType).isNull()
            if field.name in limits:
                breaks |= F.length(raw.cast("string")) > limits[field.name]
            fault = F.struct(F.lit(field.name).alias("column_name"), raw.cast("string").alias("raw_value"))
            found.append(F.when(raw.isNotNull() & breaks, fault))
    return F.array_compact(F.array(*found))


def land_deliveries(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Land tables delivered as text, or in other types than declared; return every value that doesn't fit.

    One pass over each delivery writes the rows that fit, typed, to ``<root>/<name>/fits=true`` and the others
    to ``fits=false``, with all their values as delivered. NULL always fits; a row is rejected whole.
    ``<root>/_counts`` has the rows delivered, landed and rejected per table. A rerun replaces all of it.

    Returned are (table_name, row_id, column_name, raw_value, n_rows), once for all copies of a row; n_rows
    counts the delivered rows with this id. The id is the table's first column, NULL where it doesn't fit itself.
    """
    spark = next(iter(tables.values())).sparkSession
    values, counts = [], []
    for name, df in tables.items():
        schema, key, path = schemas.SOURCES[name], schemas.PRIMARY_KEYS[name][0], f"{root.rstrip('/')}/{name}"
        checked = df.select(F.struct("*").alias("delivered"), _faults(df, name, schema).alias("faults"))
        fits = F.size("faults") == 0
        typed = [
            typed_value(F.col("delivered")[f.name], df.schema[f.name].dataType, f.dataType).alias(f.name)
            if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema
        ]
        landing = checked.select(*typed, F.when(~fits, F.col("delivered")).alias("delivered"), "faults", fits.alias("fits"))
        landing.write.mode("overwrite").partitionBy("fits").parquet(path)

        # Counted by folder, from the written files' footers. An Observation would keep Spark ML models of the same
        # session from scoring: they hold the session, which can't be sent to tasks once it has observed anything.
        stored = spark.read.schema(T.StructType([*landing.schema])).parquet(path)
        found = {r["fits"]: r["count"] for r in stored.groupBy("fits").count().collect()}
        landed, rejected_rows = found.get(True, 0), found.get(False, 0)
        counts.append((name, landed + rejected_rows, landed, rejected_rows))
        rejected = stored.where(~F.col("fits")).select(F.col(key).alias("row_id"), F.explode("faults").alias("fault"))
        rejected = rejected.select("row_id", "fault.*").distinct()
        ids = rejected.select(F.col("row_id").alias("id")).distinct()
        copies = stored.select(F.col(key).alias("id")).join(ids.withColumnRenamed("id", "bad"), F.col("id").eqNullSafe(F.col("bad")), "left_semi")
        copies = copies.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
        listed = rejected.join(copies, F.col("row_id").eqNullSafe(F.col("id")))
        values.append(listed.select(F.lit(name).alias("table_name"), "row_id", "column_name", "raw_value", "n_rows"))
    totals = spark.createDataFrame(counts, "table_name string, delivered long, landed long, rejected long")
    totals.write.mode("overwrite").parquet(f"{root.rstrip('/')}/_counts")
    return reduce(DataFrame.unionByName, values)
