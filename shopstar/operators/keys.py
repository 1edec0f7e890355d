"""Generated surrogate keys numbered 1, 2, 3, ... in a global sort order, without one task.

A global ``row_number()`` over an unpartitioned window pulls every row into a single task.
Instead the rows are range-partitioned on the sort key (Spark samples the key to choose
balanced bounds), sorted within each range, and numbered locally. Each range's start is the
running total of the row counts of the ranges before it: one small row per partition, so the
offset table is bounded by the partition count and safe to broadcast.

The sort key is extended with every other column as a tie-breaker, so the numbering is a
pure function of the rows: the same under any input split or order, and the same when a
lost task is recomputed. Rows that are exact copies are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.session import ensure_checkpoint_dir

_PART = "__sk_part"
_LOCAL = "__sk_local"
_OFFSET = "__sk_offset"


def add_surrogate_key(
    df: DataFrame,
    name: str,
    order_by: list[str],
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Prepend column ``name`` numbering rows from ``start`` without gaps, ascending by ``order_by``."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    tie = list(order_by) + [c for c in df.columns if c not in order_by]
    ordering: list[Column] = [F.col(c).asc_nulls_first() for c in tie]
    local = (
        df.repartitionByRange(n, *ordering)
        .sortWithinPartitions(*ordering)
        .withColumn(_PART, F.spark_partition_id())
        # monotonically_increasing_id is (partition index << 33) + position in the partition.
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33))
    )
    # Written once: counts and numbers must come from the same ranges, and a second run of the
    # range partitioning may draw other bounds.
    ensure_checkpoint_dir(spark)
    local = local.checkpoint()
    counts = local.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFFSET))
    keyed = local.join(F.broadcast(offsets), _PART).withColumn(
        name, (F.lit(start) + F.col(_OFFSET) + F.col(_LOCAL)).cast("long")
    )
    return keyed.select(name, *df.columns)


def next_key(existing: DataFrame | None, name: str) -> int:
    """First free key above the current maximum of an existing table (1 when empty or absent)."""
    if existing is None:
        return 1
    top = existing.agg(F.max(name)).first()[0]
    return 1 if top is None else int(top) + 1
