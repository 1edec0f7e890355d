"""Schema migrations of published warehouse tables: snapshot, rebuild, check, then replace.

The migration never edits a table in place. It copies the published version to a snapshot,
builds the new version from the snapshot, checks the new key, and only then publishes the new
version; if any step fails, readers keep seeing the old table. Re-running with the same run id
resumes: completed writes are skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.operators.quality import check_primary_key, conform_schema
from shopstar.plans.build import KeyCheckError
from shopstar.sources.store import Warehouse, new_run_id


def purchased_items_with_datetime(old: DataFrame) -> DataFrame:
    """The purchases fact with order_date as a timestamp: 00:00:00 of the old calendar date."""
    return conform_schema(old.withColumn("order_date", F.col("order_date").cast("timestamp_ntz")), schemas.FACT_PURCHASED_ITEMS)


def migrate_table(
    wh: Warehouse,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
    key: list[str],
    run_id: str | None = None,
) -> DataFrame:
    """Snapshot ``table``, rebuild it with ``transform``, check ``key``, then publish it."""
    run = run_id or new_run_id()
    wh.write_version(wh.table(table), f"{table}_snapshot", run)
    snapshot = wh.read_version(f"{table}_snapshot", run)
    wh.write_version(transform(snapshot), table, run)
    rebuilt = wh.read_version(table, run)
    if check_primary_key(rebuilt, key).limit(1).count():
        raise KeyCheckError(f"{table}: key {key} is not unique after migration; old version kept")
    wh.publish_replacing(run, {table: run})
    return wh.table(table)


def migrate_fact_purchased_items(wh: Warehouse, run_id: str | None = None) -> DataFrame:
    return migrate_table(wh, "fact_purchased_items", purchased_items_with_datetime, ["order_id", "product_id"], run_id)
