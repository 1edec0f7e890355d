"""Validation, profiling and key repair of the shop sources.

Checks return small DataFrames (one row per rule, relation or bad key) and never collect
the data. Each check scans its table once: all rules of a table are one aggregation.
Anti-joins run on pre-aggregated distinct keys, so a hot key (a bot session holding a tenth
of all pageviews) is one row by the time it is shuffled against the parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar import schemas
from shopstar.functions.text import strip_blank_to_null


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ------------------------------------------------------------------ schema rules


def typed_value(raw: Column, source: T.DataType, target: T.DataType) -> Column:
    """``raw`` as the target type, or NULL if it doesn't fit: it fails to parse, overflows or would be rounded."""
    if source == target:
        return raw
    typed = raw.try_cast(target)
    if isinstance(target, (T.IntegralType, T.DecimalType)):
        exact = T.DecimalType(38, 18)
        return F.when(raw.try_cast(exact) == typed.try_cast(exact), typed)
    return typed


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Retype columns to a declared schema and add missing ones as NULL, in schema order.

    A value that doesn't fit its type stops the job; ``land_deliveries`` sets such rows aside instead.
    """
    cols = []
    for f in schema.fields:
        if f.name not in df.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        raw, source = F.col(f.name), df.schema[f.name].dataType
        value = typed_value(raw, source, f.dataType)
        if source != f.dataType:
            message = F.concat(F.lit(f"{f.name} is no {f.dataType.simpleString()}: "), raw.cast("string"))
            value = F.when(raw.isNotNull() & value.isNull(), F.raise_error(message)).otherwise(value)
        cols.append(value.alias(f.name))
    return df.select(*cols)


def validate_schema(tables: dict[str, DataFrame], with_types: bool = False) -> DataFrame:
    """Rows breaking the declared not-null (key) and length rules, per table, column and rule.

    One output row per rule, even when nothing breaks it. Length is counted in characters;
    NULL never breaks a length rule; repeated rows count each time. ``with_types=True`` adds,
    for every declared column, a ``type`` rule (non-NULL values that do not convert to the
    declared type) and a ``missing`` rule (every row, when the column is absent).
    """
    frames = []
    for name, df in tables.items():
        key = schemas.PRIMARY_KEYS[name][0]
        present = set(df.columns)
        rules: list[tuple[str, str, Column]] = [
            (key, "not_null", F.col(key).isNull() if key in present else F.lit(True))
        ]
        for t, col, limit in schemas.LENGTH_RULES:
            if t == name:
                rules.append((col, "length", F.length(F.col(col)) > F.lit(limit) if col in present else F.lit(False)))
        if with_types:
            for f in schemas.SOURCES[name].fields:
                if f.name not in present:
                    rules.append((f.name, "missing", F.lit(True)))
                    continue
                bad_type = F.col(f.name).isNotNull() & typed_value(F.col(f.name), df.schema[f.name].dataType, f.dataType).isNull()
                same = df.schema[f.name].dataType == f.dataType
                rules.append((f.name, "type", F.lit(False) if same else bad_type))
        counts = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
        stacked = [
            F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"r{i}").alias("n_bad"))
            for i, (col, rule, _) in enumerate(rules)
        ]
        frames.append(
            counts.select(F.explode(F.array(*stacked)).alias("r")).select(
                F.lit(name).alias("table_name"), "r.column_name", "r.rule", F.col("r.n_bad").cast("bigint").alias("n_bad")
            )
        )
    return _union_all(frames)


# ------------------------------------------------------------------ keys


def check_primary_key(df: DataFrame, cols: list[str], table_name: str = "") -> DataFrame:
    """Key values that have a NULL part or occur in two or more rows, with their row counts.

    The value is written as its parts in decimal text joined by ',' (a NULL part as '').
    """
    has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))
    bad = counted.where(has_null | (F.col("n_rows") > 1))
    return bad.select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(cols)).alias("key_columns"),
        F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]).alias("key_value"),
        "n_rows",
    )


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """``check_primary_key`` over every source key and the purchases grain of order_items."""
    checks = [(name, list(schemas.PRIMARY_KEYS[name])) for name in tables]
    if "order_items" in tables:
        checks.append(("order_items", ["order_id", "product_id"]))
    return _union_all([check_primary_key(tables[t], cols, t) for t, cols in checks])


def orphan_keys(
    child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None, null_aware: bool = False
) -> DataFrame:
    """Distinct non-NULL child key values with no parent row, and how many child rows hold each.

    ``null_aware=True`` applies SQL ``NOT IN (subquery)`` semantics instead: a NULL parent key
    means no row is an orphan, and an empty parent makes every child row one, NULL keys too.
    The parent is summarised first to one row (row count and NULL-key count), so the guard
    costs one small broadcast.
    """
    pk = parent_key or key
    child_keys = child.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    parent_keys = parent.select(F.col(pk).alias(key)).where(F.col(key).isNotNull()).distinct()
    plain = child_keys.where(F.col(key).isNotNull()).join(parent_keys, key, "left_anti")
    if not null_aware:
        return plain
    summary = parent.agg(F.count(F.lit(1)).alias("__n"), F.count_if(F.col(pk).isNull()).alias("__nulls"))
    empty = child_keys.join(F.broadcast(summary), F.col("__n") == 0, "left_semi")
    guarded = plain.join(F.broadcast(summary), (F.col("__n") > 0) & (F.col("__nulls") == 0), "left_semi")
    return empty.unionByName(guarded)


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """One row: child rows whose non-NULL reference matches no parent key (NULL passes)."""
    return orphan_keys(child, parent, key, parent_key).agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_bad")
    )


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """``check_foreign_key`` for every relation of the shop schema, one row each."""
    frames = []
    for child, col, parent, pcol in schemas.RELATIONS:
        if child in tables and parent in tables:
            frames.append(
                check_foreign_key(tables[child], tables[parent], col, pcol).select(
                    F.lit(child).alias("child_table"),
                    F.lit(col).alias("child_column"),
                    F.lit(parent).alias("parent_table"),
                    "n_bad",
                )
            )
    return _union_all(frames)


def delete_orphans(
    child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None, null_aware: bool = False
) -> DataFrame:
    """The child without rows whose non-NULL key names no parent; NULL-key rows and copies stay.

    Idempotent: the output has no orphan, so a second pass removes nothing. ``null_aware``
    follows ``NOT IN`` semantics as in ``orphan_keys`` (an empty parent removes every row).
    """
    return without_keys(child, orphan_keys(child, parent, key, parent_key, null_aware), key)


def without_keys(child: DataFrame, orphans: DataFrame, key: str) -> DataFrame:
    """The child without the rows whose key is listed in ``orphans``."""
    bad = orphans.select(key)
    return child.join(bad, child[key].eqNullSafe(bad[key]), "left_anti").select(*child.columns)


# ------------------------------------------------------------------ order sessions


def lowest_session_per_user(sessions: DataFrame) -> DataFrame:
    return (
        sessions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("website_session_id").alias("lowest_session_id"))
    )


def backfill_session_id(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Fill a NULL order session id with the buyer's lowest session id; other rows unchanged.

    The per-user minimum is a partial aggregation, so a shared account with a large share of
    all sessions costs one row. Idempotent.
    """
    lowest = lowest_session_per_user(sessions)
    joined = orders.join(lowest, "user_id", "left")
    filled = F.coalesce(F.col("website_session_id"), F.col("lowest_session_id"))
    return joined.select(*[filled.alias(c) if c == "website_session_id" else F.col(c) for c in orders.columns])


def count_orders_without_session(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row: orders whose user (NULL included) has no session at all."""
    users_with_sessions = sessions.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return orders.join(users_with_sessions, "user_id", "left_anti").agg(F.count(F.lit(1)).alias("n"))


def count_unattributed_orders(orders: DataFrame, sessions: DataFrame, fan_out: bool = True) -> DataFrame:
    """One row: orders with a NULL session id.

    With ``fan_out`` (the established count) an order whose buyer has k >= 1 sessions counts k
    times; otherwise each order counts once. Sessions are first counted per user.
    """
    missing = orders.where(F.col("website_session_id").isNull())
    if not fan_out:
        return missing.agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    per_user = sessions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("k"))
    return missing.join(per_user, "user_id", "left").agg(
        F.coalesce(F.sum(F.coalesce(F.col("k"), F.lit(1))), F.lit(0)).cast("bigint").alias("n")
    )


def users_without_session(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Distinct non-NULL buyers that have no session."""
    with_sessions = sessions.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return (
        orders.select("user_id")
        .where(F.col("user_id").isNotNull())
        .distinct()
        .join(with_sessions, "user_id", "left_anti")
    )


# ------------------------------------------------------------------ clean-up


def dedupe_rows(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per key for a table whose rows sharing a key are exact copies."""
    return df.dropDuplicates(key)


def clean_source(df: DataFrame, key: str) -> DataFrame:
    """Strip edge white space from text columns (empty becomes NULL), drop NULL keys, one row per key.

    Rows sharing a key are copies in the sources, so after cleaning they collapse to one.
    """
    cols = [
        strip_blank_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols).where(F.col(key).isNotNull()).dropDuplicates([key])


# ------------------------------------------------------------------ profiling


def join_row_count(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` matching ``right`` on ``key``, counting fan-out (right pre-counted per key)."""
    per_key = right.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("k"))
    return left.join(per_key, key).agg(F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("n"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col)


def value_range(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.min(col).alias("earliest"), F.max(col).alias("latest"))


def time_ranges(tables: dict[str, DataFrame], col: str = "created_at") -> DataFrame:
    """Earliest and latest ``col`` of each table, one row per table."""
    return _union_all(
        [value_range(df, col).select(F.lit(name).alias("table_name"), "earliest", "latest") for name, df in tables.items()]
    )


def preview(df: DataFrame, order_by: list[str], n: int = 10, cols: list[str] | None = None) -> DataFrame:
    """The first n rows by ``order_by`` (a per-partition top-n, not a full sort)."""
    out = df.select(*cols) if cols else df
    return out.orderBy(*[F.asc_nulls_last(c) for c in order_by]).limit(n)


def join_key_sample(left: DataFrame, right: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The first n (left key, right key) pairs of a left join on ``key``, both ascending, NULLs last.

    A matching pair is always (k, k), so the pairs follow from counts: the n smallest left
    rows are the only ones that can reach the output, the right side is counted per key for
    just those keys (a broadcast of at most n keys), and each left row is repeated once per
    match, at most n times. No join input grows with a hot key.
    """
    candidates = left.select(F.col(key).alias("left_key")).orderBy(F.asc_nulls_last("left_key")).limit(n)
    wanted = candidates.where(F.col("left_key").isNotNull()).distinct()
    matches = (
        right.select(F.col(key).alias("right_key"))
        .join(F.broadcast(wanted), F.col("right_key") == F.col("left_key"), "left_semi")
        .groupBy("right_key")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    paired = candidates.join(matches, F.col("left_key") == F.col("right_key"), "left")
    repeats = F.when(F.col("k").isNull(), F.array(F.lit(None).cast("long"))).otherwise(
        F.array_repeat(F.col("right_key"), F.least(F.col("k"), F.lit(n)).cast("int"))
    )
    pairs = paired.select("left_key", F.explode(repeats).alias("right_key"))
    return pairs.orderBy(F.asc_nulls_last("left_key"), F.asc_nulls_last("right_key")).limit(n)
