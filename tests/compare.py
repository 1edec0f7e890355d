"""Row comparison helpers for Spark results against expected-result SQL run in DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else None
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(spark_df, duck_con, sql: str, ordered: bool = False) -> None:
    got = norm_rows(spark_df.collect())
    want = norm_rows(duck_con.execute(sql).fetchall())
    if ordered:
        assert got == want
    else:
        assert Counter(got) == Counter(want), _diff(got, want)


def _diff(got, want) -> str:
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:5]
    missing = list((w - g).elements())[:5]
    return f"{len(got)} rows vs {len(want)}; unexpected {extra}; missing {missing}"
