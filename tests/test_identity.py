"""Identity clusters against a plain union-find over the same linking rules."""

from __future__ import annotations

import pytest

from shopstar import jobs
from shopstar.operators.identity import connected_components
from shopstar.sources.tables import read_table


def _norm(s):
    if s is None:
        return None
    s = s.strip().lower()
    return s or None


def union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_email, by_name = {}, {}
    for r in rows:
        if r.user_id is None:
            continue
        parent.setdefault(r.user_id, r.user_id)
        e = _norm(r.email)
        if e:
            by_email.setdefault(e, []).append(r.user_id)
        parts = [_norm(r.first_name), _norm(r.last_name), _norm(r.billing_city)]
        if all(parts):
            by_name.setdefault(tuple(parts), []).append(r.user_id)
    for groups in (by_email, by_name):
        for ids in groups.values():
            for i in ids[1:]:
                union(ids[0], i)
    comp = {u: find(u) for u in parent}
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    return {u: (c, size[c]) for u, c in comp.items()}


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_clusters_match_union_find(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    want = union_find_clusters(read_table(spark, folder, "users").collect())
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in jobs.user_identity_clusters(spark, folder).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def test_components_chain_through_long_paths(spark):
    # A path 1-2-...-40 needs many rounds without pointer jumping.
    vertices = spark.createDataFrame([(i,) for i in range(1, 41)] + [(100,)], "id long")
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)], "src long, dst long")
    got = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert all(got[i] == 1 for i in range(1, 41)) and got[100] == 100


def test_clusters_with_a_giant_shared_email(spark, sf001):
    from pyspark.sql import functions as F

    from shopstar.operators.identity import user_identity_clusters

    from .test_skew import SKEW_CONF

    users = read_table(spark, sf001, "users")
    # Made-up hot key: a third of the accounts get one shared address.
    hot = users.withColumn(
        "email", F.when(F.col("user_id") % 3 == 0, F.lit("shared@example.com")).otherwise(F.col("email"))
    ).repartition(8)
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        got = {r.user_id: (r.cluster_id, r.cluster_size) for r in user_identity_clusters(hot).collect()}
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    want = union_find_clusters(hot.collect())
    assert got == want
    assert max(size for _, size in got.values()) >= users.select("user_id").distinct().count() // 3


def test_links_chain_and_blanks_never_link(spark):
    from shopstar import schemas
    from shopstar.operators.identity import user_identity_clusters

    # Made-up accounts: 1-2 share an email (case and spaces differ), 2-3 share name and city,
    # 4 and 5 have blank emails and no city, 6 repeats 1's row exactly.
    rows = [
        (1, "Ana", "Lind", " Ana@Mail.test ", "Oslo", None, None),
        (2, "Ana", "Lind", "ana@mail.test", "Bergen", None, None),
        (3, " ana", "LIND ", None, "bergen", None, None),
        (4, "Bo", "Berg", "  ", None, None, None),
        (5, "Bo", "Berg", "", None, None, None),
        (1, "Ana", "Lind", " Ana@Mail.test ", "Oslo", None, None),
    ]
    users = spark.createDataFrame(rows, schemas.USERS)
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in user_identity_clusters(users).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}
