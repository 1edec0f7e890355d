"""Customer identity resolution: accounts that belong to one person, as connected components.

Two accounts are linked when their normalised emails match, or when their normalised first
name, last name and billing city all match. Links never enumerate pairs inside a group:
each group contributes one edge from every member to the group's smallest id (a star), so a
group of k accounts yields k - 1 edges however large it is. Components are then found by
iterative min-label propagation with pointer jumping, one distributed join round per
iteration, cutting the lineage with a reliable ``checkpoint()`` each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.functions.text import normalise_key
from shopstar.session import ensure_checkpoint_dir

_SEP = "\u0001"


def identity_keys(users: DataFrame) -> DataFrame:
    """One row per user id with its email key and its (name, city) key, NULL when not usable."""
    first, last, city = (normalise_key(F.col(c)) for c in ("first_name", "last_name", "billing_city"))
    name_key = F.when(first.isNotNull() & last.isNotNull() & city.isNotNull(), F.concat_ws(_SEP, first, last, city))
    return (
        users.where(F.col("user_id").isNotNull())
        .select("user_id", normalise_key(F.col("email")).alias("email_key"), name_key.alias("name_key"))
        .dropDuplicates(["user_id"])
    )


def star_edges(keys: DataFrame, key: str) -> DataFrame:
    """Edges (src, dst) from each member of a key group to the group's smallest user id."""
    members = keys.select("user_id", key).where(F.col(key).isNotNull())
    anchors = members.groupBy(key).agg(F.min("user_id").alias("anchor"))
    return (
        members.join(anchors, key)
        .where(F.col("user_id") != F.col("anchor"))
        .select(F.col("user_id").alias("src"), F.col("anchor").alias("dst"))
    )


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) where component is the smallest id reachable from id through ``edges``.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` and is treated as
    undirected. Each round every vertex takes the smallest label among itself and its
    neighbours, then the label of its label (pointer jumping), until no label changes.
    """
    spark = vertices.sparkSession
    ensure_checkpoint_dir(spark)
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = both.checkpoint()
    labels = vertices.select("id", F.col("id").alias("component")).checkpoint()
    while True:
        offers = (
            both.join(labels.select(F.col("id").alias("src"), F.col("component").alias("offer")), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("offer").alias("offer"))
        )
        step = labels.join(offers, "id", "left").select(
            "id", F.least("component", F.coalesce("offer", "component")).alias("component")
        )
        hop = step.select(F.col("id").alias("component"), F.col("component").alias("hop"))
        jumped = step.join(hop, "component", "left").select(
            "id", F.least("component", F.coalesce("hop", "component")).alias("component")
        )
        jumped = jumped.checkpoint()
        changed = (
            jumped.join(labels.withColumnRenamed("component", "before"), "id")
            .where(F.col("component") != F.col("before"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels


def user_identity_clusters(users: DataFrame) -> DataFrame:
    """(user_id, cluster_id, cluster_size): cluster_id is the smallest user id of the cluster."""
    keys = identity_keys(users)
    edges = star_edges(keys, "email_key").unionByName(star_edges(keys, "name_key"))
    components = connected_components(keys.select(F.col("user_id").alias("id")), edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("id").alias("user_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )
