"""Linking records whose names differ by small spelling variants.

Blocking by deletion neighbourhoods: every name key is expanded into itself
plus each variant with one character removed, and two keys meet when they
share a variant. That covers one inserted, deleted or substituted character,
and some differences of two. In each block the ids are compared with the
smallest one only, never all with all.

`connected_components` labels the groups of any graph of such links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import broadcast_if_small


def deletion_variants(key: Column) -> Column:
    """The key and all keys with exactly one character removed."""
    n = F.length(key)
    drops = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, n)),
    )
    return F.array_distinct(F.concat(F.array(key), F.when(n > 1, drops).otherwise(F.array())))


def name_clusters(records: DataFrame, evidence: list[str], most_edits: int = 2) -> DataFrame:
    """id, cluster_id and cluster_size of ids that agree in `evidence` and nearly in name.

    `records` has id (unique), name_key and the evidence columns, none null.
    Every member's name is within `most_edits` of the name of the cluster's
    centre, its smallest id: likeness to another member is not enough, so
    clusters do not grow along chains of similar names. Ids that are like a member
    only are clustered again among themselves, until none is left with a match.
    """
    clusters, pool = None, with_company(records, evidence)
    while True:
        found, pool = _centred(pool, evidence, most_edits)
        clusters = found if clusters is None else clusters.union(found)
        if pool.isEmpty():
            break
    sizes = clusters.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return clusters.join(sizes.hint("merge"), "cluster_id").select("id", "cluster_id", "cluster_size")


def with_company(records: DataFrame, evidence: list[str]) -> DataFrame:
    """The records that share a name variant and the evidence with another record, and perhaps a few more.

    Most names have no match, and each has as many variants as letters. Variants
    are therefore counted as hashes first, so that only records that can be linked
    are spelled out. Equal hashes of different variants let a record in needlessly.
    """
    hashes = F.transform(deletion_variants(F.col("name_key")), lambda variant: F.xxhash64(variant, *evidence))
    blocks = records.select("id", F.explode(hashes).alias("_block"))
    shared = broadcast_if_small(blocks.groupBy("_block").count().where("count > 1").select("_block").checkpoint())
    ids = blocks.join(shared, "_block", "left_semi").select("id").distinct().checkpoint()
    return records.join(broadcast_if_small(ids), "id", "left_semi").checkpoint()


def _centred(records: DataFrame, evidence: list[str], most_edits: int) -> tuple[DataFrame, DataFrame]:
    """Clusters (id, cluster_id) around the centres that no other centre claims, and the matched records left over.

    Variants are many times larger than Spark estimates, so the joins ask for a shuffle.
    """
    variants = records.select("id", "name_key", *evidence, F.explode(deletion_variants(F.col("name_key"))).alias("_variant"))
    centers = variants.groupBy("_variant", *evidence).agg(F.min(F.struct("id", "name_key")).alias("center"))

    def near(name: str, center: str) -> Column:
        return F.levenshtein(F.col(name), F.col(center)) <= most_edits

    links = (
        variants.join(centers.hint("merge"), ["_variant", *evidence])
        .where((F.col("id") != F.col("center.id")) & near("name_key", "center.name_key"))
        .groupBy("id", "name_key", *evidence)
        .agg(F.min("center").alias("center"))
        .checkpoint()
    )
    # A member of a centre that is itself a member goes to that one's centre, if it fits there.
    above = links.select(F.col("id").alias("_id"), F.col("center").alias("above"))
    linked = links.select(F.col("id").alias("_linked"))
    members = (
        links.join(above.hint("merge"), F.col("center.id") == F.col("_id"), "left")
        .withColumn("center", F.coalesce("above", "center"))
        .where(near("name_key", "center.name_key"))
        .join(linked.hint("merge"), F.col("center.id") == F.col("_linked"), "left_anti")
        .select("id", F.col("center.id").alias("cluster_id"))
        .checkpoint()
    )
    clusters = members.union(members.select("cluster_id", "cluster_id").distinct())
    return clusters, links.drop("center").join(members.hint("merge"), "id", "left_anti").checkpoint()


def connected_components(edges: DataFrame, src: str = "id", dst: str = "center") -> DataFrame:
    """(node, component) with the component's smallest node as its label.

    Each round gives every node the smallest label among itself and its
    neighbours, then the label that its label has reached, until no label
    changes. Labels so move in growing steps, and rounds grow with the
    logarithm of the longest chain.
    """
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).union(
        edges.select(F.col(dst).alias("a"), F.col(src).alias("b"))
    ).distinct().checkpoint()
    labels = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label")).select(
        F.col("a").alias("node"), "label"
    ).checkpoint()
    while True:
        spread = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("_l"))
        near = labels.join(spread, labels.node == spread.a, "left").select(
            "node", F.least("label", F.coalesce("_l", "label")).alias("label")
        ).checkpoint()
        reached = near.select(F.col("node").alias("_n"), F.col("label").alias("_far"))
        nxt = near.join(reached, near.label == reached._n, "left").select(
            "node", F.least("label", F.coalesce("_far", "label")).alias("label")
        ).checkpoint()
        changed = nxt.join(labels.withColumnRenamed("label", "_old"), "node").where(
            F.col("label") != F.col("_old")
        ).count()
        labels = nxt
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
