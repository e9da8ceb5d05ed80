"""A manifest of hash trees, by which any single document can be verified.

Every document is a leaf. The leaves of a language, in order of doc_id, form a
tree whose root is the language's; these roots, in order of language, form the
tree of the whole dataset. A document is proven by the hashes beside its path:
whoever knows the root can check a copy of the document without the others.

The rank of a leaf is written as digits, one column each. Grouping by all but
the lowest digit joins neighbours under their parent, as an array of structs;
the next grouping drops the next digit, and so on, until a block of
`fanout ** digits` leaves is one nested row. The roots of the blocks are the
leaves of the tree above, which is built alike. On the way back each block
learns the hashes beside its own path once, and a transform and an explode turn
it into its leaves and theirs. So no row grows beyond a block, and no leaf is
joined with its proof.

Rules for odd input: nulls have a mark of their own in the hash and come first
in each order; rows that repeat a doc_id are leaves of their own, ordered by
hash; a table without rows gives none.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.session import broadcast_if_small

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
NO_SIBLINGS = "cast(array() as array<struct<before: string, after: string>>)"


def document_digest(**replaced: Column) -> Column:
    """SHA-256 of a document's fields, each as its size in bytes and its value.

    `replaced` gives other values for single columns, as in `n_chars=F.lit(3)`.
    """

    def field(name: str) -> Column:
        value = replaced.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, LEAF_COLUMNS)), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["hash"]), "")


def _ranked(leaves: DataFrame) -> DataFrame:
    """Numbers the trees (0 on, by language) and the leaves of each, without gathering a tree in one task.

    Rows are sorted over all tasks. Each stretch of a tree within a task then needs only
    the number of the tree's leaves in the tasks before.
    """
    order = [F.col("lang").asc_nulls_first(), F.col("item.doc_id").asc_nulls_first(), F.col("hash")]
    rows = (
        leaves.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("task", F.shiftright("place", 33))
        .checkpoint()
    )
    stretches = rows.groupBy("lang", "task").agg(F.min("place").alias("first"), F.count("*").alias("leaves"))
    tree = Window.partitionBy("lang")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    known = stretches.select(
        F.col("lang").alias("of"),
        F.col("task").alias("within"),
        (F.coalesce(F.sum("leaves").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("leaves").over(tree).alias("size"),
        (F.dense_rank().over(Window.orderBy(F.col("lang").asc_nulls_first())) - 1).cast("long").alias("tree"),
    )
    same = (F.col("task") == F.col("within")) & F.col("lang").eqNullSafe(F.col("of"))
    return rows.join(broadcast_if_small(known), same).select(
        "tree", "size", (F.col("place") + F.col("shift")).alias("rank"), "hash", "item"
    )


def _blocks(nodes: DataFrame, fanout: int, digits: int) -> DataFrame:
    """One row per block of `fanout ** digits` neighbours: its root, and the nested structs `below` it."""
    names = [f"digit{i}" for i in range(digits)]
    rows = nodes.select(
        "tree",
        "size",
        F.expr(f"rank div {fanout**digits}").alias("block"),
        "hash",
        F.col("item").alias("below"),
        *[F.expr(f"(rank div {fanout**i}) % {fanout}").alias(name) for i, name in enumerate(names)],
    ).repartition("tree", "block")
    for level, name in enumerate(names):
        children = F.array_sort(F.collect_list(F.struct(F.col(name).alias("digit"), "hash", "below")))
        rows = (
            rows.groupBy("tree", "size", "block", *names[level + 1 :])
            .agg(children.alias("below"))
            .withColumn(
                "hash",
                # A tree that is down to one node at this level has its root already.
                F.when(F.col("size") > fanout**level, F.sha2(_joined(F.col("below")), 256)).otherwise(
                    F.col("below")[0]["hash"]
                ),
            )
        )
    return rows


def _unfolded(blocks: DataFrame, fanout: int, digits: int) -> DataFrame:
    """The items of every block, each with the siblings along its path, lowest first."""

    def children(level: int) -> Callable[[Column], Column]:
        def of(node: Column) -> Column:
            def step(child: Column, i: Column) -> Column:
                beside = F.struct(
                    _joined(F.slice(node["below"], F.lit(1), i)).alias("before"),
                    _joined(F.slice(node["below"], i + 2, F.lit(fanout))).alias("after"),
                )
                lower = F.when(F.col("size") > fanout**level, F.concat(F.array(beside), node["siblings"]))
                siblings = F.coalesce(lower, node["siblings"]).alias("siblings")
                return F.struct(child["below"].alias("below"), siblings, child["hash"].alias("hash"))

            return F.transform(node["below"], step)

        return of

    opened = F.array(F.struct("below", "siblings", "hash"))
    for level in reversed(range(digits)):
        opened = F.flatten(F.transform(opened, children(level)))
    return blocks.select("tree", "subroot", "root", F.explode(opened).alias("node")).select(
        "tree",
        "subroot",
        "root",
        F.col("node.below").alias("item"),
        F.col("node.hash").alias("hash"),
        F.col("node.siblings").alias("siblings"),
    )


def _proven(nodes: DataFrame, top: Callable[[DataFrame], DataFrame], fanout: int, digits: int) -> DataFrame:
    """`nodes` with their siblings up to the root; `top` continues the paths of finished trees."""
    blocks = _blocks(nodes, fanout, digits).checkpoint()
    if blocks.where("block > 0").isEmpty():
        above = top(blocks.select("tree", "hash")).withColumn("block", F.lit(0).cast("long"))
    else:
        higher = blocks.select(
            "tree",
            F.expr(f"(size + {fanout**digits - 1}) div {fanout**digits}").alias("size"),
            F.col("block").alias("rank"),
            "hash",
            F.col("block").alias("item"),
        )
        above = _proven(higher, top, fanout, digits).select("tree", F.col("item").alias("block"), "subroot", "root", "siblings")
    return _unfolded(blocks.join(above, ["tree", "block"]), fanout, digits)


def manifest(documents: DataFrame, keep: Sequence[str] = (), fanout: int = 2, digits: int = 10) -> DataFrame:
    """doc_id, leaf, subroot (the language's), root (the dataset's) and siblings of every document.

    `siblings` lists, from the leaf up, the hashes before and after the path at each
    level. `keep` names further columns to return. Every `fanout` nodes have one parent.
    """
    leaves = documents.select("lang", document_digest().alias("hash"), F.struct("doc_id", *keep).alias("item"))

    def finished(root: DataFrame) -> DataFrame:
        return root.select(
            "tree", F.col("hash").alias("root"), F.lit("").alias("subroot"), F.expr(NO_SIBLINGS).alias("siblings")
        )

    def dataset(subroots: DataFrame) -> DataFrame:
        trees = subroots.count()
        nodes = subroots.select(
            F.lit(0).cast("long").alias("tree"),
            F.lit(trees).cast("long").alias("size"),
            F.col("tree").alias("rank"),
            "hash",
            F.struct("tree", "hash").alias("item"),
        )
        needed = next(n for n in range(1, digits + 1) if fanout**n >= trees or n == digits)
        rooted = _proven(nodes, finished, fanout, needed)
        return rooted.select("item.tree", F.col("item.hash").alias("subroot"), "root", "siblings")

    return _proven(_ranked(leaves), dataset, fanout, digits).select(
        "item.doc_id", F.col("hash").alias("leaf"), "subroot", "root", "siblings", *[f"item.{name}" for name in keep]
    )


def proof_digest(siblings: Column) -> Column:
    """One hash over all siblings of a proof, to compare proofs by."""
    return F.sha2(F.array_join(F.transform(siblings, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to; it is the manifest's if the document is unchanged."""
    return F.aggregate(
        siblings, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256)
    )
