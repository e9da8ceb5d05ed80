"""Exact top-k search by inner product with MaxScore pruning.

A vector is a document whose terms are its non-zero components. Candidates
are hashed into shards, and each shard keeps a posting list per term. For a
query, the largest product that a term can add within the shard bounds its
share of a score. Terms whose bounds together stay below the k-th best score
so far are non-essential: a candidate found in their lists alone cannot win.
The lists of the essential terms are traversed, and the candidates met there
are looked up in the other lists while they can still reach the k-th score.
The best k of each shard are merged per query.

Queries meet shards in blocks: every (shard, query block) pair is one group
of bounded size, whatever the number of queries and candidates.

Rules for odd input: vectors that are null, or hold null or non-finite
components, take no part; an empty vector scores 0; vectors of different
lengths count as padded with zeros; rows that repeat an id are separate
candidates, but never answers to a query with their id.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.session import ship_package
from tidemark.sources.tables import Tables


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & finite


class Postings:
    """The candidates of a shard: per term the rows that have it and its weight in each, by ascending id."""

    # Candidates scored in full first, to start with a k-th best score.
    SEEDS = 64

    def __init__(self, ids: np.ndarray, vectors: list[np.ndarray]):
        order = np.argsort(ids, kind="stable")
        width = max((len(v) for v in vectors), default=0)
        self.ids, self.weights = ids[order], np.zeros((len(ids), width), np.int64)
        for row, i in enumerate(order):
            self.weights[row, : len(vectors[i])] = vectors[i]
        self.rows = [np.flatnonzero(column) for column in self.weights.T]
        self.values = [self.weights[rows, term] for term, rows in enumerate(self.rows)]
        self.low = self.weights.min(axis=0, initial=0)
        self.high = self.weights.max(axis=0, initial=0)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates other than the query's own, ties to the smaller id."""
        query = np.pad(query, (0, max(0, self.weights.shape[1] - len(query))))[: self.weights.shape[1]]
        bound = np.maximum(query * self.low, query * self.high)
        terms = np.argsort(-bound, kind="stable")
        rest = np.append(np.cumsum(bound[terms][::-1])[::-1], 0)
        others = np.flatnonzero(self.ids != query_id)
        seeds = self.weights[others[: self.SEEDS]] @ query
        least = np.partition(seeds, -k)[-k] if len(seeds) >= k else -np.inf

        scores = np.zeros(len(self.ids), np.int64)
        met = np.zeros(len(self.ids), bool)
        done = 0
        while done < len(terms) and rest[done] >= least:
            term = terms[done]
            scores[self.rows[term]] += self.values[term] * query[term]
            met[self.rows[term]] = True
            done += 1
            if done % 8 == 0 and done < len(terms) and met.all():
                break  # every candidate is known: from here on, only lookups
        if rest[done] >= least and done == len(terms):
            met[:] = True  # a score of 0 can win
        live = np.flatnonzero(met & (self.ids != query_id))
        partial_scores = scores[live]
        while done < len(terms):
            keep = partial_scores + rest[done] >= least
            live, partial_scores = live[keep], partial_scores[keep]
            chunk = terms[done : done + 8]
            partial_scores = partial_scores + self.weights[np.ix_(live, chunk)] @ query[chunk]
            done += len(chunk)
        top = np.lexsort((self.ids[live], -partial_scores))[:k]
        return self.ids[live][top], partial_scores[top]


def _search_group(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(candidates):
        postings = Postings(candidates["id"].to_numpy(), candidates["vector"].tolist())
        for query_id, vector in zip(queries["id"], queries["vector"]):
            ids, scores = postings.best(query_id, np.asarray(vector, np.int64), k)
            out["query_id"] += [query_id] * len(ids)
            out["vec_id"] += ids.tolist()
            out["score"] += scores.tolist()
    return pd.DataFrame(out).astype("int64")


def top_matches(
    queries: DataFrame, candidates: DataFrame, k: int = 5, shard_rows: int = 50_000, block_rows: int = 50_000
) -> DataFrame:
    """query_id, rank, vec_id, score: the k best candidates of every query.

    Both tables have the columns id (long) and vector (array of long).
    A shard holds about `shard_rows` candidates at most, a block about
    `block_rows` queries.
    """
    spark = queries.sparkSession
    ship_package(spark)
    n_shards = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-candidates.count() // shard_rows))
    n_blocks = max(1, -(-queries.count() // block_rows))

    def spread(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return rows.select(
            "id",
            "vector",
            F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other),
        )

    asked = spread(queries, "block", n_blocks, "shard", n_shards).groupBy("shard", "block")
    held = spread(candidates, "shard", n_shards, "block", n_blocks).groupBy("shard", "block")
    found = asked.cogroup(held).applyInPandas(
        partial(_search_group, k=k), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


TOP_MATCHES_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS w
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
  SELECT q.vec_id AS query_id, c.vec_id,
         CAST(list_sum(list_transform(list_zip(q.w, c.w), lambda p: p[1] * p[2])) AS BIGINT) AS score
  FROM v q JOIN v c ON q.vec_id <> c.vec_id
  WHERE q.vec_id % 50 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def top_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest vectors, by inner product in steps of 1/256, of every embedding whose id divides by 50."""
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    vectors = (
        Tables(spark, tables_dir)
        .table("embeddings")
        .where(usable(F.col("embedding")))
        .select(F.col("vec_id").alias("id"), weights.alias("vector"))
    )
    return top_matches(vectors.where("id % 50 = 0"), vectors, k=5)
