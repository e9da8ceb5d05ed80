"""Lexical search: the best documents for every item of a set of queries.

Queries share many terms. A document's score for an item is a sum over the
item's terms, so sums over term sets that several items share are worked out
once per document. Two terms that several items have, close to each other when
the items list their terms from the most shared to the least, form a set, the
most frequent pairs first; sets join to larger ones in the same way until none
is shared. The sets and items are the nodes of a graph, each the sum of two
earlier ones.

A first pass reads every document: it counts words and keeps the terms that
occur in items. These postings, and the counts over all documents, weigh each
term. A second pass fills one accumulator per graph node for a few hundred
documents at a time, with one addition per node, and keeps the best documents
of each item in the task. They are merged in two steps, so that no task meets
those of all others.

Items are worked on in blocks, which bound what a task holds at once; every
block meets all documents.

Rules for odd input: a null text has no terms, and items without terms have no
results; rows of items that repeat an id are one item with the terms of all;
rows of documents that repeat an id are ranked each by its own text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.session import ship_package
from tidemark.sources.tables import Tables

# Bytes of UTF-8 text that belong to terms: ASCII letters and digits, and all of other characters.
_TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
SLICE = 1 << 22  # bytes of a text that are split at once
ACCUMULATORS = 1 << 22  # sums that are held at once, over all documents of a batch
REACH = 16  # places between two terms of an item that may form a set
MERGERS = 64  # tasks that share the first merge of an item's results


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, with A to Z in lower case, in lists of bounded size."""
    text = (text or b"").translate(_TERM_BYTES)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + SLICE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


class SharedSums:
    """A graph of sums over terms that serves all items of a block.

    Nodes are numbered from the terms on; node `len(terms) + i` is the sum of the
    two nodes `sums[i]`, both of lower number. An item's score is that of its node.
    """

    def __init__(self, items: dict[int | None, set[bytes]]):
        items = {item: own for item, own in items.items() if own}
        self.terms = {term: i for i, term in enumerate(sorted(set(chain(*items.values()))))}
        self.sums: list[tuple[int, int]] = []
        rows = [[self.terms[term] for term in own] for own in items.values()]
        while True:
            shared = Counter(chain(*rows))
            rows = [sorted(row, key=lambda node: (-shared[node], node)) for row in rows]
            pairs = Counter((row[i], row[j]) for row in rows for i, j in self._close(row))
            if max(pairs.values(), default=0) < 2:
                break
            nodes: dict[tuple[int, int], int] = {}
            rows = [self._joined(row, pairs, nodes) for row in rows]
        self.items = list(items)
        self.item_nodes = [reduce(self._sum, row) for row in rows]

    def _sum(self, left: int, right: int) -> int:
        self.sums.append((left, right))
        return len(self.terms) + len(self.sums) - 1

    @staticmethod
    def _close(row: list[int]) -> Iterator[tuple[int, int]]:
        return ((i, j) for i in range(len(row)) for j in range(i + 1, min(len(row), i + REACH)))

    def _joined(self, row: list[int], pairs: Counter, nodes: dict[tuple[int, int], int]) -> list[int]:
        """`row` with its most shared pairs replaced by their sums; each term is in one pair at most."""
        worthy = [(i, j) for i, j in self._close(row) if pairs[row[i], row[j]] > 1]
        used, joined = set(), []
        for i, j in sorted(worthy, key=lambda at: (-pairs[row[at[0]], row[at[1]]], at)):
            if i not in used and j not in used:
                used |= {i, j}
                pair = row[i], row[j]
                if pair not in nodes:
                    nodes[pair] = self._sum(*pair)
                joined.append(nodes[pair])
        return joined + [node for i, node in enumerate(row) if i not in used]

    def scores(self, leaves: np.ndarray) -> np.ndarray:
        """Scores of documents (columns) for every item (rows) from what each term (rows) adds."""
        nodes = np.empty((len(self.terms) + len(self.sums), leaves.shape[1]), np.int64)
        nodes[: len(self.terms)] = leaves
        for i, (left, right) in enumerate(self.sums, len(self.terms)):
            np.add(nodes[left], nodes[right], out=nodes[i])
        return nodes[self.item_nodes]


def _posting_frames(frames: Iterable[pd.DataFrame], known: dict[bytes, int]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for text in frame["text"]:
            count, found = 0, Counter()
            for part in terms(text):
                count += len(part)
                found.update(filter(known.__contains__, part))
            rows.append((count, [known[term] for term in found], list(found.values())))
        yield pd.DataFrame(rows, columns=["n", "terms", "tf"]).assign(doc_id=frame["doc_id"])


def _best_frames(
    frames: Iterable[pd.DataFrame], graph: SharedSums, weights: np.ndarray, documents: int, words: int, k: int
) -> Iterator[pd.DataFrame]:
    """The k best documents of each item within the task."""
    best = pd.DataFrame({"item": [], "doc_id": [], "score": []}).astype({"item": int, "doc_id": "Int64", "score": int})
    least = np.zeros(len(graph.items), np.int64)
    size = max(1, ACCUMULATORS // (len(graph.terms) + len(graph.sums) + 1))
    for frame in frames:
        found = [best]
        for start in range(0, len(frame), size):
            batch = frame.iloc[start : start + size]
            leaves = np.zeros((len(graph.terms), len(batch)), np.int64)
            for column, (n, own, tf) in enumerate(zip(batch["n"], batch["terms"], batch["tf"])):
                length = 50 + 50 * int(n) * documents // words
                leaves[own, column] = weights[own] * (1_000_000_000 * tf // (1000 * tf + 20 * length))
            scores = graph.scores(leaves)
            # Equal scores stay: the smaller doc_id wins.
            item, column = np.nonzero((scores > 0) & (scores >= least[:, None]))
            ids = batch["doc_id"].astype("Int64").array[column]
            found.append(pd.DataFrame({"item": item, "doc_id": ids, "score": scores[item, column]}))
        best = pd.concat(found).sort_values(["item", "score", "doc_id"], ascending=[True, False, True])
        best = best[best.groupby("item").cumcount() < k]
        full = best.groupby("item")["score"].agg(["size", "min"]).query("size == @k")
        least[full.index] = full["min"]
    yield best.assign(item_id=pd.array([graph.items[i] for i in best["item"]], "Int64"))[["item_id", "doc_id", "score"]]


def _ranked_block(documents: DataFrame, items: list, k: int) -> DataFrame:
    """The k best documents of each item of one block."""
    own: dict[int | None, set[bytes]] = {}
    for item_id, text in items:
        own.setdefault(item_id, set()).update(*terms(text))
    graph = SharedSums(own)
    postings = (
        documents.select("doc_id", F.col("text").cast("binary").alias("text"))
        .mapInPandas(
            partial(_posting_frames, known=graph.terms), "n long, terms array<int>, tf array<long>, doc_id long"
        )
        .checkpoint()
    )
    total, words = postings.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(graph.terms), np.int64)
    for term, df in held:
        weights[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))
    best = partial(_best_frames, graph=graph, weights=weights, documents=total, words=words or 1, k=k)
    return postings.mapInPandas(best, "item_id long, doc_id long, score long")


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 50, block_items: int = 1000) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the k best documents for every item.

    `items` has item_id and text. Blocks hold about `block_items` items; their terms,
    weights and graph are sent to every task.
    """
    ship_package(documents.sparkSession)
    queries = items.select("item_id", F.col("text").cast("binary").alias("text"))
    blocks = max(1, -(-queries.count() // block_items))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = reduce(
        DataFrame.unionAll,
        [_ranked_block(documents, queries.where(block == i).collect(), k) for i in range(blocks)],
    ).withColumn("merger", F.spark_partition_id() % MERGERS)
    order = [F.desc("score"), F.col("doc_id").asc_nulls_last()]
    for keys in (["item_id", "merger"], ["item_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


RANKED_DOCUMENTS_SQL = """
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
  FROM documents
), sizes AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS words FROM sizes),
asked AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
  FROM benchmark
), postings AS (
  SELECT doc_id, term, count(*) AS tf FROM words WHERE term IN (SELECT term FROM asked) GROUP BY doc_id, term
), weights AS (
  SELECT term, CAST(floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM postings, corpus GROUP BY term, docs
), scored AS (
  SELECT item_id, doc_id,
         CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // corpus.words)))) AS BIGINT) AS score
  FROM asked JOIN postings USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), corpus
  GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 50
"""


def ranked_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item by its words."""
    tables = Tables(spark, tables_dir)
    return ranked_documents(tables.table("documents"), tables.table("benchmark"))
