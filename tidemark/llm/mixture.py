"""Mixing sources to target weights, in blocks of a fixed number of words.

The words of a source are laid end to end and cut into blocks of equal
length, shorter ones for a small source. The mix has as many slots of each
source as its target needs, and consists of output shards of equal size: a
multinomial draw from the slots not yet dealt decides how many of each source
a shard holds. A pseudorandom permutation of the source's block numbers, one per
pass over the source, says which block fills which slot, so a block comes
again only after all others have come. Slots and documents then meet in a join
on the block number, which tells for every taken word its shard and slot.

Only counts and positions move through these steps. No source is handled as
a whole: positions inside a source are summed per bucket of documents first,
and block numbers spread a large source evenly over tasks.

Rules for odd input: null and empty texts have size 0 and are never taken; a
null source is a source of its own, sorted last; rows that repeat a doc_id
are separate documents; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.session import broadcast_if_small, ship_package
from tidemark.sources.tables import Tables

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (3, 1, 2)

# Documents of a source are summed in this many buckets to find their positions.
BUCKETS = 4096

# A source has at least this many blocks, if it has as many words.
LEAST_BLOCKS = 1000

# Slots of one row handed to the permutation step; bounds its memory.
SLOTS_PER_ROW = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """`total` divided by weight, no share above `most` times its size; what is cut off goes to the others."""
    targets = [0.0] * len(sizes)
    open_, left = [i for i, n in enumerate(sizes) if n], total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weights[i]
            left -= targets[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def permuted(index: np.ndarray, n: int, key: int | list[int]) -> np.ndarray:
    """Image of `index` under a permutation of 0..n-1 chosen by `key`: a Feistel network, walked until in range."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(1, 2**63, 4, dtype=np.uint64)
    out = index.astype(np.uint64)
    todo = np.ones(len(out), dtype=bool)
    while todo.any():
        x = out[todo]
        left, right = x >> np.uint64(half), x & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(7) & mask)
        out[todo] = left << np.uint64(half) | right
        todo = out >= n
    return out.astype(np.int64)


def _slot_frames(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for r in frame.itertuples():
            for begin in range(r.first, r.first + r.slots, SLOTS_PER_ROW):
                slot = np.arange(begin, min(begin + SLOTS_PER_ROW, r.first + r.slots))
                block = np.empty_like(slot)
                for turn in np.unique(slot // r.blocks):
                    at = slot // r.blocks == turn
                    block[at] = permuted(slot[at] % r.blocks, r.blocks, [r.seed, r.source_no, int(turn)])
                yield pd.DataFrame({"source_no": r.source_no, "shard": r.shard, "slot": slot, "block": block})


class Mixture:
    """A mix of all `documents` (columns doc_id, text and source; others are carried along).

    Source weights repeat over the sorted sources. The mix holds `total_share`
    times the words of the corpus; no source gives more than `most` times its
    words.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: tuple[float, ...] = SOURCE_WEIGHTS,
        total_share: float = 1.5,
        most: float = 2.0,
        block_words: int = 128,
        shards: int = 64,
        seed: int = 17,
    ):
        self.columns, self.block_words, self.shards, self.seed = documents.columns, block_words, shards, seed
        # Packed, the columns that are only carried along cannot clash with those worked out here.
        along = [c for c in documents.columns if c not in ("doc_id", "text", "source", "n_chars")]
        self.documents = documents.select("doc_id", "text", "source", F.struct(F.lit(0), *along).alias("row"))
        spark = self.spark = documents.sparkSession
        ship_package(spark)
        # One row per source: a source list with weights is small by nature.
        rows = documents.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("size")).collect()
        rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
        sizes = [r["size"] for r in rows]
        each = [weights[i % len(weights)] for i in range(len(rows))]
        targets = share_out(sizes, each, total_share * sum(sizes), most)
        self.source_rows = [
            (i, r["source"], size, float(target), min(block_words, -(-size // LEAST_BLOCKS)))
            for i, (r, size, target) in enumerate(zip(rows, sizes, targets))
        ]
        self.sources = spark.createDataFrame(
            self.source_rows, "source_no int, source string, source_size long, target double, block_words long"
        )

    def slots(self) -> DataFrame:
        """source_no, shard, slot, block: which block of a source fills which slot of the mix."""
        rng = np.random.default_rng(self.seed)
        sources = [(no, -(-size // words), target / size) for no, _, size, target, words in self.source_rows if size]
        wanted = np.array([round(share * blocks) for _, blocks, share in sources], np.int64)
        dealt, runs = np.zeros_like(wanted), []
        for shard in range(self.shards):
            left = wanted - dealt
            drawn = left
            if shard + 1 < self.shards and left.any():
                drawn = np.minimum(rng.multinomial(left.sum() // (self.shards - shard), left / left.sum()), left)
            runs += [
                (no, shard, int(first), int(n), blocks, self.seed)
                for (no, blocks, _), first, n in zip(sources, dealt, drawn)
                if n
            ]
            dealt = dealt + drawn
        schema = "source_no int, shard int, first long, slots long, blocks long, seed int"
        return (
            self.spark.createDataFrame(runs, schema)
            .repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")))
            .mapInPandas(_slot_frames, "source_no int, shard int, slot long, block long")
        )

    def placed(self) -> DataFrame:
        """Documents with source_no, source_size, target, size and `start`, their first word's position in the source."""
        sources = broadcast_if_small(self.sources.withColumnRenamed("source", "_source"))
        rows = (
            self.documents.withColumn("size", word_count(F.col("text")))
            .withColumn("_tie", F.xxhash64("text"))
            .withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "_tie"), F.lit(BUCKETS)))
            .join(sources, F.col("source").eqNullSafe(F.col("_source")))
            .drop("_source")
        )
        along = Window.partitionBy("source_no", "_bucket").orderBy("doc_id", "_tie")
        sums = rows.groupBy("source_no", "_bucket").agg(F.sum("size").alias("_words"))
        before = Window.partitionBy("source_no").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        offsets = sums.withColumn("_offset", F.coalesce(F.sum("_words").over(before), F.lit(0))).drop("_words")
        start = F.sum("size").over(along.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") + F.col("_offset")
        return (
            rows.join(offsets, ["source_no", "_bucket"])
            .withColumn("start", F.when(F.col("size") > 0, start))
            .select(
                "doc_id", "text", "source", "row", "source_no", "source_size", "target", "block_words", "size", "start"
            )
        )

    def taken(self) -> DataFrame:
        """source_no, start, taken, runs: per document taken, the words taken and the runs of words they lie in.

        A run has its first word (`from`), its number of words and the `places` that it fills
        in the mix, one or two of them, by shard and slot.
        """
        end = F.col("start") + F.col("size")
        pieces = (
            self.placed()
            .where("size > 0")
            .select("source_no", "start", "size", "block_words", F.explode(F.expr("sequence(start div block_words, (start + size - 1) div block_words)")).alias("block"))
            .withColumn("from", F.greatest(F.col("block") * F.col("block_words"), F.col("start")) - F.col("start"))
            .withColumn("words", F.least((F.col("block") + 1) * F.col("block_words"), end) - F.col("start") - F.col("from"))
        )
        # The optimizer takes slots for as small as the source list that they are made from.
        places = F.array_sort(F.collect_list(F.struct("shard", "slot"))).alias("places")
        filled = self.slots().groupBy("source_no", "block").agg(places).hint("merge")
        return (
            pieces.join(filled, ["source_no", "block"])
            .withColumn("times", F.size("places"))
            .groupBy("source_no", "start")
            .agg(
                F.sum(F.col("words") * F.col("times")).alias("taken"),
                F.array_sort(F.collect_list(F.struct("from", "words", "times", "places"))).alias("runs"),
            )
        )

    def report(self) -> DataFrame:
        """doc_id, size, source_size, target, taken (words in the mix, repeats counted) and places of every document.

        `places` says how many of the words stand in which slot of which shard.
        """
        places = F.flatten(
            F.transform(
                "runs", lambda r: F.transform(r["places"], lambda p: F.struct(p["shard"], p["slot"], r["words"].alias("words")))
            )
        )
        taken = self.taken().select("source_no", "start", "taken", F.array_sort(places).alias("places")).hint("merge")
        return (
            self.placed()
            .join(taken, ["source_no", "start"], "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "places")
        )

    def shard_blocks(self) -> DataFrame:
        """The mix itself: shard, slot, source and the text of the block in every slot, for writing shard by shard."""
        words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
        runs = (
            self.placed()
            .join(self.taken().hint("merge"), ["source_no", "start"])
            .select("source", "source_no", "start", words.alias("words"), F.explode("runs").alias("run"))
        )
        piece = F.array_join(F.slice("words", (F.col("run.from") + 1).cast("int"), F.col("run.words").cast("int")), " ")
        return (
            runs.select("source", "source_no", "start", piece.alias("piece"), F.explode("run.places").alias("place"))
            .groupBy("source_no", "place.shard", "place.slot")
            .agg(F.first("source").alias("source"), F.array_sort(F.collect_list(F.struct("start", "piece"))).alias("pieces"))
            .select("shard", "slot", "source", F.array_join("pieces.piece", " ").alias("text"))
        )

    def mixed_documents(self) -> DataFrame:
        """The mix as documents: a row per turn in which words of a document are taken, with just those words.

        A document taken whole keeps its text as it is. `n_chars`, where
        present, follows the text.
        """
        words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
        turn_runs = F.filter("runs", lambda r: r["times"] > F.col("turn"))
        whole = F.aggregate(turn_runs, F.lit(0).cast("long"), lambda n, r: n + r["words"]) == F.col("size")
        cut = F.array_join(
            F.flatten(
                F.transform(turn_runs, lambda r: F.slice("words", (r["from"] + 1).cast("int"), r["words"].cast("int")))
            ),
            "",
        )
        turns = F.sequence(F.lit(0), F.array_max(F.transform("runs", lambda r: r["times"])).cast("int") - 1)
        rows = (
            self.placed()
            .join(self.taken().hint("merge"), ["source_no", "start"])
            .withColumn("turn", F.explode(turns))
            .withColumn("words", F.when(~whole, words))
            .withColumn("text", F.when(whole, F.col("text")).otherwise(cut))
        )
        rebuilt = {c: F.col(c) for c in ("doc_id", "text", "source")} | {"n_chars": F.length("text").cast("long")}
        return rows.select(*[(rebuilt[c] if c in rebuilt else F.col("row").getField(c)).alias(c) for c in self.columns])


def source_mixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's target."""
    documents = Tables(spark, tables_dir).table("documents").select("doc_id", "text", "source")
    return Mixture(documents).report()
