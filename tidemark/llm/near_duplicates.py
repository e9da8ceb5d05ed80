"""Near-duplicate texts by weighted MinHash over TF-IDF shingles.

A shingle is five successive words; its weight is (1 + ln tf) times the mean
smoothed IDF of its words. Improved consistent weighted sampling draws
samples that two texts share as often as their weighted Jaccard similarity
says. Each shingle is drawn once, into one of 100 bins, and empty bins borrow
from full ones, so the cost follows the length of the text. Twenty bands of
five samples give the candidate buckets.

Within a bucket texts are first compared with the bucket's most central text,
the one that shares most buckets with others and so lies in the middle of a
group of variants, and with their neighbour in the order of the next band's
samples. A comparison fetches both texts and keeps the link when their weighted
Jaccard similarity is at least 0.8. Connected texts form a class. This settles
most buckets. In those that still hold several classes, all texts are compared by
means of an inverted index, so no link between texts of one bucket is lost;
large buckets are dealt to several tasks, and only links that join classes leave them.

Texts with the same words are copies: they are grouped first by a hash, and
one of them stands for all.

Rules for odd input: null and empty texts are copies of one another; a text
of fewer than five words is one shingle; rows without a doc_id are left out;
rows that repeat a doc_id are reported each, and one of their texts is compared.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.operators.linkage import connected_components
from tidemark.session import broadcast_if_small, ship_package
from tidemark.sources.tables import Tables

SHINGLE_WORDS = 5
BANDS, BAND_SAMPLES = 20, 5
BINS = BANDS * BAND_SAMPLES
# Texts that are compared with each other in one task, at most twice as many.
PART_TEXTS = 250
# Rows of a batch whose texts are Python strings at the same time.
SLICE_ROWS = 500
# Words are hashed into this many cells to count the documents that have them;
# the IDF table has this size whatever the corpus.
IDF_CELLS = 1 << 18

_SIGNS = re.compile(r"[\W_]+")
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHIFTS = np.arange(1, 6, dtype=np.uint64) * _STEP
# For each bin, the order in which it looks for a full one.
_LENDERS = np.random.default_rng(5).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hashes of the words of a text, in lower case and without signs; known words are kept, up to a limit."""

    MOST_WORDS = 400_000

    def __init__(self):
        self.known: dict[str, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        known = self.known
        new = [w for w in set(words) if w not in known]
        if new:
            if len(known) > self.MOST_WORDS:
                known.clear()
                new = set(words)
            for w in new:
                plain = _SIGNS.sub("", w.lower())
                known[w] = int.from_bytes(hashlib.blake2b(plain.encode("utf-8", "replace"), digest_size=8).digest()) if plain else 0
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        return hashes[hashes != 0]


def weighted_shingles(words: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text, sorted, and their weights."""
    if not len(words):
        return np.empty(0, np.uint64), np.empty(0)
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    each = idf[words & np.uint64(IDF_CELLS - 1)]
    hashes, weights = np.zeros(n, np.uint64), np.zeros(n)
    for k in range(width):
        hashes = hashes * _STEP + _mixed(words[k : k + n])
        weights += each[k : k + n]
    shingles, first, count = np.unique(hashes, return_index=True, return_counts=True)
    return shingles, weights[first] / width * (1 + np.log(count))


def band_values(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One value per band from the consistent weighted samples of a text."""
    uniform = [
        ((_mixed(shingles + shift) >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53 for shift in _SHIFTS
    ]
    r = -np.log(uniform[0] * uniform[1])
    c = -np.log(uniform[2] * uniform[3])
    t = np.floor(np.log(weights) / r + uniform[4])
    rank = np.log(c) - r * (t - uniform[4]) - r
    bins = (_mixed(shingles ^ _STEP) % np.uint64(BINS)).astype(np.int64)
    order = np.argsort(-rank, kind="stable")
    samples, full = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    samples[bins[order]] = _mixed(shingles + t.astype(np.int64).astype(np.uint64) * _MIX[0])[order]
    full[bins] = True
    if not full.all():
        lender = _LENDERS[np.arange(BINS), full[_LENDERS].argmax(axis=1)]
        samples = np.where(full, samples, samples[lender])
    values = np.zeros(BANDS, np.uint64)
    for column in samples.reshape(BANDS, BAND_SAMPLES).T:
        values = _mixed(values * _STEP + column)
    return values.astype(np.int64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sets of weighted shingles."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    total = a[1].sum() + b[1].sum() - np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / total) if total else 1.0


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, a few at a time: a batch of long texts is large, and would be held twice as strings."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def _cell_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher, counts, rows = WordHasher(), np.zeros(IDF_CELLS, np.int64), 0
    for part in _slices(batches):
        for text in part.column("text").to_pylist():
            counts[np.unique(hasher(text) & np.uint64(IDF_CELLS - 1)).astype(np.int64)] += 1
        rows += len(part)
    cells = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict(
        {"cell": np.append(cells, -1).astype(np.int32), "documents": np.append(counts[cells], rows)}
    )


def inverse_frequencies(documents: DataFrame) -> np.ndarray:
    """Smoothed IDF per word cell, counted over all texts, between 1 (in every text) and 2 (in one)."""
    found = (
        documents.select("text")
        .mapInArrow(_cell_batches, "cell int, documents long")
        .groupBy("cell")
        .agg(F.sum("documents").alias("documents"))
        .toPandas()
    )
    counts = np.zeros(IDF_CELLS + 1)
    counts[found["cell"]] = found["documents"]  # cell -1 is the number of texts
    return 1 + np.log((counts[-1] + 1) / (counts[:-1] + 1)) / np.log(counts[-1] + 2)


def _sketch_batches(batches: Iterable[pa.RecordBatch], idf: Broadcast) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for part in _slices(batches):
        copies, bands = [], []
        for text in part.column("text").to_pylist():
            words = hasher(text)
            copies.append(hashlib.blake2b(words.tobytes(), digest_size=16).digest())
            bands.append(band_values(*weighted_shingles(words, idf.value)) if len(words) else np.empty(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(copies, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "copy", "bands"],
        )


def _similar_batches(batches: Iterable[pa.RecordBatch], idf: Broadcast, least: float) -> Iterator[pa.RecordBatch]:
    hasher, center, shingles = WordHasher(), None, None
    for part in _slices(batches):
        keep = []
        for own, text, i in zip(part.column("center").to_pylist(), part.column("text").to_pylist(), range(len(part))):
            if own != center:  # rows come sorted by center
                center, shingles = own, weighted_shingles(hasher(part.column("center_text")[i].as_py()), idf.value)
            keep.append(similarity(weighted_shingles(hasher(text), idf.value), shingles) >= least)
        yield part.select(["id", "center"]).filter(pa.array(keep, pa.bool_()))


@lru_cache(maxsize=1)
def _task_hasher(task: int) -> WordHasher:
    """One hasher for all groups of a task. Python workers outlive tasks, so the words of earlier ones are let go."""
    return WordHasher()


def _joining_links(texts: pd.DataFrame, idf: Broadcast, least: float) -> pd.DataFrame:
    """Links between classes, from all similar pairs among some texts: a spanning forest of the classes."""
    texts = texts.drop_duplicates("id")
    hasher = _task_hasher(TaskContext.get().taskAttemptId())
    vectors = [weighted_shingles(hasher(text), idf.value) for text in texts["text"]]
    owner = np.repeat(np.arange(len(vectors)), [len(shingles) for shingles, _ in vectors])
    shingles, weights = (np.concatenate(column) for column in zip(*vectors))
    total = np.bincount(owner, weights, len(vectors))
    order = np.argsort(shingles, kind="stable")
    shingles, weights, owner = shingles[order], weights[order], owner[order]

    classes = texts["class"].to_numpy()
    joined = {c: c for c in classes}

    def root(c: int) -> int:
        while joined[c] != c:
            c = joined[c]
        return c

    links = []
    for i, (own, weight) in enumerate(vectors):
        first = np.searchsorted(shingles, own)
        count = np.searchsorted(shingles, own, "right") - first
        places = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        common = np.bincount(owner[places], np.minimum(weights[places], np.repeat(weight, count)), len(vectors))
        for j in np.flatnonzero(common >= least * (total + total[i] - common) - 1e-9):
            a, b = sorted((root(classes[i]), root(classes[j])))
            if a != b:
                joined[b] = a
                links.append((b, a))
    return pd.DataFrame(links, columns=["id", "center"], dtype="int64")


def remaining_links(members: DataFrame, classes: DataFrame, texts: DataFrame, idf: Broadcast, least: float) -> DataFrame:
    """id, center: links between classes that share a bucket.

    `members` has the texts of each bucket (band, value, id), `classes` id and class.
    """
    placed = members.select("band", "value", "id").join(classes, "id")
    # Of buckets with the same members, as similar texts share them in several bands, one is enough.
    # A bucket of n parts makes a group of every two parts, so each pair of texts meets.
    mixed = (
        placed.groupBy("band", "value")
        .agg(
            F.min("class").alias("least"),
            F.max("class").alias("most"),
            F.count("*").alias("texts"),
            F.bit_xor(F.xxhash64("id")).alias("members"),
        )
        .where("least < most")
        .groupBy("texts", "members")
        .agg(F.min(F.struct("band", "value")).alias("bucket"))
        .select("bucket.band", "bucket.value", F.ceil(F.col("texts") / PART_TEXTS).alias("parts"))
    )
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda part: (part != own) | (F.col("parts") == 1))
    return (
        placed.join(mixed, ["band", "value"])
        .select("band", "value", "id", "class", own.alias("own"), F.explode(others).alias("other"))
        .select("band", "value", "id", "class", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
        .join(texts.toDF("id", "text"), "id")
        .groupBy("band", "value", "a", "b")
        .applyInPandas(partial(_joining_links, idf=idf, least=least), "id long, center long")
    )


def crowded_buckets(texts: DataFrame) -> DataFrame:
    """The members of buckets with more than one text, from rows of id and bands: band, value, id, next band's value, texts."""
    members = texts.select("id", F.posexplode("bands").alias("band", "value"), "bands").withColumn(
        "next", F.get("bands", (F.col("band") + 1) % BANDS)
    ).drop("bands")
    buckets = members.groupBy("band", "value").agg(F.count("*").alias("texts")).where("texts > 1").checkpoint()
    return members.join(buckets, ["band", "value"]).checkpoint()


def candidate_links(crowded: DataFrame) -> DataFrame:
    """id, center: pairs of texts to compare first.

    At most two pairs per text and band, whatever the size of a bucket.
    """
    central = crowded.groupBy("id").agg(F.sum("texts").alias("shared"))
    centers = (
        crowded.join(central, "id")
        .groupBy("band", "value")
        .agg(F.max(F.struct("shared", (-F.col("id")).alias("minus"))).alias("top"))
        .select("band", "value", (-F.col("top.minus")).alias("center"))
        .checkpoint()
    )
    starred = crowded.join(centers, ["band", "value"]).select("id", "center")
    # A large bucket is dealt to several tasks; neighbours are looked for within each.
    part = F.pmod(F.xxhash64("next"), F.ceil(F.col("texts") / 5000))
    along = Window.partitionBy("band", "value", part).orderBy("next", "id")
    beside = crowded.select("id", F.lag("id").over(along).alias("center")).where("center is not null")
    return (
        starred.union(beside)
        .where("id <> center")
        .select(F.greatest("id", "center").alias("id"), F.least("id", "center").alias("center"))
        .distinct()
    )


def duplicate_classes(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """doc_id and class_id, the smallest doc_id among its near duplicates, of every document."""
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.where("doc_id is not null").select("doc_id", "text")
    idf = spark.sparkContext.broadcast(inverse_frequencies(documents))
    sketches = documents.mapInArrow(
        partial(_sketch_batches, idf=idf), "doc_id long, copy binary, bands array<long>"
    ).checkpoint()
    originals = sketches.groupBy("copy").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")).checkpoint()
    crowded = crowded_buckets(originals.select("id", "bands"))
    pairs = candidate_links(crowded).checkpoint()

    asked = pairs.select("id").union(pairs.select("center")).distinct()
    texts = (
        documents.join(broadcast_if_small(asked.withColumnRenamed("id", "doc_id")), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
        .checkpoint()
    )
    compared = pairs.join(texts.toDF("id", "text"), "id").join(texts.toDF("center", "center_text"), "center")
    links = (
        compared.sortWithinPartitions("center")
        .select("id", "center", "text", "center_text")
        .mapInArrow(partial(_similar_batches, idf=idf, least=least), "id long, center long")
        .checkpoint()
    )
    found = originals.select("copy", "id").join(_components(links), "id", "left")
    classes = found.select("copy", "id", F.coalesce("component", "id").alias("class")).checkpoint()
    joins = remaining_links(crowded, classes.select("id", "class"), texts, idf, least).checkpoint()
    merged = _components(joins).withColumnRenamed("id", "class")
    whole = classes.join(merged, "class", "left").select("copy", F.coalesce("component", "class").alias("class_id"))
    return sketches.join(whole.checkpoint(), "copy").select("doc_id", "class_id")


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links).select(F.col("node").alias("id"), "component")


def duplicate_classes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(Tables(spark, tables_dir).table("documents"))
