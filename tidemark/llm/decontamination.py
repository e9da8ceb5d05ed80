"""Finding benchmark questions in documents, also with other numbers and names.

Texts are brought to templates: numbers, names and units become typed slots,
all else is lower-cased words without punctuation. Every window of five
template words is hashed and joined with the windows of the benchmark items.
Capitals do not tell names surely, so a window has up to three readings: names
in the middle of sentences only, any capitalised word as a name, and no names,
all in lower case. It is found when one reading is.
A document holds an item when it has at least 80% of the item's windows and
the slots agree: a value in the item must stand for one value in the
document throughout, as it does when a question is given new numbers. Slots
are compared within each occurrence of the item, so several versions of a
question in one document do not speak against each other.

Rules for odd input: null and empty texts have no windows; items shorter
than a window, or made of slots only, are never found; repeated items are
reported each; rows without a doc_id are left out; rows that repeat a doc_id
count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import broadcast_if_small
from tidemark.sources.tables import Tables

WINDOW_WORDS = 5
# A word that starts with a mark up to UNIT is a slot; FIRST marks capitalised
# words elsewhere, POINT stands within numbers.
NUMBER, NAME, UNIT, FIRST, POINT = "\u0001", "\u0002", "\u0003", "\u0004", "\u0005"
UNITS = (
    "mm|cm|m|km|mg|g|kg|ml|l|s|min|h|percent|inches|feet|miles|pounds|ounces|dollars|cents|euros|"
    "meters|kilometers|grams|kilograms|liters|seconds|minutes|hours|days|weeks|months|years"
)


def tagged_words(text: Column) -> Column:
    """Words in lower case; a number, name or unit starts with the mark of its type.

    A name is a capitalised word in the middle of a sentence, a unit follows a
    number. A number keeps its decimals and loses its thousands separators.
    """
    tagged = F.regexp_replace(text, rf"(?i)(?<=[0-9]\x20?)\b({UNITS})\b", f" {UNIT}$1")
    tagged = F.regexp_replace(tagged, r"(?<=[\p{L}\p{N},;]\x20)(\p{Lu}\p{Ll}+)", f"{NAME}$1")
    tagged = F.regexp_replace(tagged, r"(?<![\p{L}\p{M}\p{N}\x01-\x04])(\p{Lu}\p{Ll}+)", f"{FIRST}$1")
    tagged = F.regexp_replace(tagged, r"(?<=[0-9]),(?=[0-9]{3}(?![0-9]))", "")
    tagged = F.regexp_replace(tagged, r"(?<=[0-9])[.,](?=[0-9])", POINT)
    tagged = F.regexp_replace(tagged, r"([0-9][0-9\x05]*)", f" {NUMBER}$1")
    return F.array_remove(F.split(F.lower(tagged), r"[^\p{L}\p{M}\p{N}\x01-\x05]+"), "")


def _is_slot(word: Column) -> Column:
    return word < FIRST


def _plain(word: Column) -> Column:
    """A word without its mark."""
    return F.when(word < POINT, F.substring(word, 2, 1 << 30)).otherwise(word)


def _names_within(word: Column) -> Column:
    return F.when(_is_slot(word), F.substring(word, 1, 1)).otherwise(_plain(word))


def _names_anywhere(word: Column) -> Column:
    return F.when(word >= POINT, word).when(word >= FIRST, NAME).otherwise(F.substring(word, 1, 1))


def _no_names(word: Column) -> Column:
    return F.when(_is_slot(word) & ~word.startswith(NAME), F.substring(word, 1, 1)).otherwise(_plain(word))


READINGS = {"within": _names_within, "anywhere": _names_anywhere, "none": _no_names}


def with_windows(rows: DataFrame) -> DataFrame:
    """`rows` with `words` of `text`, tagged, and a column per reading: the hash of its template words from each start on.

    Each step is a column of its own: inside one expression, Spark would work
    out the words anew for every window. For the same reason these arrays are
    exploded with the `outer` forms, which add no filter on their size.
    """
    rows = rows.withColumn("words", tagged_words(F.col("text")))
    rows = rows.withColumns({f"_{name}": F.transform("words", lambda w: F.xxhash64(read(w))) for name, read in READINGS.items()})

    def windows(hashes: str) -> Column:
        starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW_WORDS - 1), F.lit(0)))
        return F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW_WORDS)]))

    return rows.withColumns({name: windows(f"_{name}") for name in READINGS}).drop(*(f"_{name}" for name in READINGS))


def _placed_windows(rows: DataFrame, key: str) -> DataFrame:
    """key, place `at`, the words and the hashes of all readings of each window; readings of slots only are left out."""
    placed = with_windows(rows).select(
        key, "words", F.posexplode_outer(F.arrays_zip(*READINGS)).alias("at", "window")
    )
    inside = placed.withColumn("words", F.slice("words", F.col("at") + 1, F.lit(WINDOW_WORDS)))
    readings = F.array(
        *[
            F.when(F.exists("words", lambda w: read(w) >= FIRST), F.col("window")[name])
            for name, read in READINGS.items()
        ]
    )
    return inside.select(
        key, "at", F.col("window.within").alias("window"), "words", F.array_distinct(F.array_compact(readings)).alias("readings")
    )


def leaked_items(
    documents: DataFrame, benchmark: DataFrame, share: float = 0.8, agreement: float = 0.5
) -> DataFrame:
    """doc_id, item_id, windows (of the item found in the document), share and slot agreement, per item found.

    `share` is the least part of an item's distinct windows, `agreement` the
    least part of its slot values that keep to one value in an occurrence.
    """
    documents = documents.where("doc_id is not null").select("doc_id", "text")
    items = benchmark.select(F.monotonically_increasing_id().alias("_item"), "item_id", "text").checkpoint()
    item_windows = _placed_windows(items, "_item").where(F.exists("words", lambda w: ~_is_slot(w))).checkpoint()
    windows = item_windows.select("_item", "window", F.explode("readings").alias("reading")).distinct()
    sizes = windows.groupBy("_item").agg(F.count_distinct("window").alias("item_windows"))

    found = (
        with_windows(documents)
        .select("doc_id", F.explode_outer(F.array_distinct(F.concat(*READINGS))).alias("reading"))
        .join(broadcast_if_small(windows), "reading")
        .groupBy("doc_id", "_item")
        .agg(F.count_distinct("window").alias("windows"))
        .join(broadcast_if_small(sizes), "_item")
        .withColumn("share", F.col("windows") / F.col("item_windows"))
        .where(F.col("share") >= share)
        .checkpoint()
    )

    # Slots are compared in the few documents found, for the items that have any.
    slotted = item_windows.where(F.exists("words", _is_slot)).select(
        "_item", F.col("at").alias("item_at"), F.col("words").alias("item_words"), F.explode("readings").alias("reading")
    )
    spans = item_windows.groupBy("_item").agg((F.max("at") + WINDOW_WORDS).alias("span"))
    suspects = found.join(broadcast_if_small(slotted.select("_item").distinct()), "_item", "left_semi").select("doc_id", "_item")
    texts = documents.join(broadcast_if_small(suspects.select("doc_id").distinct()), "doc_id", "left_semi")
    # An occurrence has one distance between places in document and item, or
    # near ones where words were put in or left out: two grids of half an
    # item's length, shifted by half a cell, hold those together. The whole
    # document counts as an occurrence too, for items in scattered parts.
    offset, half = F.col("at") - F.col("item_at"), F.greatest(F.col("span") / 2, F.lit(1))
    occurrences = [(0, F.lit(0)), (1, offset), (2, F.floor(offset / half)), (3, F.floor(offset / half + 0.5))]
    matches = (
        _placed_windows(texts, "doc_id")
        .select("doc_id", "at", "words", F.explode("readings").alias("reading"))
        .join(broadcast_if_small(slotted.join(broadcast_if_small(spans), "_item")), "reading")
        .join(broadcast_if_small(suspects), ["doc_id", "_item"], "left_semi")
        .dropDuplicates(["doc_id", "_item", "at", "item_at"])
        .withColumn("pairs", F.filter(F.arrays_zip("item_words", "words"), lambda p: _is_slot(p["item_words"])))
        .withColumn("pairs", F.transform("pairs", lambda p: F.struct(p["item_words"].alias("item"), _plain(p["words"]).alias("found"))))
    )
    places = (
        matches.select("doc_id", "_item", "item_at", F.size("pairs").alias("n")).distinct()
        .groupBy("doc_id", "_item").agg(F.sum("n").alias("item_slots_found"))
    )
    pairs = (
        matches.select(
            "doc_id",
            "_item",
            "pairs",
            F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), n.cast("long").alias("n")) for k, n in occurrences])).alias("place"),
        )
        .select("doc_id", "_item", "place", F.explode("pairs").alias("pair"))
        .groupBy("doc_id", "_item", "place", "pair")
        .count()
        .groupBy("doc_id", "_item", "place", "pair.item")
        .agg(F.max("count").alias("agreed"), F.sum("count").alias("all"))
        .groupBy("doc_id", "_item", "place")
        .agg(F.sum("agreed").alias("agreed"), F.sum("all").alias("all"))
        .join(places, ["doc_id", "_item"])
        .groupBy("doc_id", "_item")
        .agg(F.max(F.col("agreed") / F.greatest("all", "item_slots_found")).alias("agreement"))
    )
    return (
        found.join(pairs, ["doc_id", "_item"], "left")
        .withColumn("agreement", F.coalesce("agreement", F.lit(1.0)))
        .where(F.col("agreement") >= agreement)
        .join(broadcast_if_small(items.select("_item", "item_id")), "_item")
        .select("doc_id", "item_id", "windows", "share", "agreement")
    )


def leaked_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    tables = Tables(spark, tables_dir)
    return leaked_items(tables.table("documents"), tables.table("benchmark"))
