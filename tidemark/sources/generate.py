"""Reproducible synthetic journals of any size.

For each of N days the generator draws exactly k distinct customer ids from
1..m and gives each a random payload. Everything is a function of
(seed, day, id) through salted 64-bit hashes, so the rows do not depend on
the number of tasks or partitions, and no per-row Python runs.

The ids of a day are those with the k smallest hashes of (seed, day, id), so
every set of k ids is equally likely.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.session import broadcast_if_small

# Name parts for generated customers: two syllable lists per name.
FIRST_HEADS = ["Ada", "Bel", "Cor", "Dan", "Eli", "Fen", "Gal", "Hal", "Ire", "Jon", "Kai", "Lor"]
FIRST_TAILS = ["a", "en", "is", "o", "ra", "son", "ta", "us"]
LAST_HEADS = ["Ash", "Brook", "Crane", "Dale", "Ember", "Frost", "Glen", "Hart", "Iver", "Marsh"]
LAST_TAILS = ["by", "field", "ford", "ley", "man", "ton", "wood"]

# A day's hashes are counted in 2^12 ranges to find its k smallest.
RANGE_BITS = 12


def _hash(seed: int, salt: str, *cols: Column) -> Column:
    """Non-negative 64-bit hash of the seed, a per-column salt and `cols`."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(salt), *cols) % F.lit(2**62))


def _pick(values: list[str], h: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (h % F.lit(len(values)) + 1).cast("int"))


def smallest_hashes(pairs: DataFrame, day: str, seed: int, k: int) -> DataFrame:
    """Of the distinct pairs (`day`, id), the k per day whose hash with the seed is smallest: a uniform draw.

    Hashes are first counted in equal ranges. All pairs of the lower ranges are drawn;
    only those of the range in which the k-th lies are sorted, so no task holds a whole day.
    """
    placed = pairs.withColumn("_hash", _hash(seed, "draw", F.col(day), F.col("id"))).withColumn(
        "_range", F.shiftright("_hash", 62 - RANGE_BITS)
    )
    lower = Window.partitionBy(day).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        placed.groupBy(day, "_range")
        .count()
        .withColumn("_below", F.coalesce(F.sum("count").over(lower), F.lit(0)))
        .where(F.col("_below") < k)
        .groupBy(day)
        .agg(F.max("_range").alias("_last"), F.max("_below").alias("_below"))
    )
    near = placed.join(broadcast_if_small(last), day).where("_range <= _last")
    order = Window.partitionBy(day, "_range").orderBy("_hash", "id")
    within = near.where("_range = _last").withColumn("_place", F.row_number().over(order)).where(F.col("_place") + F.col("_below") <= k)
    return near.where("_range < _last").select(*pairs.columns).union(within.select(*pairs.columns))


def generate_journal(
    spark: SparkSession,
    catalog: DataFrame,
    seed: int,
    start: dt.date = dt.date(2024, 3, 1),
    days: int = 3,
    k: int = 100,
    m: int = 250,
) -> DataFrame:
    """Journal rows: for each day start..start+days-1, k distinct ids in 1..m.

    active is true or false; subscription is one of the catalog's names;
    names are non-empty; cost is in 50..100; start_date lies within 30 days
    of the day either way; end_date is 30 to 365 days after it. No nulls.
    """
    if not 0 < k <= m:
        raise ValueError("need 0 < k <= m to draw k distinct ids from 1..m")
    plans = catalog.select("subscription").distinct()
    indexed = broadcast_if_small(
        plans.select("subscription", (F.row_number().over(Window.orderBy("subscription")) - 1).alias("_plan"))
    )
    n_plans = plans.count()
    if n_plans == 0:
        raise ValueError("the catalog has no plans to draw from")
    numbers = spark.range(0, days * m)
    rows = smallest_hashes(
        numbers.select(F.expr(f"id div {m}").alias("_day"), (F.col("id") % m + 1).alias("id")), "_day", seed, k
    )
    day = F.date_add(F.lit(start), F.col("_day").cast("int"))
    key = [F.col("_day"), F.col("id")]
    generated = rows.select(
        "id",
        (_hash(seed, "active", *key) % 2 == 1).alias("active"),
        (_hash(seed, "plan", *key) % F.lit(n_plans)).alias("_plan"),
        F.concat(_pick(FIRST_HEADS, _hash(seed, "fh", *key)), _pick(FIRST_TAILS, _hash(seed, "ft", *key))).alias(
            "customer_first_name"
        ),
        F.concat(_pick(LAST_HEADS, _hash(seed, "lh", *key)), _pick(LAST_TAILS, _hash(seed, "lt", *key))).alias(
            "customer_last_name"
        ),
        (F.lit(50) + _hash(seed, "cost", *key) % 51).cast("long").alias("cost"),
        F.date_add(day, (_hash(seed, "start", *key) % 61 - 30).cast("int")).alias("start_date"),
        F.date_add(day, (F.lit(30) + _hash(seed, "end", *key) % 336).cast("int")).alias("end_date"),
        day.alias("date"),
    )
    return generated.join(indexed, "_plan").select(
        "id", "active", "subscription", "customer_first_name", "customer_last_name", "cost",
        "start_date", "end_date", "date",
    )
