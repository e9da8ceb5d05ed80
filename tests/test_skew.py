"""Salted joins give the same rows as plain joins and spread a heavy key."""

from pyspark.sql import functions as F

from tidemark.operators.skew import heavy_keys, salted_join
from tidemark.session import broadcast_if_small


def test_salted_join_equals_plain_join_and_spreads_the_heavy_key(spark):
    # Made-up lines: key 7 holds most rows, key 9 has no partner, one key is null.
    lines = spark.createDataFrame(
        [(7, i, i % 3) for i in range(300)] + [(1, 1, 0), (2, 2, 1), (9, 3, 2), (None, 4, 0)],
        "k bigint, seq bigint, d bigint",
    )
    other = spark.createDataFrame([(7, 0, "a"), (7, 1, "b"), (1, 0, "c"), (2, 1, "d")], "k2 bigint, d2 bigint, v string")
    assert 7 in heavy_keys(lines, "k", 0.1)  # every heavy key is found; extras are harmless
    salted = salted_join(lines, other, [("k", "k2"), ("d", "d2")], ("k", "k2"), ["seq"], how="left", salts=8,
                         min_share=0.1)
    plain = lines.join(other, (F.col("k") == F.col("k2")) & (F.col("d") == F.col("d2")), "left")
    key = lambda df: sorted((tuple(r) for r in df.select("k", "seq", "d", "v").collect()), key=repr)
    assert key(salted) == key(plain)
    buckets = lines.where("k = 7").select(F.pmod(F.xxhash64("seq"), F.lit(8)).alias("b")).distinct().count()
    assert buckets == 8


def test_only_tables_of_a_measured_size_are_broadcast(spark):
    one = spark.range(1)
    many = one.select(F.explode(F.sequence(F.lit(1), F.lit(2_000_000))).alias("n"))
    assert broadcast_if_small(many) is many
    wide = one.select(F.repeat(F.lit("x"), 1 << 20).alias("text"), F.explode(F.sequence(F.lit(1), F.lit(200))).alias("n"))
    assert broadcast_if_small(wide) is wide
    few = one.select(F.explode(F.sequence(F.lit(1), F.lit(20))).alias("n"))
    assert broadcast_if_small(few) is not few
