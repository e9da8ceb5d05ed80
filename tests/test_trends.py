"""Random draws over the days of a journal."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tests.rows import D, line, registers
from tidemark.plans.trends import daily_customer_draw
from tidemark.sources import generate


def test_daily_draw_is_uniform_and_repeatable(spark):
    rows = [line(c, D(2024, 1 + d // 28, 1 + d % 28)) for d in range(250) for c in (d % 12, 7, None)]
    journal = registers(spark, rows)
    draw = lambda seed, df=journal: sorted(map(tuple, daily_customer_draw(df, k=4, seed=seed).collect()))
    drawn = draw(1)
    per_day = defaultdict(set)
    for day, customer in drawn:
        per_day[day].add(customer)
    assert len(per_day) == 250 and all(len(ids) == 4 for ids in per_day.values())
    assert all(55 < n < 115 for n in Counter(c for _, c in drawn).values())
    assert drawn == draw(1, journal.union(journal).repartition(5)) != draw(2)
    assert len(daily_customer_draw(journal, k=50).collect()) == 250 * 12


def test_large_draws_equal_a_full_sort(spark):
    pairs = spark.range(0, 40_000).select((F.col("id") % 3).alias("day"), F.expr("id div 3").alias("id"))
    order = Window.partitionBy("day").orderBy(generate._hash(9, "draw", F.col("day"), F.col("id")), "id")
    for k in (1, 5_000, 13_333, 50_000):
        sorted_draw = pairs.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).drop("n")
        drawn = generate.smallest_hashes(pairs, "day", 9, k)
        assert drawn.exceptAll(sorted_draw).isEmpty() and drawn.count() == sorted_draw.count()
