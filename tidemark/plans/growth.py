"""Where revenue and customers come from, and where they are heading.

- `revenue_bridge`: each month's change in revenue by its causes.
- `snapshot_size_forecast`: rows that daily snapshots will add to the store.
- `frequent_plan_paths`: sequences of plans that many customers move through.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.operators.versions import daily_versions, plan_catalog, valid_rows
from tidemark.plans.snapshot import journal_mark
from tidemark.schemas import VERSION_ORDER
from tidemark.sources.tables import Tables

CAUSES = ["new_revenue", "reactivated", "expansion", "contraction", "churned"]


def revenue_bridge(registers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per month, revenue at its start and end, and the sums that explain the difference.

    Only customers with a version in a month can change its revenue. Their state at
    the month's start is that at the end of their last month with a version, so
    nobody is repeated for months without news.
    """
    valid = valid_rows(registers.select("id", "active", "subscription", "cost", *VERSION_ORDER), plan_catalog(catalog))
    amount = F.when(F.col("active"), F.coalesce("cost", F.lit(0)))
    months = daily_versions(valid).groupBy("id", F.trunc("date", "month").alias("month")).agg(
        F.max_by(amount, "date").alias("end"), F.bool_or(F.coalesce("active", F.lit(False))).alias("paid")
    )
    ordered = Window.partitionBy("id").orderBy("month")
    moves = months.select(
        "month",
        "end",
        F.lag("end").over(ordered).alias("start"),
        F.coalesce(F.bool_or("paid").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False)).alias("known"),
    )
    starts, ends = F.col("start").isNotNull(), F.col("end").isNotNull()
    rise = F.col("end") - F.col("start")
    amounts = {
        "new_revenue": F.when(~starts & ends & ~F.col("known"), F.col("end")),
        "reactivated": F.when(~starts & ends & F.col("known"), F.col("end")),
        "expansion": F.when(rise > 0, rise),
        "contraction": F.when(rise < 0, -rise),
        "churned": F.when(starts & ~ends, F.col("start")),
    }
    sums = moves.groupBy("month").agg(*[F.sum(value).alias(name) for name, value in amounts.items()])
    span = registers.agg(F.trunc(F.min("date"), "month").alias("first"), F.trunc(F.max("date"), "month").alias("last"))
    every = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    filled = every.join(sums, "month", "left").select("month", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in CAUSES])
    # One row per month: a global running sum over a calendar-sized table.
    change = F.expr("new_revenue + reactivated + expansion - contraction - churned")
    closing = filled.withColumn("closing", F.sum(change).over(Window.orderBy("month")))
    return closing.select("month", (F.col("closing") - change).alias("opening"), *CAUSES, "closing")


def snapshot_size_forecast(registers: DataFrame, catalog: DataFrame, days: int = 365, window: int = 30) -> DataFrame:
    """Rows of each coming daily snapshot, and of all of them so far, if customers keep joining as lately."""
    last = F.lit(journal_mark(registers)).cast("date")
    joined = valid_rows(registers.select("id", "subscription", "date"), plan_catalog(catalog)).groupBy("id").agg(
        F.min("date").alias("first")
    )
    now = joined.agg(
        F.count("*").alias("rows"), (F.count_if(F.col("first") > F.date_sub(last, window)) / window).alias("rate")
    )
    each = now.where(last.isNotNull()).select("rows", "rate", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("n"))
    return each.select(
        F.date_add(last, F.col("n")).alias("date"),
        (F.col("rows") + F.col("n") * F.col("rate")).alias("projected_rows"),
        (F.col("n") * F.col("rows") + F.col("n") * (F.col("n") + 1) / 2 * F.col("rate")).alias("stored_rows"),
    )


def frequent_plan_paths(registers: DataFrame, catalog: DataFrame, share: float = 0.01) -> DataFrame:
    """Series of two or more plans that at least `share` of all customers follow, other plans in between allowed.

    Spark's PrefixSpan grows the paths plan by plan and counts each customer once.
    A customer's history has at most one plan per journal day.
    """
    valid = valid_rows(registers.where("id is not null").select("id", "subscription", *VERSION_ORDER), plan_catalog(catalog))
    before = F.lag("subscription").over(Window.partitionBy("id").orderBy("date"))
    moves = daily_versions(valid).withColumn("_before", before).where("_before is null or _before <> subscription")
    ordered = F.array_sort(F.collect_list(F.struct("date", "subscription")))
    histories = (
        moves.groupBy("id")
        .agg(ordered.alias("plans"))
        .select(F.transform("plans", lambda p: F.array(p["subscription"])).alias("sequence"))
        .checkpoint()
    )
    customers, longest = histories.agg(F.count("*"), F.coalesce(F.max(F.size("sequence")), F.lit(1))).first()
    # A slightly lower support than asked for keeps rounding from losing a path; the exact test follows.
    miner = PrefixSpan(minSupport=share * (1 - 1e-9), maxPatternLength=longest, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(histories)
    return found.where((F.size("sequence") > 1) & (F.col("freq") >= F.lit(share * (1 - 1e-9) * customers))).select(
        F.array_join(F.flatten("sequence"), " > ").alias("path"),
        F.size("sequence").cast("long").alias("plans"),
        F.col("freq").alias("customers"),
        (F.col("freq") / F.lit(customers)).alias("share"),
    )


def revenue_bridge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue explained by new, returning, changed and lost customers."""
    t = Tables(spark, tables_dir)
    return revenue_bridge(t.registers(), t.subscriptions())


def snapshot_size_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows to plan storage for, day by day for a year."""
    t = Tables(spark, tables_dir)
    return snapshot_size_forecast(t.registers(), t.subscriptions())


def frequent_plan_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan sequences that at least 1% of all customers follow."""
    t = Tables(spark, tables_dir)
    return frequent_plan_paths(t.registers(), t.subscriptions())


_VALID = "SELECT * FROM registers WHERE subscription IN (SELECT subscription FROM subscriptions)"

REVENUE_BRIDGE_SQL = f"""
WITH v AS ({_VALID}),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH)) AS DATE) AS month FROM registers),
b AS (SELECT month, 'opening' AS side, month - 1 AS day FROM m UNION ALL SELECT month, 'closing', last_day(month) FROM m),
s AS (SELECT month, side, id, active, cost FROM b JOIN v ON v.date <= b.day
      QUALIFY row_number() OVER (PARTITION BY month, side, id ORDER BY v.date DESC, loaded_at DESC, line_no DESC) = 1),
p AS (SELECT month, id, max(CASE WHEN side = 'opening' THEN coalesce(cost, 0) END) AS o,
             max(CASE WHEN side = 'closing' THEN coalesce(cost, 0) END) AS c FROM s WHERE active GROUP BY month, id),
d AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY loaded_at DESC, line_no DESC) = 1),
f AS (SELECT id, min(date) AS paid_from FROM d WHERE active GROUP BY id),
x AS (SELECT p.*, coalesce(paid_from < month, false) AS known FROM p LEFT JOIN f ON f.id IS NOT DISTINCT FROM p.id)
SELECT month, CAST(coalesce(sum(o), 0) AS BIGINT) AS opening,
       CAST(coalesce(sum(c) FILTER (o IS NULL AND NOT known), 0) AS BIGINT) AS new_revenue,
       CAST(coalesce(sum(c) FILTER (o IS NULL AND known), 0) AS BIGINT) AS reactivated,
       CAST(coalesce(sum(c - o) FILTER (c > o), 0) AS BIGINT) AS expansion,
       CAST(coalesce(sum(o - c) FILTER (c < o), 0) AS BIGINT) AS contraction,
       CAST(coalesce(sum(o) FILTER (c IS NULL), 0) AS BIGINT) AS churned,
       CAST(coalesce(sum(c), 0) AS BIGINT) AS closing
FROM m LEFT JOIN x USING (month) GROUP BY month
"""

SNAPSHOT_SIZE_FORECAST_SQL = f"""
WITH l AS (SELECT max(date) AS last FROM registers),
c AS (SELECT count(*) AS now, count(*) FILTER (first <= last - 30) AS past FROM (SELECT id, min(date) AS first FROM ({_VALID}) GROUP BY id), l),
p AS (SELECT last + CAST(n AS INTEGER) AS date, now + n * (now - past) / 30.0::DOUBLE AS projected_rows FROM l, c, range(1, 366) t(n))
SELECT date, projected_rows, sum(projected_rows) OVER (ORDER BY date) AS stored_rows FROM p
"""
