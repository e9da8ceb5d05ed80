"""Prices, catalogs and samples over time.

- `plan_cost_by_month`: exact cost quantiles per plan and month.
- `catalog_history`: what changed from each published catalog to the next.
- `journal_enrich_as_of`: journal lines with the plan attributes of their own day.
- `daily_customer_draw`: a uniform random set of customers per journal day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions.dates import utc_day
from tidemark.functions.maps import canonical_map_json, canonical_map_sql
from tidemark.plans.history import SCD2_HISTORY_SQL, journal_days, valid_versions
from tidemark.schemas import VERSION_ORDER
from tidemark.session import broadcast_if_small
from tidemark.sources.generate import smallest_hashes
from tidemark.sources.tables import Tables

QUANTILES = {"q50": 0.5, "q90": 0.9, "q99": 0.99}


def plan_cost_by_month(registers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Versions, mean cost and exact quantiles per plan and month of the version's start.

    Quantiles are read off the running counts per distinct cost, so a plan's
    versions are counted before they move and never sorted as a whole.
    """
    group = ["month", "subscription"]
    costs = (
        valid_versions(registers, catalog)
        .where("cost is not null")
        .groupBy(F.trunc("valid_from", "month").alias("month"), "subscription", "cost")
        .agg(F.count("*").alias("n"))
    )
    whole = Window.partitionBy(*group)
    placed = costs.withColumn("upto", F.sum("n").over(whole.orderBy("cost"))).withColumn("all", F.sum("n").over(whole))
    # ceil(p * n) in whole numbers, free of rounding errors.
    at = {name: F.expr(f"(all * {round(p * 100)} + 99) div 100") for name, p in QUANTILES.items()}
    return placed.groupBy(*group).agg(
        F.sum("n").alias("versions"),
        (F.sum(F.col("cost") * F.col("n")) / F.sum("n")).alias("mean_cost"),
        *[F.min(F.when(F.col("upto") >= place, F.col("cost"))).alias(name) for name, place in at.items()],
    )


def catalog_history(versions: DataFrame) -> DataFrame:
    """Per published catalog, the plans added, removed or changed since the one before.

    A catalog equal to the one before gives one row with change `none`.
    """
    extras = canonical_map_json("extras")
    # One row per publication: a global order over a table that does not grow with the journal.
    numbers = versions.select("published_at").distinct().withColumn(
        "version", F.row_number().over(Window.orderBy("published_at")).cast("long")
    )
    rows = versions.join(broadcast_if_small(numbers), "published_at").select(
        "version", "subscription", F.struct(F.col("numberOfChannels").alias("channels"), extras.alias("extras")).alias("plan")
    ).distinct()
    old = rows.select((F.col("version") + 1).alias("version"), "subscription", F.col("plan").alias("old"))
    new = rows.withColumnRenamed("plan", "new")
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    )
    changed = new.join(old, ["version", "subscription"], "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return (
        numbers.join(changed.withColumn("change", change), "version", "left")
        .select(
            "version",
            "published_at",
            F.coalesce("change", F.lit("none")).alias("change"),
            "subscription",
            F.col("old.channels").alias("old_channels"),
            F.col("new.channels").alias("new_channels"),
            F.col("old.extras").alias("old_extras"),
            F.col("new.extras").alias("new_extras"),
        )
    )


def catalogs_in_force(registers: DataFrame, versions: DataFrame) -> DataFrame:
    """For each journal day, the catalog published last before that day ended (UTC).

    Days before the first catalog are absent.
    """
    journal = registers.select("date", F.lit(None).cast("timestamp").alias("published_at")).distinct()
    published = versions.groupBy(utc_day("published_at").alias("date")).agg(F.max("published_at").alias("published_at"))
    # One row per day and publication: a global order over a calendar-sized table.
    so_far = Window.orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days = journal.withColumn("_journal", F.lit(True)).unionByName(published.withColumn("_journal", F.lit(False)))
    return (
        days.withColumn("published_at", F.max("published_at").over(so_far))
        .where("_journal and published_at is not null")
        .select("date", "published_at")
    )


def journal_enrich_as_of(registers: DataFrame, versions: DataFrame) -> DataFrame:
    """Journal lines with their plan's attributes from the catalog in force on their day.

    Lines whose plan that catalog lacks are absent. Each line gets its catalog through
    the table of days, so both joins are on equal keys; large catalogs join by shuffle.
    """
    in_force = broadcast_if_small(catalogs_in_force(registers, versions))
    plans = versions.select("published_at", "subscription", "numberOfChannels", canonical_map_json("extras").alias("extras"))
    return (
        registers.select(*VERSION_ORDER, "id", "subscription")
        .join(in_force, "date")
        .join(broadcast_if_small(plans), ["published_at", "subscription"])
        .select(*VERSION_ORDER, "id", "subscription", "published_at", "numberOfChannels", "extras")
    )


def daily_customer_draw(registers: DataFrame, k: int = 100, seed: int = 42) -> DataFrame:
    """For every journal day, k distinct customers, each set equally likely.

    The population is every customer of the journal, present that day or not.
    """
    days = journal_days(registers)
    each_day = F.array(*[F.lit(d) for d in days]) if days else F.array().cast("array<date>")
    customers = registers.where("id is not null").select("id").distinct()
    return smallest_hashes(customers.select(F.explode(each_day).alias("date"), "id"), "date", seed, k)


def plan_cost_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price level of every plan, month by month."""
    t = Tables(spark, tables_dir)
    return plan_cost_by_month(t.registers(), t.subscriptions())


def catalog_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published catalog with its changes."""
    return catalog_history(Tables(spark, tables_dir).table("catalog_versions"))


def journal_enrich_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The journal with each plan as it was offered on the line's day."""
    t = Tables(spark, tables_dir)
    return journal_enrich_as_of(t.registers(), t.table("catalog_versions"))


def daily_customer_draw_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100 random customers for every journal day."""
    return daily_customer_draw(Tables(spark, tables_dir).registers())


PLAN_COST_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', valid_from) AS DATE) AS month, subscription, count(*) AS versions, avg(cost) AS mean_cost,
       list_sort(list(cost))[(count(*) * 50 + 99) // 100] AS q50,
       list_sort(list(cost))[(count(*) * 90 + 99) // 100] AS q90,
       list_sort(list(cost))[(count(*) * 99 + 99) // 100] AS q99
FROM ({SCD2_HISTORY_SQL}) WHERE cost IS NOT NULL GROUP BY ALL
"""

CATALOG_HISTORY_SQL = f"""
WITH n AS (SELECT published_at, row_number() OVER (ORDER BY published_at) AS version FROM (SELECT DISTINCT published_at FROM catalog_versions)),
r AS (SELECT DISTINCT version, subscription, numberOfChannels AS channels, {canonical_map_sql("extras")} AS extras
      FROM catalog_versions JOIN n USING (published_at)),
d AS (SELECT coalesce(new.version, old.version + 1) AS version, coalesce(new.subscription, old.subscription) AS subscription,
             CASE WHEN old.version IS NULL THEN 'added' WHEN new.version IS NULL THEN 'removed' ELSE 'changed' END AS change,
             old.channels AS old_channels, new.channels AS new_channels, old.extras AS old_extras, new.extras AS new_extras
      FROM r new FULL JOIN r old ON new.version = old.version + 1 AND new.subscription = old.subscription
      WHERE old.version IS NULL OR new.version IS NULL OR old.channels IS DISTINCT FROM new.channels
         OR old.extras IS DISTINCT FROM new.extras)
SELECT n.version, published_at, coalesce(change, 'none') AS change, subscription, old_channels, new_channels, old_extras, new_extras
FROM n LEFT JOIN d ON n.version = d.version
"""

JOURNAL_ENRICH_AS_OF_SQL = f"""
WITH f AS (SELECT date, max(published_at) AS published_at
           FROM (SELECT DISTINCT date FROM registers) JOIN (SELECT DISTINCT published_at FROM catalog_versions)
             ON published_at AT TIME ZONE 'UTC' < date + INTERVAL 1 DAY
           GROUP BY date)
SELECT date, loaded_at, line_no, id, subscription, published_at, numberOfChannels, {canonical_map_sql("extras")} AS extras
FROM registers JOIN f USING (date) JOIN catalog_versions USING (published_at, subscription)
"""
