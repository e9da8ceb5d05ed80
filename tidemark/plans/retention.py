"""How long customers stay, by plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.plans.history import SCD2_HISTORY_SQL, valid_versions
from tidemark.plans.snapshot import journal_mark
from tidemark.sources.tables import Tables


def _activity(registers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid versions that say whose they are and whether the customer is active."""
    return valid_versions(registers, catalog).where("id is not null and active is not null")


def active_survival(registers: DataFrame, catalog: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate of how long customers stay active, per starting plan.

    A customer counts from the first active version to the first inactive one after
    it. Who has none is still active at the journal's end: such customers are at risk up
    to then and never counted as lost. One row per plan and number of days at
    which customers end, with `survival`, the share expected to stay longer.
    """
    end = journal_mark(registers)
    active_from = F.min(F.when(F.col("active"), F.struct("date", "subscription"))).alias("start")
    # At most one version per journal day, so the dates of one customer are few.
    customers = _activity(registers, catalog).groupBy("id").agg(
        active_from, F.collect_list(F.when(~F.col("active"), F.col("date"))).alias("inactive")
    )
    stays = customers.where("start is not null").select(
        F.col("start.subscription").alias("subscription"),
        F.col("start.date").alias("since"),
        F.array_min(F.filter("inactive", lambda day: day > F.col("start.date"))).alias("until"),
    )
    lengths = stays.groupBy(
        "subscription", F.datediff(F.coalesce("until", F.lit(end)), "since").cast("long").alias("days")
    ).agg(F.count("*").alias("customers"), F.count("until").alias("ended"))
    plan = Window.partitionBy("subscription")
    at_risk = F.sum("customers").over(plan.orderBy(F.desc("days")))
    return (
        lengths.withColumn("at_risk", at_risk)
        .withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(plan.orderBy("days")))
        .where("ended > 0")
        .select("subscription", "days", "at_risk", "ended", "survival")
    )


def plan_churn_by_plan(registers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per month and plan: customers active on the plan, and how many of them turn inactive within the month."""
    next_version = Window.partitionBy("id").orderBy("date")
    first, last = registers.agg(F.trunc(F.min("date"), "month"), F.trunc(F.max("date"), "month")).first()
    versions = _activity(registers, catalog).select(
        "id",
        "subscription",
        "active",
        "date",
        F.lead("date").over(next_version).alias("end"),
        (~F.lead("active").over(next_version)).alias("deactivates"),
    )
    months = F.sequence(F.trunc("date", "month"), F.trunc(F.coalesce("end", F.lit(last)), "month"), F.expr("interval 1 month"))
    in_month = versions.where("active").withColumn("month", F.explode(months)).where(F.col("month") >= F.lit(first))
    lost = F.coalesce(F.col("deactivates") & (F.trunc("end", "month") == F.col("month")), F.lit(False))
    per_customer = in_month.groupBy("month", "subscription", "id").agg(F.max(lost).alias("lost"))
    return (
        per_customer.groupBy("month", "subscription")
        .agg(F.count("*").alias("customers"), F.count_if("lost").alias("deactivated"))
        .withColumn("churn_rate", F.col("deactivated") / F.col("customers"))
    )


def active_survival_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival curve of active customers per starting plan."""
    t = Tables(spark, tables_dir)
    return active_survival(t.registers(), t.subscriptions())


def plan_churn_by_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly churn rate of every plan."""
    t = Tables(spark, tables_dir)
    return plan_churn_by_plan(t.registers(), t.subscriptions())


_ACTIVITY = f"""
  SELECT id, active, subscription, valid_from AS date FROM ({SCD2_HISTORY_SQL}) WHERE id IS NOT NULL AND active IS NOT NULL
"""

ACTIVE_SURVIVAL_SQL = f"""
WITH v AS ({_ACTIVITY}),
starts AS (SELECT id, min(date) AS since, arg_min(subscription, date) AS subscription FROM v WHERE active GROUP BY id),
stays AS (
  SELECT subscription, since, (SELECT min(date) FROM v WHERE v.id = s.id AND NOT active AND date > since) AS until
  FROM starts s),
lengths AS (
  SELECT subscription, CAST(coalesce(until, (SELECT max(date) FROM registers)) - since AS BIGINT) AS days, until
  FROM stays),
risks AS (
  SELECT subscription, days, count(until) AS ended,
         (SELECT count(*) FROM lengths o WHERE o.subscription = l.subscription AND o.days >= l.days) AS at_risk
  FROM lengths l GROUP BY subscription, days HAVING count(until) > 0)
SELECT subscription, days, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY subscription ORDER BY days) AS survival
FROM risks
"""

PLAN_CHURN_BY_PLAN_SQL = f"""
WITH v AS (
  SELECT *, lead(date) OVER w AS stop, lead(active) OVER w AS next_active FROM ({_ACTIVITY})
  WINDOW w AS (PARTITION BY id ORDER BY date)),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM registers)
SELECT month, subscription, count(DISTINCT id) AS customers,
       count(DISTINCT id) FILTER (WHERE NOT next_active AND stop >= month AND stop < month + INTERVAL 1 MONTH) AS deactivated,
       deactivated / customers AS churn_rate
FROM v JOIN months ON active AND date < month + INTERVAL 1 MONTH AND (stop IS NULL OR stop >= month)
GROUP BY month, subscription
"""
