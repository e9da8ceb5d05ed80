"""What was known when: states and figures as earlier reports saw them.

Lines arrive late, so the state of a customer on a day depends on when one
asks. `known_versions` keeps both times: the days on which a row is the state
and the moments since and until which that was known. Any past report can be
reproduced from it (`states_as_known`), and a figure's revisions are sums over
its corners, without rebuilding a state per day and moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions.dates import utc_day
from tidemark.operators.skew import salted_join
from tidemark.operators.versions import (
    explode_covered_days,
    latest_rows,
    matched_flag,
    newest_first,
    newest_per_key,
    plan_catalog,
    valid_rows,
)
from tidemark.plans.history import journal_days
from tidemark.schemas import JOURNAL_FIELDS, VERSION_ORDER
from tidemark.session import new_run_folder
from tidemark.sources.tables import Tables

# The customer's later days in order, as far as each was known before all nearer ones.
# Only these ever end a state: [nearest day, then days that were known earlier, ...].
_ENDING_DAYS = """
aggregate(
  reverse(later), cast(array() as array<struct<day: date, since: timestamp>>),
  (known, next) -> if(size(known) = 0 or next.since < try_element_at(known, -1).since, concat(known, array(next)), known)
)"""

# One stretch per ending day, then the time before any later day was known.
_STRETCHES = """
transform(
  concat(ending, array(cast(null as struct<day: date, since: timestamp>))),
  (end, i) -> struct(end.day as valid_to, end.since as since, if(i = 0, null, try_element_at(ending, i).since) as until)
)"""


def known_versions(registers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every row that is ever a state, with its days and the moments at which that was known.

    Columns: journal fields, valid_from, valid_to (first day after, or null),
    known_from, known_to (first moment after, or null). For any day and moment
    a customer has at most one row covering both. A null id is one key.

    Only the last line of a customer's day in each delivery can ever count, so a
    hot customer is reduced to its deliveries before its rows meet.
    """
    valid = valid_rows(registers.select(*JOURNAL_FIELDS, *VERSION_ORDER), plan_catalog(catalog))
    rows = newest_per_key(valid, ["id", "date", "loaded_at"], newest_first(["line_no"]))
    same_day = Window.partitionBy("id", "date").orderBy("loaded_at")
    later_days = (
        Window.partitionBy("id").orderBy(F.unix_date("date").desc()).rangeBetween(Window.unboundedPreceding, -1)
    )
    first_of_day = F.when(F.col("_arrival") == 1, F.struct(F.col("date").alias("day"), F.col("loaded_at").alias("since")))
    stretches = (
        rows.withColumn("_arrival", F.row_number().over(same_day))
        .withColumn("_replaced", F.lead("loaded_at").over(same_day))
        .withColumn("later", F.collect_list(first_of_day).over(later_days))
        .withColumn("ending", F.expr(_ENDING_DAYS))
        .withColumn("_stretch", F.explode(F.expr(_STRETCHES)))
    )
    return stretches.select(
        *JOURNAL_FIELDS,
        F.col("date").alias("valid_from"),
        "_stretch.valid_to",
        F.greatest("loaded_at", "_stretch.since").alias("known_from"),
        F.least("_replaced", "_stretch.until").alias("known_to"),
    ).where("known_to is null or known_from < known_to")


def states_as_known(history: DataFrame, day: dt.date, moment: dt.datetime) -> DataFrame:
    """Every customer's state on `day` as a report made at `moment` (with its time zone) saw it."""
    at = F.lit(int(moment.timestamp() * 1_000_000))
    return history.where(
        (F.col("valid_from") <= F.lit(day))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
        & (F.unix_micros("known_from") <= at)
        & (F.col("known_to").isNull() | (F.unix_micros("known_to") > at))
    ).select(*JOURNAL_FIELDS)


def revenue_revisions(registers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each journal day's revenue when first reported, and after every arrival day that changed it.

    A known version adds its cost to a rectangle of (journal day, arrival day).
    Four corners describe it, so the sums work on tables the size of the calendar.
    """
    paying = known_versions(registers, catalog).where("active and cost <> 0").select(
        "cost", "valid_from", "valid_to", utc_day("known_from").alias("on"), utc_day("known_to").alias("off")
    )
    corner = lambda day, reported, sign: F.struct(
        F.col(day).alias("valid_from"), F.col(reported).alias("reported_on"), (F.col("cost") * sign).alias("change")
    )
    corners = (
        paying.select(
            F.inline(
                F.array(
                    corner("valid_from", "on", 1),
                    corner("valid_to", "on", -1),
                    corner("valid_from", "off", -1),
                    corner("valid_to", "off", 1),
                )
            )
        )
        .where("valid_from is not null and reported_on is not null")
        .groupBy("reported_on", "valid_from")
        .agg(F.sum("change").alias("change"))
    )
    by_day = Window.partitionBy("reported_on").orderBy("valid_from")
    steps = corners.select(
        "reported_on", "valid_from", F.lead("valid_from").over(by_day).alias("valid_to"), F.sum("change").over(by_day).alias("change")
    ).where("change <> 0")
    changes = explode_covered_days(steps, journal_days(registers), "date").select("date", "reported_on", "change")
    first = registers.groupBy("date").agg(F.min(utc_day("loaded_at")).alias("first_on"))
    # What was known of a day before its first own line belongs to its first report.
    reports = (
        changes.unionByName(first.select("date", F.col("first_on").alias("reported_on"), F.lit(0).cast("long").alias("change")))
        .join(first, "date")
        .groupBy("date", "first_on", F.greatest("reported_on", "first_on").alias("reported_on"))
        .agg(F.sum("change").alias("change"))
        .where("change <> 0 or reported_on = first_on")
    )
    so_far = Window.partitionBy("date").orderBy("reported_on")
    return reports.select(
        "date",
        "reported_on",
        F.sum("change").over(so_far).alias("revenue"),
        F.when(F.col("reported_on") > F.col("first_on"), F.col("change")).alias("change"),
    )


def outdated_customers(registers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Customers whose newest lines name unknown plans, so that snapshots show an older one."""
    lines = matched_flag(
        registers.where("id is not null").select("id", "subscription", *VERSION_ORDER), plan_catalog(catalog)
    )
    kept = latest_rows(lines.where("matched")).select(
        F.col("id").alias("_id"),
        F.struct(*VERSION_ORDER).alias("_kept"),
        F.col("date").alias("kept_date"),
        F.col("subscription").alias("kept_subscription"),
    )
    unknown = lines.where("not matched").dropDuplicates(["id", *VERSION_ORDER])
    newer = salted_join(unknown, kept, [("id", "_id")], ("id", "_id"), spread_by=VERSION_ORDER).where(
        F.struct(*VERSION_ORDER) > F.col("_kept")
    )
    newest = F.max_by(F.struct("date", "subscription"), F.struct(*VERSION_ORDER))
    return (
        newer.groupBy("id", "kept_date", "kept_subscription")
        .agg(newest.alias("_newest"), F.count("*").alias("ignored_rows"))
        .select(
            "id",
            "kept_date",
            "kept_subscription",
            F.col("_newest.date").alias("newest_date"),
            F.col("_newest.subscription").alias("newest_subscription"),
            "ignored_rows",
        )
    )


def bitemporal_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history of states with both times as a table and read it back."""
    t = Tables(spark, tables_dir)
    folder = new_run_folder(spark, "bitemporal-history")
    known_versions(t.registers(), t.subscriptions()).write.parquet(folder)
    return spark.read.parquet(folder)


def revenue_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's revenue moved as late lines arrived."""
    t = Tables(spark, tables_dir)
    return revenue_revisions(t.registers(), t.subscriptions())


def outdated_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers that snapshots show with an outdated row."""
    t = Tables(spark, tables_dir)
    return outdated_customers(t.registers(), t.subscriptions())


_FIELDS = ", ".join(JOURNAL_FIELDS)
_VALID = f"""
SELECT DISTINCT {_FIELDS}, date, loaded_at, line_no FROM registers
WHERE subscription IN (SELECT subscription FROM subscriptions)
"""

# The states are built anew for every moment at which a line of the customer arrived.
BITEMPORAL_HISTORY_SQL = f"""
WITH v AS ({_VALID}),
k AS (SELECT id AS kid, loaded_at AS moment, lead(loaded_at) OVER (PARTITION BY id ORDER BY loaded_at) AS next_moment
      FROM (SELECT DISTINCT id, loaded_at FROM v)),
known AS (SELECT * FROM k JOIN v ON id IS NOT DISTINCT FROM kid AND loaded_at <= moment
          QUALIFY row_number() OVER (PARTITION BY id, moment, date ORDER BY loaded_at DESC, line_no DESC) = 1),
held AS (SELECT *, lead(date) OVER (PARTITION BY id, moment ORDER BY date) AS valid_to FROM known)
SELECT {_FIELDS}, date AS valid_from, valid_to, min(moment) AS known_from,
       CASE WHEN count(*) = count(next_moment) THEN max(next_moment) END AS known_to
FROM held GROUP BY {_FIELDS}, date, valid_to, loaded_at, line_no
"""

# The revenue of every day is computed anew for every day on which lines arrived.
REVENUE_REVISIONS_SQL = f"""
WITH r AS (SELECT *, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS arrived FROM registers),
a AS (SELECT DISTINCT arrived AS reported_on FROM r),
j AS (SELECT date, min(arrived) AS first_on FROM r GROUP BY date),
v AS (SELECT reported_on, id, date, CASE WHEN active THEN coalesce(cost, 0) ELSE 0 END AS amount
      FROM a JOIN r ON arrived <= reported_on WHERE subscription IN (SELECT subscription FROM subscriptions)
      QUALIFY row_number() OVER (PARTITION BY reported_on, id, date ORDER BY loaded_at DESC, line_no DESC) = 1),
s AS (SELECT *, lead(date) OVER (PARTITION BY reported_on, id ORDER BY date) AS until FROM v),
m AS (SELECT reported_on, date, sum(amount) AS moved FROM (
        SELECT reported_on, date, amount FROM s UNION ALL SELECT reported_on, until, -amount FROM s WHERE until IS NOT NULL)
      GROUP BY ALL),
f AS (SELECT date, first_on, reported_on, CAST(sum(coalesce(moved, 0)) OVER (PARTITION BY reported_on ORDER BY date) AS BIGINT) AS revenue
      FROM j CROSS JOIN a LEFT JOIN m USING (date, reported_on)),
c AS (SELECT *, revenue - lag(revenue) OVER (PARTITION BY date ORDER BY reported_on) AS change FROM f WHERE reported_on >= first_on)
SELECT date, reported_on, revenue, change FROM c WHERE change IS NULL OR change <> 0
"""

OUTDATED_CUSTOMERS_SQL = """
WITH r AS (SELECT DISTINCT id, subscription, date, loaded_at, line_no, (date, loaded_at, line_no) AS version,
                  coalesce(subscription IN (SELECT subscription FROM subscriptions), false) AS valid
           FROM registers WHERE id IS NOT NULL),
k AS (SELECT * FROM r WHERE valid QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1)
SELECT k.id, k.date AS kept_date, k.subscription AS kept_subscription, arg_max(r.date, r.version) AS newest_date,
       first(r.subscription ORDER BY r.version DESC) AS newest_subscription, count(*) AS ignored_rows
FROM k JOIN r ON r.id = k.id AND r.version > k.version GROUP BY k.id, k.date, k.subscription
"""
