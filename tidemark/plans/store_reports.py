"""Reports over stored snapshots and the plan catalog.

Partition inventory and validation, comparison of two snapshot dates,
catalog drift and re-enrichment, contract expiry, add-on usage, likely
duplicate customers and a seeded audit sample. Snapshots are read as one
table with `date`; a filter on one date prunes the other partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions.maps import canonical_map_json, canonical_map_sql, map_text
from tidemark.functions.text import name_key
from tidemark.operators import compare
from tidemark.operators.linkage import name_clusters
from tidemark.operators.skew import salted_join
from tidemark.operators.versions import latest_rows, plan_catalog
from tidemark.schemas import JOURNAL_FIELDS, SNAPSHOT_FIELDS
from tidemark.session import broadcast_if_small, scalar
from tidemark.sources.tables import Tables

PREVIOUS = dt.date(2024, 3, 31)
CURRENT = dt.date(2024, 4, 30)


def newest(snapshots: DataFrame) -> DataFrame:
    """Rows of the newest snapshot date."""
    mark = scalar(snapshots.agg(F.max("date")))
    return snapshots.where(F.col("date") == F.lit(mark))


def on_date(snapshots: DataFrame, day: dt.date) -> DataFrame:
    return snapshots.where(F.col("date") == F.lit(day))


def snapshot_partitions(snapshots: DataFrame) -> DataFrame:
    """Per stored date: rows, distinct and null ids, repeated ids, newest flag."""
    per_id = snapshots.groupBy("date", "id").agg(F.count(F.lit(1)).alias("n"))
    per_date = per_id.groupBy("date").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count("id").alias("distinct_ids"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_ids"),
        F.count_if(F.col("id").isNotNull() & (F.col("n") > 1)).alias("duplicate_ids"),
    )
    mark = scalar(snapshots.agg(F.max("date")))
    return per_date.select(
        "date", "rows", "distinct_ids", "null_ids", "duplicate_ids",
        (F.col("date") == F.lit(mark)).alias("newest"),
    ).orderBy(F.col("date").desc())


CHECKS = ["null_id", "duplicate_id", "unknown_plan", "stale_attributes", "expired_active", "bad_range"]


def _with_catalog(snapshots: DataFrame, catalog: DataFrame) -> DataFrame:
    cat = plan_catalog(catalog).select(
        "subscription",
        F.col("numberOfChannels").alias("_cat_channels"),
        F.col("extras").alias("_cat_extras"),
        F.lit(True).alias("_known"),
    )
    return snapshots.join(cat, "subscription", "left").withColumn(
        "_known", F.coalesce(F.col("_known"), F.lit(False))
    )


def _stale(df: DataFrame):
    same = F.col("numberOfChannels").eqNullSafe(F.col("_cat_channels")) & canonical_map_json(
        "extras"
    ).eqNullSafe(canonical_map_json("_cat_extras"))
    return F.col("_known") & ~same


def snapshot_validate(snapshots: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per stored date and check, the number of offending rows (zeros kept)."""
    joined = _with_catalog(snapshots, catalog)
    per_id = joined.groupBy("date", "id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("_known")).alias("unknown_plan"),
        F.count_if(_stale(joined)).alias("stale_attributes"),
        F.count_if(F.col("active") & (F.col("end_date") < F.col("date"))).alias("expired_active"),
        F.count_if(F.col("end_date") < F.col("start_date")).alias("bad_range"),
    )
    per_date = per_id.groupBy("date").agg(
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("null_id"),
        F.sum(F.when(F.col("id").isNotNull(), F.col("n") - 1).otherwise(0)).alias("duplicate_id"),
        *[F.sum(c).alias(c) for c in CHECKS[2:]],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("rows")) for c in CHECKS])
    )
    return per_date.select("date", stacked.alias("s")).select("date", "s.check", "s.rows")


def catalog_validate(catalog: DataFrame) -> DataFrame:
    """Catalog problems that would break or distort enrichment, per name."""
    keyed = catalog.withColumn("_key", name_key("subscription"))
    same_text = Window.partitionBy("subscription")
    same_key = Window.partitionBy("_key")
    flags = keyed.select(
        "subscription",
        F.when(
            F.col("subscription").isNotNull() & (F.count(F.lit(1)).over(same_text) > 1), F.lit("duplicate_name")
        ).alias("duplicate_name"),
        F.when(
            F.col("subscription").isNotNull()
            & (F.size(F.collect_set("subscription").over(same_key)) > 1),
            F.lit("near_duplicate"),
        ).alias("near_duplicate"),
        F.when(F.col("subscription") != F.regexp_replace("subscription", r"(?U)^\s+|\s+$", ""), F.lit("edge_blanks")).alias(
            "edge_blanks"
        ),
        F.when(F.col("numberOfChannels").isNull(), F.lit("null_channels")).alias("null_channels"),
        F.when(F.col("numberOfChannels") <= 0, F.lit("nonpositive_channels")).alias("nonpositive_channels"),
        F.when(F.col("extras").isNull(), F.lit("null_extras")).alias("null_extras"),
        F.when(F.size("extras") == 0, F.lit("empty_extras")).alias("empty_extras"),
        F.when(F.col("subscription").isNull(), F.lit("null_name")).alias("null_name"),
    )
    problems = F.filter(
        F.array(
            "duplicate_name", "near_duplicate", "edge_blanks", "null_channels",
            "nonpositive_channels", "null_extras", "empty_extras", "null_name",
        ),
        lambda p: p.isNotNull(),
    )
    return flags.select("subscription", F.explode(problems).alias("problem")).distinct()


def catalog_drift(snapshots: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored rows whose plan attributes differ from the current catalog."""
    joined = _with_catalog(snapshots, catalog)
    differs = ~F.col("_known") | _stale(joined)
    return joined.where(differs).select(
        "date", "id", "subscription",
        F.col("numberOfChannels").alias("stored_channels"),
        F.col("_cat_channels").alias("catalog_channels"),
        canonical_map_json("extras").alias("stored_extras"),
        canonical_map_json("_cat_extras").alias("catalog_extras"),
    )


def reenrich(snapshot: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace plan attributes from the current catalog; unknown plans keep theirs."""
    joined = _with_catalog(snapshot, catalog)
    return joined.select(
        *JOURNAL_FIELDS,
        F.when(F.col("_known"), F.col("_cat_channels")).otherwise(F.col("numberOfChannels")).alias("numberOfChannels"),
        F.when(F.col("_known"), F.col("_cat_extras")).otherwise(F.col("extras")).alias("extras"),
        "date",
    )


def expired_but_active(snapshots: DataFrame) -> DataFrame:
    """Active rows whose contract ended before the snapshot date."""
    return snapshots.where(F.col("active") & (F.col("end_date") < F.col("date"))).select(
        "date", "id", "subscription", "end_date",
        F.datediff("date", "end_date").cast("long").alias("days_overdue"),
    )


def expiring_soon(snapshot: DataFrame, within_days: int = 30) -> DataFrame:
    """Active rows whose contract ends 1 to `within_days` days after the snapshot date."""
    left = F.datediff("end_date", "date")
    return snapshot.where(F.col("active") & (left >= 1) & (left <= within_days)).select(
        "id", "subscription", "end_date", left.cast("long").alias("days_left")
    )


def extras_usage(snapshot: DataFrame) -> DataFrame:
    """Per add-on: rows holding it, active ones, and the mean integer rating."""
    entries = snapshot.select("active", F.explode("extras").alias("addon", "rating"))
    return entries.groupBy("addon").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("active")).alias("active_customers"),
        F.avg(F.expr("try_cast(rating AS BIGINT)")).alias("mean_rating"),
    )


def possible_duplicate_customers(snapshot: DataFrame) -> DataFrame:
    """Ids sharing a normalised full name with at least one other id.

    The name key is NFKC, case-folded, trimmed and blank-collapsed per name,
    joined by one blank. Ids are made distinct per key first (a partial
    aggregation), so a very common name costs one row per id, and a name
    shared by a large share of customers is salted in the join back.
    """
    named = snapshot.where(
        F.col("id").isNotNull() & F.col("customer_first_name").isNotNull() & F.col("customer_last_name").isNotNull()
    )
    keyed = named.select(
        "id",
        F.concat_ws(" ", name_key("customer_first_name"), name_key("customer_last_name")).alias("name_key"),
    ).distinct()
    sizes = keyed.groupBy("name_key").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") >= 2)
    sizes = sizes.select(F.col("name_key").alias("_key"), "group_size")
    joined = salted_join(keyed, sizes, [("name_key", "_key")], ("name_key", "_key"), spread_by=["id"])
    return joined.select("name_key", "id", "group_size")


def sample_audit(snapshot: DataFrame, seed: int = 7, k: int = 20) -> DataFrame:
    """Up to k rows per plan, chosen uniformly at random for a seed.

    Each row gets a 64-bit hash of the seed and its whole image; the k
    smallest hashes per plan win, ties broken by the image. The choice does
    not depend on partitioning, and the `row_number() <= k` filter runs as a
    per-task top k before the shuffle.
    """
    image = [canonical_map_json(c) if c == "extras" else F.col(c) for c in SNAPSHOT_FIELDS]
    keyed = snapshot.withColumn("_h", F.xxhash64(F.lit(seed), *image))
    w = Window.partitionBy("subscription").orderBy("_h", *[F.col(c) for c in JOURNAL_FIELDS])
    return keyed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r", "_h")


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------


def _snap_text(df: DataFrame) -> DataFrame:
    return df.select(*JOURNAL_FIELDS, "numberOfChannels", map_text("extras"), "date")


def snapshot_partitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored snapshot dates with row and key counts, newest first."""
    return snapshot_partitions(Tables(spark, tables_dir).snapshots())


def snapshot_validate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored snapshot date against key, catalog and date rules."""
    t = Tables(spark, tables_dir)
    return snapshot_validate(t.snapshots(), t.subscriptions())


def catalog_validate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems in the plan catalog that would break or distort enrichment."""
    return catalog_validate(Tables(spark, tables_dir).subscriptions())


def catalog_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose plan attributes no longer match the catalog."""
    t = Tables(spark, tables_dir)
    return catalog_drift(t.snapshots(), t.subscriptions())


def snapshot_reenrich_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest snapshot with plan attributes refreshed from the catalog."""
    t = Tables(spark, tables_dir)
    return _snap_text(reenrich(newest(t.snapshots()), t.subscriptions()))


def expired_but_active_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows marked active although their contract already ended."""
    return expired_but_active(Tables(spark, tables_dir).snapshots())


def expiring_soon_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers whose contract ends within 30 days of the newest snapshot."""
    return expiring_soon(newest(Tables(spark, tables_dir).snapshots()))


def extras_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per add-on in the newest snapshot, with the mean rating."""
    return extras_usage(newest(Tables(spark, tables_dir).snapshots()))


def snapshot_delta_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer inserted, deleted, updated or unchanged between two snapshots."""
    s = Tables(spark, tables_dir).snapshots()
    return compare.delta(on_date(s, PREVIOUS).drop("date"), on_date(s, CURRENT).drop("date"))


def changed_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed columns with old and new values for customers in both snapshots."""
    s = Tables(spark, tables_dir).snapshots()
    return compare.changed_columns(on_date(s, PREVIOUS).drop("date"), on_date(s, CURRENT).drop("date"))


def table_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus rows on either side between the 2024-03-31 and 2024-04-30 snapshots."""
    s = Tables(spark, tables_dir).snapshots()
    return compare.table_diff(on_date(s, PREVIOUS), on_date(s, CURRENT), SNAPSHOT_FIELDS)


def except_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the 2024-04-30 snapshot not matched by rows of 2024-03-31."""
    s = Tables(spark, tables_dir).snapshots()
    return compare.except_all(on_date(s, CURRENT), on_date(s, PREVIOUS), SNAPSHOT_FIELDS)


def map_to_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row's extras as canonical JSON text."""
    s = Tables(spark, tables_dir).snapshots()
    return s.select("id", "date", canonical_map_json("extras").alias("extras_json"))


def possible_duplicate_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids in the newest snapshot that share a normalised full name."""
    return possible_duplicate_customers(newest(Tables(spark, tables_dir).snapshots()))


def sample_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded sample of up to 20 customers per plan from the newest snapshot."""
    return _snap_text(sample_audit(newest(Tables(spark, tables_dir).snapshots())))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_SNAP_COLS = (
    "id, active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date, "
    "numberOfChannels"
)
_NEWEST = "(SELECT max(date) FROM snapshots)"

SNAPSHOT_PARTITIONS_SQL = f"""
SELECT date, sum(n) ::BIGINT AS rows, count(id) AS distinct_ids,
       coalesce(sum(n) FILTER (WHERE id IS NULL), 0)::BIGINT AS null_ids,
       count(*) FILTER (WHERE id IS NOT NULL AND n > 1) AS duplicate_ids,
       date = {_NEWEST} AS newest
FROM (SELECT date, id, count(*) AS n FROM snapshots GROUP BY date, id)
GROUP BY date
"""

_WITH_CAT = f"""
SELECT s.*, c.subscription IS NOT NULL AS known, c.numberOfChannels AS cat_channels,
       {canonical_map_sql("s.extras")} AS s_extras, {canonical_map_sql("c.extras")} AS c_extras
FROM snapshots s LEFT JOIN subscriptions c ON s.subscription = c.subscription
"""

_STALE = "(known AND NOT (numberOfChannels IS NOT DISTINCT FROM cat_channels AND s_extras IS NOT DISTINCT FROM c_extras))"

SNAPSHOT_VALIDATE_SQL = f"""
WITH j AS ({_WITH_CAT}),
per_date AS (
  SELECT date,
         count(*) FILTER (WHERE id IS NULL) AS null_id,
         count(*) FILTER (WHERE id IS NOT NULL) - count(DISTINCT id) AS duplicate_id,
         count(*) FILTER (WHERE NOT known) AS unknown_plan,
         count(*) FILTER (WHERE {_STALE}) AS stale_attributes,
         count(*) FILTER (WHERE active AND end_date < date) AS expired_active,
         count(*) FILTER (WHERE end_date < start_date) AS bad_range
  FROM j GROUP BY date)
SELECT date, "check", CAST(rows AS BIGINT) AS rows FROM per_date
UNPIVOT (rows FOR "check" IN (null_id, duplicate_id, unknown_plan, stale_attributes, expired_active, bad_range))
"""

CATALOG_DRIFT_SQL = f"""
WITH j AS ({_WITH_CAT})
SELECT date, id, subscription, numberOfChannels AS stored_channels, cat_channels AS catalog_channels,
       s_extras AS stored_extras, c_extras AS catalog_extras
FROM j WHERE NOT known OR {_STALE}
"""

SNAPSHOT_REENRICH_SQL = f"""
SELECT s.id, s.active, s.subscription, s.customer_first_name, s.customer_last_name, s.cost, s.start_date, s.end_date,
       CASE WHEN c.subscription IS NOT NULL THEN c.numberOfChannels ELSE s.numberOfChannels END AS numberOfChannels,
       CASE WHEN c.subscription IS NOT NULL THEN {canonical_map_sql("c.extras")} ELSE {canonical_map_sql("s.extras")} END AS extras,
       s.date
FROM snapshots s LEFT JOIN subscriptions c ON s.subscription = c.subscription
WHERE s.date = {_NEWEST}
"""

EXPIRED_BUT_ACTIVE_SQL = """
SELECT date, id, subscription, end_date, CAST(date - end_date AS BIGINT) AS days_overdue
FROM snapshots WHERE active AND end_date < date
"""

EXPIRING_SOON_SQL = f"""
SELECT id, subscription, end_date, CAST(end_date - date AS BIGINT) AS days_left
FROM snapshots WHERE date = {_NEWEST} AND active AND end_date - date BETWEEN 1 AND 30
"""

EXTRAS_USAGE_SQL = f"""
SELECT k AS addon, count(*) AS customers, count(*) FILTER (WHERE active) AS active_customers,
       avg(TRY_CAST(extras[k] AS BIGINT)) AS mean_rating
FROM (SELECT active, extras, unnest(map_keys(extras)) AS k FROM snapshots WHERE date = {_NEWEST})
GROUP BY k
"""

_ROW_EQ = " AND ".join(
    f"p.{c} IS NOT DISTINCT FROM c.{c}"
    for c in ["active", "subscription", "customer_first_name", "customer_last_name", "cost", "start_date",
              "end_date", "numberOfChannels"]
) + f" AND {canonical_map_sql('p.extras')} IS NOT DISTINCT FROM {canonical_map_sql('c.extras')}"

SNAPSHOT_DELTA_SQL = f"""
SELECT CASE WHEN p.present THEN p.id ELSE c.id END AS id,
       CASE WHEN p.present IS NULL THEN 'inserted' WHEN c.present IS NULL THEN 'deleted'
            WHEN {_ROW_EQ} THEN 'unchanged' ELSE 'updated' END AS change_type
FROM (SELECT *, true AS present FROM snapshots WHERE date = DATE '2024-03-31') p
FULL OUTER JOIN (SELECT *, true AS present FROM snapshots WHERE date = DATE '2024-04-30') c
  ON p.id IS NOT DISTINCT FROM c.id
"""


def _txt(prefix: str, c: str) -> str:
    if c == "active":
        return f"CASE WHEN {prefix}.active THEN 'true' WHEN NOT {prefix}.active THEN 'false' END"
    if c in ("start_date", "end_date"):
        return f"strftime({prefix}.{c}, '%Y-%m-%d')"
    if c == "extras":
        return canonical_map_sql(f"{prefix}.extras")
    return f"CAST({prefix}.{c} AS VARCHAR)"


CHANGED_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT p.id, '{c}' AS column_name, {_txt('p', c)} AS old_value, {_txt('c', c)} AS new_value
FROM (SELECT * FROM snapshots WHERE date = DATE '2024-03-31') p
JOIN (SELECT * FROM snapshots WHERE date = DATE '2024-04-30') c ON p.id IS NOT DISTINCT FROM c.id
WHERE {_txt('p', c)} IS DISTINCT FROM {_txt('c', c)}"""
    for c in ["active", "subscription", "customer_first_name", "customer_last_name", "cost", "start_date",
              "end_date", "numberOfChannels", "extras"]
)

TABLE_DIFF_SQL = f"""
WITH img AS (
  SELECT {_SNAP_COLS}, {canonical_map_sql("extras")} AS extras,
         CASE WHEN date = DATE '2024-03-31' THEN 1 ELSE -1 END AS d
  FROM snapshots WHERE date IN (DATE '2024-03-31', DATE '2024-04-30'))
SELECT {_SNAP_COLS}, extras, CASE WHEN sum(d) > 0 THEN 'left_only' ELSE 'right_only' END AS side,
       CAST(abs(sum(d)) AS BIGINT) AS copies
FROM img GROUP BY ALL HAVING sum(d) <> 0
"""

EXCEPT_ALL_SQL = f"""
SELECT {_SNAP_COLS}, {canonical_map_sql("extras")} AS extras FROM snapshots WHERE date = DATE '2024-04-30'
EXCEPT ALL
SELECT {_SNAP_COLS}, {canonical_map_sql("extras")} AS extras FROM snapshots WHERE date = DATE '2024-03-31'
"""

MAP_TO_JSON_SQL = f"""
SELECT id, date, {canonical_map_sql("extras")} AS extras_json FROM snapshots
"""



def fuzzy_customer_matching(snapshots: DataFrame, registers: DataFrame) -> DataFrame:
    """Clusters of customer ids that probably denote the same person.

    Many customers share a name by chance, the more of them the larger the
    table. Two ids are therefore linked only if their newest rows also have
    the same contract period. Names are compared after normalisation (NFKC,
    case folding, collapsed blanks) and may differ by up to two characters
    from that of the cluster's smallest id. The newest row is the journal's,
    or the newest stored snapshot's for customers the journal never names.
    """
    wanted = ["id", "customer_first_name", "customer_last_name", "start_date", "end_date"]
    current = latest_rows(registers.dropna(subset=wanted)).select(*wanted)
    stored = newest(snapshots).dropna(subset=wanted).select(*wanted).dropDuplicates(["id"])
    rows = current.unionByName(stored.join(current.select("id").hint("merge"), "id", "left_anti"))
    records = rows.select(
        "id",
        F.concat_ws(" ", name_key("customer_first_name"), name_key("customer_last_name")).alias("name_key"),
        "start_date",
        "end_date",
    ).where(F.length("name_key") > 1)
    # Only periods that several customers share can link any.
    shared = records.groupBy("start_date", "end_date").count().where("count > 1").drop("count")
    records = records.join(shared.hint("merge"), ["start_date", "end_date"]).checkpoint()
    clusters = name_clusters(records, ["start_date", "end_date"])
    return clusters.join(records.select("id", "name_key").hint("merge"), "id")


def fuzzy_customer_matching_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids that probably denote the same person, clustered."""
    t = Tables(spark, tables_dir)
    return fuzzy_customer_matching(t.snapshots(), t.registers())


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Inserted, deleted, updated and unchanged customers between every pair
    of consecutive stored snapshot dates.

    Each date is paired with the next one through a small table of the
    stored dates; rows then join on (next date, id) null-safely, so all pairs
    are compared in one full outer join instead of one job per pair.
    """
    dates = snapshots.select("date").distinct()
    # One row per stored date: a global window over a calendar-sized table.
    pairs = dates.select(F.col("date").alias("previous"), F.lead("date").over(Window.orderBy("date")).alias("current"))
    pairs = broadcast_if_small(pairs.where(F.col("current").isNotNull()))
    cols = [c for c in SNAPSHOT_FIELDS if c != "id"]
    image = [canonical_map_json(c).alias(c) if c == "extras" else F.col(c) for c in cols]
    left = snapshots.join(pairs, snapshots.date == pairs.previous).select(
        "previous", "current", "id", F.struct(*image).alias("_p")
    )
    right = snapshots.join(pairs, snapshots.date == pairs.current).select(
        F.col("previous").alias("_prev2"), F.col("current").alias("_cur2"), F.col("id").alias("_id2"),
        F.struct(*image).alias("_c"),
    )
    joined = left.join(
        right,
        (F.col("current") == F.col("_cur2")) & F.col("id").eqNullSafe(F.col("_id2")),
        "full_outer",
    )
    kind = (
        F.when(F.col("_p").isNull(), F.lit("inserted"))
        .when(F.col("_c").isNull(), F.lit("deleted"))
        .when(F.col("_p").eqNullSafe(F.col("_c")), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    per = joined.select(
        F.coalesce("previous", "_prev2").alias("previous_date"),
        F.coalesce("current", "_cur2").alias("current_date"),
        kind.alias("kind"),
    )
    counts = per.groupBy("previous_date", "current_date").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("inserted", "deleted", "updated", "unchanged")]
    )
    return counts


def snapshot_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer changes between each pair of consecutive stored snapshots."""
    return snapshot_changes(Tables(spark, tables_dir).snapshots())


SNAPSHOT_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT date FROM snapshots),
p AS (SELECT date AS previous, lead(date) OVER (ORDER BY date) AS current FROM d),
pairs AS (SELECT * FROM p WHERE current IS NOT NULL),
l AS (SELECT pairs.previous, pairs.current, s.*, {canonical_map_sql("s.extras")} AS x FROM snapshots s JOIN pairs ON s.date = pairs.previous),
r AS (SELECT pairs.previous, pairs.current, s.*, {canonical_map_sql("s.extras")} AS x FROM snapshots s JOIN pairs ON s.date = pairs.current),
j AS (SELECT coalesce(l.previous, r.previous) AS previous_date, coalesce(l.current, r.current) AS current_date,
             CASE WHEN l.current IS NULL THEN 'inserted' WHEN r.current IS NULL THEN 'deleted'
                  WHEN l.active IS NOT DISTINCT FROM r.active AND l.subscription IS NOT DISTINCT FROM r.subscription
                   AND l.customer_first_name IS NOT DISTINCT FROM r.customer_first_name
                   AND l.customer_last_name IS NOT DISTINCT FROM r.customer_last_name
                   AND l.cost IS NOT DISTINCT FROM r.cost AND l.start_date IS NOT DISTINCT FROM r.start_date
                   AND l.end_date IS NOT DISTINCT FROM r.end_date AND l.numberOfChannels IS NOT DISTINCT FROM r.numberOfChannels
                   AND l.x IS NOT DISTINCT FROM r.x THEN 'unchanged' ELSE 'updated' END AS kind
      FROM l FULL OUTER JOIN r ON l.current = r.current AND l.id IS NOT DISTINCT FROM r.id)
SELECT previous_date, current_date,
       count(*) FILTER (WHERE kind = 'inserted') AS inserted, count(*) FILTER (WHERE kind = 'deleted') AS deleted,
       count(*) FILTER (WHERE kind = 'updated') AS updated, count(*) FILTER (WHERE kind = 'unchanged') AS unchanged
FROM j GROUP BY previous_date, current_date
"""
