"""Journal quality reports: out-of-range values, late and repeated lines,
skewed keys, conflicting versions, unknown plans, profiles and daily health.

All reports are aggregations with partial (map-side) aggregation, so a key
holding a large share of the journal is combined inside each task before
anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions.rows import render_text
from tidemark.functions.text import name_key
from tidemark.operators.versions import matched_flag, plan_catalog
from tidemark.schemas import PAYLOAD_FIELDS
from tidemark.session import broadcast_if_small, scalar
from tidemark.sources.tables import Tables

MICROS_PER_DAY = 86_400_000_000


def micros_since_day_start(date_col: str = "date", ts_col: str = "loaded_at", offset_days: int = 0) -> Column:
    """Microseconds from midnight UTC starting `date + offset_days` to `ts`.

    Computed on epoch numbers, so the session time zone plays no part.
    """
    return F.unix_micros(F.col(ts_col)) - (F.unix_date(F.col(date_col)) + F.lit(offset_days)) * F.lit(
        MICROS_PER_DAY
    )


def is_late(date_col: str = "date", ts_col: str = "loaded_at", days: int = 2) -> Column:
    """Arrived at or after midnight UTC of `date + days`."""
    return micros_since_day_start(date_col, ts_col, days) >= 0


def cost_out_of_range(registers: DataFrame, low: int = 50, high: int = 100) -> DataFrame:
    """Lines whose non-null cost lies outside [low, high], repeats kept."""
    return registers.where((F.col("cost") < low) | (F.col("cost") > high)).select(
        "date", "loaded_at", "line_no", "id", "cost"
    )


def date_range_errors(registers: DataFrame) -> DataFrame:
    """Lines whose contract ends before it starts (both dates known)."""
    return registers.where(F.col("end_date") < F.col("start_date")).select(
        "date", "loaded_at", "line_no", "id", "start_date", "end_date"
    )


def late_rows(registers: DataFrame, days: int = 2) -> DataFrame:
    """Lines that arrived `days` or more after their journal day began."""
    lag = F.floor(micros_since_day_start() / F.lit(MICROS_PER_DAY)).cast("long")
    return registers.where(is_late(days=days)).select(
        "date", "loaded_at", "line_no", "id", lag.alias("lag_days")
    )


def hot_keys(registers: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Ids (null is one key) holding at least `min_share` of all lines."""
    total = scalar(registers.agg(F.count(F.lit(1))))
    per_id = registers.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    if not total:
        return per_id.select("id", "rows", F.lit(None).cast("double").alias("share")).limit(0)
    return per_id.where(F.col("rows") >= F.lit(min_share * total)).select(
        "id", "rows", (F.col("rows") / F.lit(float(total))).alias("share")
    )


def duplicate_lines(registers: DataFrame) -> DataFrame:
    """Groups of lines identical in every column (nulls equal), with copies > 1."""
    return (
        registers.groupBy(*registers.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("date", "loaded_at", "line_no", "id", "copies")
    )


def top_changing_ids(registers: DataFrame, k: int = 100) -> DataFrame:
    """The k ids with the most journal days (then rows, then id), ranked 1..k.

    Distinct days are counted after a partial distinct on (id, date); the
    top k is a take-ordered (per-task top k, then a merge of k rows per task).
    """
    per_id = (
        registers.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count_distinct("date").alias("days"), F.count(F.lit(1)).alias("rows"))
    )
    order = [F.col("days").desc(), F.col("rows").desc(), F.col("id").asc()]
    top = per_id.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select("rank", "id", "days", "rows")


def version_ties(registers: DataFrame) -> DataFrame:
    """(id, date) groups holding two or more distinct payload images."""
    keyed = registers.where(F.col("id").isNotNull())
    images = keyed.groupBy("id", "date", *PAYLOAD_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    return (
        images.groupBy("id", "date")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
        .select("id", "date", F.col("rows").cast("long"), F.col("versions").cast("long"))
    )


def orphan_ids(registers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Non-null ids none of whose lines names a catalog plan exactly."""
    flagged = matched_flag(registers.where(F.col("id").isNotNull()), plan_catalog(catalog))
    return (
        flagged.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("date").alias("last_date"),
            F.max(F.col("matched").cast("int")).alias("_any"),
        )
        .where(F.col("_any") == 0)
        .select("id", "rows", "last_date")
    )


def unmatched_plans(registers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plan names matching no catalog name exactly (null is one value).

    `suggestion` is the one catalog name equal to the value after NFKC, case
    folding, trimming and collapsing blanks; null when none or several
    match. Normalisation runs only on the distinct unmatched values and the
    catalog, never per journal line.
    """
    cat = plan_catalog(catalog)
    flagged = matched_flag(registers, cat)
    profile = (
        flagged.where(~F.col("matched"))
        .groupBy("subscription")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("id").alias("distinct_ids"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    keyed_catalog = (
        cat.select(F.col("subscription").alias("suggestion"))
        .withColumn("_key", name_key("suggestion"))
        .groupBy("_key")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("suggestion").alias("suggestion"))
        .where(F.col("_n") == 1)
        .select("_key", "suggestion")
    )
    keyed = profile.withColumn("_key", name_key("subscription"))
    return keyed.join(broadcast_if_small(keyed_catalog), "_key", "left").select(
        "subscription", "rows", "distinct_ids", "first_date", "last_date", "suggestion"
    )


def journal_profile(registers: DataFrame) -> DataFrame:
    """Per column: non-null and null counts, distinct values, least and greatest.

    Counts, minima and maxima come from one typed aggregate over all columns
    (so numbers and times order by value and false sorts before true);
    distinct values from an unpivot of each value's text, aggregated per
    column after a partial distinct.
    """
    spark = registers.sparkSession
    cols = registers.columns
    aggs = []
    for c in cols:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            render_text(F.min(c), registers.schema[c].dataType).alias(f"{c}__min"),
            render_text(F.max(c), registers.schema[c].dataType).alias(f"{c}__max"),
        ]
    aggs.append(F.count(F.lit(1)).alias("__rows"))
    summary = registers.agg(*aggs)
    stacked = summary.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__n").alias("non_null"),
                        (F.col("__rows") - F.col(f"{c}__n")).alias("nulls"),
                        F.col(f"{c}__min").alias("min_text"),
                        F.col(f"{c}__max").alias("max_text"),
                    )
                    for c in cols
                ]
            )
        ).alias("s")
    ).select("s.*")
    values = registers.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), render_text(c, registers.schema[c].dataType).alias("v"))
                    for c in cols
                ]
            )
        ).alias("s")
    ).select("s.*")
    distinct = (
        values.where(F.col("v").isNotNull())
        .groupBy("column_name", "v")
        .agg(F.lit(1).alias("_one"))
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    distinct = names.join(distinct, "column_name", "left").select(
        "column_name", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values")
    )
    return stacked.join(distinct, "column_name").select(
        "column_name", "non_null", "nulls", "distinct_values", "min_text", "max_text"
    )


def journal_day_stats(registers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily health: rows, distinct and new ids, null ids, unknown plans,
    late and repeated lines.

    Row-level figures come from one aggregation of the journal into distinct
    rows with their copy counts; id figures from a distinct of the two
    columns (date, id), which only reads those columns and is shared by the
    distinct-id and new-id counts.
    """
    flagged = matched_flag(registers, plan_catalog(catalog))
    rows = flagged.groupBy(*registers.columns, "matched").agg(F.count(F.lit(1)).alias("n"))
    base = rows.groupBy("date").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("null_id_rows"),
        F.sum(F.when(~F.col("matched"), F.col("n")).otherwise(0)).alias("unmatched_rows"),
        F.sum(F.when(is_late(), F.col("n")).otherwise(0)).alias("late_rows"),
    )
    id_days = registers.where(F.col("id").isNotNull()).select("date", "id").distinct()
    distinct_ids = id_days.groupBy("date").agg(F.count(F.lit(1)).alias("distinct_ids"))
    new_ids = id_days.groupBy("id").agg(F.min("date").alias("date")).groupBy("date").agg(
        F.count(F.lit(1)).alias("new_ids")
    )
    out = base.join(distinct_ids, "date", "left").join(new_ids, "date", "left")
    return out.select(
        "date",
        F.col("rows").cast("long"),
        F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids"),
        F.coalesce("new_ids", F.lit(0)).cast("long").alias("new_ids"),
        F.col("null_id_rows").cast("long"),
        F.col("unmatched_rows").cast("long"),
        F.col("late_rows").cast("long"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
    )


def refresh_lag(registers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Snapshot and journal marks, days behind, and what is pending after the mark.

    Late rows dated at or before the snapshot mark are not pending.
    """
    spark = registers.sparkSession
    snap_mark = scalar(snapshots.agg(F.max("date")))
    pending = registers if snap_mark is None else registers.where(F.col("date") > F.lit(snap_mark))
    counts = pending.agg(F.count_distinct("date").alias("pending_days"), F.count(F.lit(1)).alias("pending_rows"))
    j_mark = scalar(registers.agg(F.max("date")))
    row = counts.first()
    behind = None if snap_mark is None or j_mark is None else (j_mark - snap_mark).days
    return spark.createDataFrame(
        [(snap_mark, j_mark, behind, int(row["pending_days"]), int(row["pending_rows"]))],
        "snapshot_mark date, journal_mark date, days_behind bigint, pending_days bigint, pending_rows bigint",
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------


def cost_out_of_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal lines with a cost outside the normal 50 to 100 range."""
    return cost_out_of_range(Tables(spark, tables_dir).registers())


def date_range_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal lines whose contract end date lies before its start date."""
    return date_range_errors(Tables(spark, tables_dir).registers())


def late_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal lines that arrived two or more days after their day began."""
    return late_rows(Tables(spark, tables_dir).registers())


def hot_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer keys holding at least 1% of all journal lines."""
    return hot_keys(Tables(spark, tables_dir).registers())


def duplicate_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal lines delivered more than once, identical in every column."""
    return duplicate_lines(Tables(spark, tables_dir).registers())


def top_changing_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 customers with the most journal days, ranked."""
    return top_changing_ids(Tables(spark, tables_dir).registers())


def version_ties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-days whose lines disagree, so the newest-row rule needs a tie-break."""
    return version_ties(Tables(spark, tables_dir).registers())


def orphan_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers in the journal that never name a known plan."""
    t = Tables(spark, tables_dir)
    return orphan_ids(t.registers(), t.subscriptions())


def unmatched_plans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan names matching no catalog name, with a suggested catalog name."""
    t = Tables(spark, tables_dir)
    return unmatched_plans(t.registers(), t.subscriptions())


def journal_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, distinct values and value range of every journal column."""
    return journal_profile(Tables(spark, tables_dir).registers())


def journal_day_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily journal health report."""
    t = Tables(spark, tables_dir)
    return journal_day_stats(t.registers(), t.subscriptions())


def refresh_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the stored snapshots lag behind the journal."""
    t = Tables(spark, tables_dir)
    return refresh_lag(t.registers(), t.snapshots())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

COST_OUT_OF_RANGE_SQL = """
SELECT date, loaded_at, line_no, id, cost FROM registers WHERE cost < 50 OR cost > 100
"""

DATE_RANGE_ERRORS_SQL = """
SELECT date, loaded_at, line_no, id, start_date, end_date FROM registers WHERE end_date < start_date
"""

LATE_ROWS_SQL = """
SELECT date, loaded_at, line_no, id,
       CAST(floor((epoch_us(loaded_at) - epoch_us(CAST(date AS TIMESTAMP))) / 86400000000.0) AS BIGINT) AS lag_days
FROM registers
WHERE epoch_us(loaded_at) >= epoch_us(CAST(date + 2 AS TIMESTAMP))
"""

HOT_KEYS_SQL = """
SELECT id, count(*) AS rows, count(*) / (SELECT count(*) FROM registers)::DOUBLE AS share
FROM registers GROUP BY id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM registers)
"""

DUPLICATE_LINES_SQL = """
SELECT date, loaded_at, line_no, id, count(*) AS copies
FROM registers
GROUP BY ALL_COLUMNS_PLACEHOLDER
HAVING count(*) > 1
""".replace(
    "ALL_COLUMNS_PLACEHOLDER",
    "id, active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date, date, loaded_at, line_no",
)

TOP_CHANGING_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY days DESC, rows DESC, id ASC) AS BIGINT) AS rank, id, days, rows
FROM (SELECT id, count(DISTINCT date) AS days, count(*) AS rows FROM registers WHERE id IS NOT NULL GROUP BY id)
ORDER BY rank LIMIT 100
"""

VERSION_TIES_SQL = """
SELECT id, date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions FROM (
  SELECT id, date, active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date,
         count(*) AS n
  FROM registers WHERE id IS NOT NULL
  GROUP BY id, date, active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date
) GROUP BY id, date HAVING count(*) >= 2
"""

ORPHAN_IDS_SQL = """
SELECT id, count(*) AS rows, max(date) AS last_date FROM registers
WHERE id IS NOT NULL GROUP BY id
HAVING count(*) FILTER (WHERE subscription IN (SELECT subscription FROM subscriptions)) = 0
"""

REFRESH_LAG_SQL = """
WITH m AS (SELECT (SELECT max(date) FROM snapshots) AS s, (SELECT max(date) FROM registers) AS j)
SELECT s AS snapshot_mark, j AS journal_mark, CAST(j - s AS BIGINT) AS days_behind,
       (SELECT count(DISTINCT date) FROM registers WHERE s IS NULL OR date > s) AS pending_days,
       (SELECT count(*) FROM registers WHERE s IS NULL OR date > s) AS pending_rows
FROM m
"""

JOURNAL_DAY_STATS_SQL = """
WITH firsts AS (SELECT id, min(date) AS d FROM registers WHERE id IS NOT NULL GROUP BY id),
dist AS (SELECT date, count(*) AS n FROM (SELECT DISTINCT * FROM registers) GROUP BY date)
SELECT r.date, count(*) AS rows,
       count(DISTINCT r.id) AS distinct_ids,
       coalesce(max(f.n), 0) AS new_ids,
       count(*) FILTER (WHERE r.id IS NULL) AS null_id_rows,
       count(*) FILTER (WHERE r.subscription IS NULL OR r.subscription NOT IN (SELECT subscription FROM subscriptions)) AS unmatched_rows,
       count(*) FILTER (WHERE epoch_us(r.loaded_at) >= epoch_us(CAST(r.date + 2 AS TIMESTAMP))) AS late_rows,
       count(*) - max(d.n) AS repeated_rows
FROM registers r
LEFT JOIN (SELECT d AS date, count(*) AS n FROM firsts GROUP BY d) f ON f.date = r.date
LEFT JOIN dist d ON d.date = r.date
GROUP BY r.date
"""
