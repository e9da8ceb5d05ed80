"""History views of the journal: versions, intervals and states over time.

A version is one row per (id, journal day): the latest arrival, then the
largest line number of that day. Once per-day versions exist, a customer has
at most one row per calendar day, so every per-customer window below is
bounded by the number of journal days no matter how many lines a hot
customer sends.

States on many days are never rebuilt day by day. Each version is valid from
its date until the customer's next version, and day-level results come from
those intervals: either exploded over a short list of days (at most one per
calendar day) or turned into +/- deltas whose running sum gives the daily
totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions.maps import canonical_map_json, canonical_map_sql, map_text
from tidemark.functions.rows import row_digest
from tidemark.operators.versions import (
    daily_versions,
    enrich,
    explode_covered_days,
    latest_rows,
    plan_catalog,
    valid_rows,
    with_validity,
)
from tidemark.plans.snapshot import as_text, build_state, full_snapshot, incremental_snapshot, journal_mark, upsert
from tidemark.schemas import JOURNAL_FIELDS, PAYLOAD_FIELDS, SNAPSHOT_FIELDS, VERSION_ORDER
from tidemark.session import broadcast_if_small, new_run_folder, scalar
from tidemark.sources.snapshots import SnapshotStore
from tidemark.sources.tables import Tables

# Files that a task keeps open at once when it writes one per day; Spark sorts the rows of any further days.
MOST_OPEN_DAYS = 1000


def valid_versions(registers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (id, date) newest valid row, with `valid_from` / `valid_to`.

    A null id is one key. Columns: journal fields, date, loaded_at, line_no,
    valid_from, valid_to.
    """
    cat = plan_catalog(catalog)
    rows = valid_rows(registers.select(*JOURNAL_FIELDS, *VERSION_ORDER), cat)
    return with_validity(daily_versions(rows))


def all_versions(registers: DataFrame) -> DataFrame:
    """Per (non-null id, date) newest row, whatever its plan."""
    rows = registers.where(F.col("id").isNotNull()).select(*JOURNAL_FIELDS, *VERSION_ORDER)
    return daily_versions(rows)


def journal_days(registers: DataFrame) -> list[dt.date]:
    """Distinct journal dates, ascending (one value per calendar day at most)."""
    return [r[0] for r in registers.select("date").distinct().orderBy("date").collect()]


def scd2_history(registers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Type-2 history: one row per version with its validity interval."""
    cat = plan_catalog(catalog)
    versions = enrich(valid_versions(registers, cat), cat)
    return versions.select(
        *JOURNAL_FIELDS,
        "numberOfChannels",
        map_text("extras"),
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def plan_transitions(registers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Counts of moves between plans across consecutive versions."""
    w = Window.partitionBy("id").orderBy("date")
    v = valid_versions(registers, catalog).select(
        F.lag("subscription").over(w).alias("from_plan"), F.col("subscription").alias("to_plan")
    )
    return v.where(F.col("from_plan").isNotNull()).groupBy("from_plan", "to_plan").agg(
        F.count(F.lit(1)).alias("transitions")
    )


def plan_tenure(registers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per plan: versions, open and closed ones, mean days until the next change."""
    v = valid_versions(registers, catalog)
    days = F.datediff("valid_to", "valid_from")
    return v.groupBy("subscription").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("valid_to").isNull()).alias("open_versions"),
        F.count_if(F.col("valid_to").isNotNull()).alias("closed_versions"),
        F.avg(days).alias("mean_days"),
    )


def name_changes(registers: DataFrame) -> DataFrame:
    """Versions whose (first, last) name differs from the previous version's."""
    w = Window.partitionBy("id").orderBy("date")
    v = all_versions(registers).select(
        "id",
        "date",
        F.lag("date").over(w).alias("_prev_date"),
        F.lag("customer_first_name").over(w).alias("old_first"),
        F.lag("customer_last_name").over(w).alias("old_last"),
        F.col("customer_first_name").alias("new_first"),
        F.col("customer_last_name").alias("new_last"),
    )
    same = F.col("old_first").eqNullSafe(F.col("new_first")) & F.col("old_last").eqNullSafe(F.col("new_last"))
    return v.where(F.col("_prev_date").isNotNull() & ~same).select(
        "id", "date", "old_first", "old_last", "new_first", "new_last"
    )


def _activity_versions(registers: DataFrame) -> DataFrame:
    return all_versions(registers).where(F.col("active").isNotNull()).select("id", "date", "active")


def churn_daily(registers: DataFrame) -> DataFrame:
    """Per journal day: deactivations, reactivations and first-seen customers."""
    w = Window.partitionBy("id").orderBy("date")
    v = _activity_versions(registers).select(
        "date", "active", F.lag("active").over(w).alias("_prev"), F.row_number().over(w).alias("_n")
    )
    counts = v.groupBy("date").agg(
        F.count_if(~F.col("active") & F.col("_prev")).alias("deactivations"),
        F.count_if(F.col("active") & ~F.col("_prev")).alias("reactivations"),
        F.count_if(F.col("_n") == 1).alias("first_seen"),
    )
    days = registers.select("date").distinct()
    return days.join(counts, "date", "left").select(
        "date",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("deactivations", "reactivations", "first_seen")],
    )


def active_spells(registers: DataFrame) -> DataFrame:
    """Maximal runs of consecutive active versions per customer (gaps and islands)."""
    w = Window.partitionBy("id").orderBy("date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = _activity_versions(registers).select(
        "id",
        "date",
        "active",
        F.sum((~F.col("active")).cast("int")).over(running).alias("_island"),
        F.lead("date").over(w).alias("_next"),
    )
    return (
        v.where(F.col("active"))
        .groupBy("id", "_island")
        .agg(
            F.min("date").alias("spell_start"),
            F.max_by("_next", "date").alias("spell_end"),
            F.count(F.lit(1)).alias("versions"),
        )
        .select("id", "spell_start", "spell_end", "versions")
    )


def daily_active_revenue(registers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per journal day: state rows, active ones and their total cost.

    Each version adds its contribution on `valid_from` and removes it on
    `valid_to`; a running sum over the (short) list of days gives the state
    totals without materialising one state per day.
    """
    v = valid_versions(registers, catalog)
    active = F.coalesce(F.col("active"), F.lit(False))
    amounts = {
        "c": F.lit(1).cast("long"),
        "a": active.cast("long"),
        "r": F.when(active, F.coalesce("cost", F.lit(0))).otherwise(0).cast("long"),
    }
    starts = v.select(F.col("valid_from").alias("date"), *[e.alias(n) for n, e in amounts.items()])
    ends = v.where(F.col("valid_to").isNotNull()).select(
        F.col("valid_to").alias("date"), *[(-e).alias(n) for n, e in amounts.items()]
    )
    deltas = starts.unionByName(ends).groupBy("date").agg(
        F.sum("c").alias("dc"), F.sum("a").alias("da"), F.sum("r").alias("dr")
    )
    days = registers.select("date").distinct()
    # One row per journal day: a global running sum over a calendar-sized table.
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = days.join(deltas, "date", "left").select(
        "date", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("dc", "da", "dr")]
    )
    return filled.select(
        "date",
        F.sum("dc").over(running).cast("long").alias("customers"),
        F.sum("da").over(running).cast("long").alias("active_customers"),
        F.sum("dr").over(running).cast("long").alias("revenue"),
    )


def cohort_retention(registers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly signup cohorts and how many are active at each later month's end.

    A customer's cohort is the month of its first valid row; the state at a
    month's end is the version covering its last day (or the journal's last
    day for the final month).
    """
    last_day_j = journal_mark(registers)
    last_month = last_day_j.replace(day=1)
    v = valid_versions(registers.where(F.col("id").isNotNull()), catalog)
    w = Window.partitionBy("id")
    v = v.withColumn("cohort_month", F.trunc(F.min("date").over(w), "month"))
    end = F.coalesce(F.date_sub("valid_to", 1), F.lit(last_day_j))
    months = F.sequence(F.trunc("valid_from", "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))
    per_month = v.where(F.col("active")).select("id", "cohort_month", "valid_from", "valid_to", F.explode(months).alias("month"))
    month_end = F.least(F.last_day("month"), F.lit(last_day_j))
    covered = per_month.where(
        (F.col("valid_from") <= month_end) & (F.col("valid_to").isNull() | (month_end < F.col("valid_to")))
    )
    active = covered.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_at_end"))
    sizes = v.select("id", "cohort_month").distinct().groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    grid = sizes.select(
        "cohort_month",
        "cohort_size",
        F.explode(F.sequence("cohort_month", F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", "cohort_size", F.coalesce("active_at_end", F.lit(0)).cast("long").alias("active_at_end")
    )


def states_on_days(registers: DataFrame, catalog: DataFrame, days: list[dt.date]) -> DataFrame:
    """The state as of each given day, one row per (day, id), labelled `date`."""
    cat = plan_catalog(catalog)
    covered = explode_covered_days(valid_versions(registers, cat), days, "_day")
    return enrich(covered, cat).select(*SNAPSHOT_FIELDS, F.col("_day").alias("date"))


def publish_every_day(states: DataFrame, root: str) -> None:
    """Write one Parquet partition per day (`date=YYYY-MM-DD`) under `root`.

    The states of a customer on all days come from one task, and are many times
    larger than the versions behind them. Each task therefore writes its customers'
    states straight to the days, with a file open per day, so that no state is
    shuffled or sorted.
    """
    conf, name = states.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, MOST_OPEN_DAYS)
    try:
        states.write.mode("errorifexists").partitionBy("date").option("compression", "zstd").parquet(root)
    finally:
        conf.set(name, before)


def late_data_impact(
    registers: DataFrame,
    catalog: DataFrame,
    day: dt.date = dt.date(2024, 4, 30),
    cut: dt.datetime = dt.datetime(2024, 5, 1, 12, 0, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Customers whose state on `day` changes once lines arriving after `cut` count."""
    cat = plan_catalog(catalog)
    rows = valid_rows(registers.where(F.col("date") <= F.lit(day)).select("id", "subscription", *VERSION_ORDER), cat)
    cut_micros = int(cut.timestamp() * 1_000_000)
    on_time = latest_rows(rows.where(F.unix_micros("loaded_at") < F.lit(cut_micros))).alias("b")
    complete = latest_rows(rows).alias("a")
    joined = on_time.join(complete, F.col("b.id").eqNullSafe(F.col("a.id")), "full_outer")
    same = (
        F.col("b.date").eqNullSafe(F.col("a.date"))
        & F.col("b.loaded_at").eqNullSafe(F.col("a.loaded_at"))
        & F.col("b.line_no").eqNullSafe(F.col("a.line_no"))
        & F.col("b.date").isNotNull()
        & F.col("a.date").isNotNull()
    )
    return joined.where(~same).select(
        F.when(F.col("a.date").isNotNull(), F.col("a.id")).otherwise(F.col("b.id")).alias("id"),
        F.col("b.date").alias("before_date"),
        F.col("a.date").alias("after_date"),
        F.col("a.loaded_at").alias("after_loaded_at"),
    )


def prior_snapshot_dates(registers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For each journal date, the greatest snapshot date strictly before it.

    Built from the distinct dates of both tables (calendar-sized) with a
    running `last` over dates; snapshot dates sort after journal dates of the
    same day so equality does not count.
    """
    j = registers.select("date").distinct().select("date", F.lit(0).alias("_kind"), F.lit(None).cast("date").alias("_s"))
    s = snapshots.select("date").distinct().select("date", F.lit(1).alias("_kind"), F.col("date").alias("_s"))
    running = Window.orderBy("date", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = j.unionByName(s).select("date", "_kind", F.last("_s", ignorenulls=True).over(running).alias("prior_date"))
    return marked.where((F.col("_kind") == 0) & F.col("prior_date").isNotNull()).select("date", "prior_date")


def journal_vs_prior_snapshot(registers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each journal line against its customer's row in the previous snapshot.

    An as-of join: journal dates map to their prior snapshot date through a
    small date table (broadcast after a size check), then lines join the
    snapshot on (prior date, id). A customer holding a large share of the
    lines is salted: its lines spread over buckets by line identity and its
    snapshot rows are replicated per bucket, so no task gets all its lines.
    """
    from tidemark.operators.skew import salted_join

    prior = broadcast_if_small(prior_snapshot_dates(registers, snapshots))
    lines = registers.where(F.col("id").isNotNull()).join(prior, "date", "inner")
    snap = snapshots.where(F.col("id").isNotNull()).select(
        F.col("date").alias("_sdate"), F.col("id").alias("_sid"), *[F.col(c).alias(f"_s_{c}") for c in PAYLOAD_FIELDS],
        F.lit(True).alias("_found"),
    )
    joined = salted_join(
        lines, snap, [("prior_date", "_sdate"), ("id", "_sid")], ("id", "_sid"),
        spread_by=["date", "loaded_at", "line_no"], how="left",
    )
    same = None
    for c in PAYLOAD_FIELDS:
        eq = F.col(c).eqNullSafe(F.col(f"_s_{c}"))
        same = eq if same is None else same & eq
    change = F.when(F.col("_found").isNull(), F.lit("new")).when(same, F.lit("same")).otherwise(F.lit("changed"))
    return joined.select("date", "loaded_at", "line_no", "id", "prior_date", change.alias("change"))


def snapshot_reconcile(registers: DataFrame, catalog: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each stored snapshot against the journal's state as of its date.

    Matched by id (null with null), compared on the journal columns, nulls
    equal. The rebuilt states for all snapshot dates come from one pass over
    the versions (each exploded over the few snapshot dates it covers).
    """
    dates = [r[0] for r in snapshots.select("date").distinct().collect()]
    cat = plan_catalog(catalog)
    rebuilt = explode_covered_days(valid_versions(registers, cat), dates, "_day").select(
        F.col("_day").alias("date"), *JOURNAL_FIELDS
    )
    stored_counts = snapshots.groupBy("date").agg(F.count(F.lit(1)).alias("stored_rows"))
    rebuilt_counts = rebuilt.groupBy("date").agg(F.count(F.lit(1)).alias("rebuilt_rows"))
    stored = snapshots.select("date", *JOURNAL_FIELDS).dropDuplicates(["date", "id"]).alias("s")
    rb = rebuilt.alias("b")
    joined = stored.join(
        rb, (F.col("s.date") == F.col("b.date")) & F.col("s.id").eqNullSafe(F.col("b.id")), "full_outer"
    )
    in_s = F.col("s.date").isNotNull()
    in_b = F.col("b.date").isNotNull()
    same = None
    for c in PAYLOAD_FIELDS:
        eq = F.col(f"s.{c}").eqNullSafe(F.col(f"b.{c}"))
        same = eq if same is None else same & eq
    per = joined.select(
        F.coalesce("s.date", "b.date").alias("date"),
        (in_s & in_b & same).alias("_eq"),
        (in_s & in_b & ~same).alias("_diff"),
        (in_s & ~in_b).alias("_os"),
        (~in_s & in_b).alias("_ob"),
    ).groupBy("date").agg(
        F.count_if("_eq").alias("equal"),
        F.count_if("_diff").alias("different"),
        F.count_if("_os").alias("only_stored"),
        F.count_if("_ob").alias("only_rebuilt"),
    )
    return (
        stored_counts.join(rebuilt_counts, "date", "left")
        .join(per, "date", "left")
        .select(
            "date",
            "stored_rows",
            F.coalesce("rebuilt_rows", F.lit(0)).cast("long").alias("rebuilt_rows"),
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("equal", "different", "only_stored", "only_rebuilt")],
        )
    )


def refresh_consistency_check(registers: DataFrame, catalog: DataFrame) -> DataFrame:
    """For every cut day but the last: does upserting the later days onto the
    state as of the cut give the full rebuild?

    A customer's versions v1..vn split the cut days into intervals in which
    both inputs of the upsert stay the same: the stored row (none before v1,
    then the last version so far) and the newest later row, if any. All
    intervals go through the snapshot job's own `upsert` at once, with the
    interval as a further key, and are compared with the rows of the full
    build. Rows take part as hashes over all their columns. An interval counts from its start to its end, so running
    sums over the days give the counts per cut day.
    """
    cat = plan_catalog(catalog)
    cuts = journal_days(registers)[:-1]
    spark = registers.sparkSession
    if not cuts:
        return spark.createDataFrame(
            [], "cut_date date, rows_full bigint, rows_incremental bigint, mismatched_ids bigint"
        )
    digest = row_digest([canonical_map_json(c).alias(c) if c == "extras" else F.col(c) for c in SNAPSHOT_FIELDS])
    ordered = Window.partitionBy("id").orderBy("date")
    # The newest later row as a growing frame over the reversed order, which
    # Spark evaluates incrementally.
    later = Window.partitionBy("id").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    valid = enrich(valid_rows(registers.select(*JOURNAL_FIELDS, *VERSION_ORDER), cat), cat)
    versions = with_validity(daily_versions(valid.select("id", *VERSION_ORDER, digest.alias("stored")))).select(
        "id",
        "valid_from",
        "valid_to",
        (F.row_number().over(ordered) == 1).alias("_first"),
        "stored",
        F.max(F.struct("date", "stored")).over(later)["stored"].alias("newer"),
    )
    before = versions.where(F.col("_first") & (F.col("valid_from") > F.lit(cuts[0]))).select(
        "id",
        F.lit(cuts[0]).alias("valid_from"),
        F.col("valid_from").alias("valid_to"),
        F.lit(None).cast("long").alias("stored"),
        F.coalesce("newer", "stored").alias("newer"),
    )
    intervals = versions.drop("_first").unionByName(before).checkpoint()
    keys = ("id", "valid_from", "valid_to")
    updated = upsert(
        intervals.where("stored is not null").select(*keys, F.col("stored").alias("row")),
        intervals.where("newer is not null").select(*keys, F.col("newer").alias("row")),
        keys,
        ["row"],
    )
    full = full_snapshot(registers, catalog).select(F.col("id").alias("_id"), digest.alias("full")).checkpoint()
    rows_full = full.count()
    # An id is mismatched if its updated row is not that of the full build, or if it has none.
    compared = updated.join(full, F.col("id").eqNullSafe(F.col("_id")), "left").select(
        "valid_from",
        "valid_to",
        F.lit(1).alias("_rows"),
        (~F.col("row").eqNullSafe(F.col("full"))).cast("long").alias("_differ"),
        F.col("full").isNotNull().cast("long").alias("_found"),
    )
    counts = ["_rows", "_differ", "_found"]
    starts = compared.select(F.col("valid_from").alias("cut_date"), *counts)
    ends = compared.where("valid_to is not null").select("valid_to", *[-F.col(c) for c in counts])
    deltas = starts.union(ends).groupBy("cut_date").agg(*[F.sum(c).alias(c) for c in counts])
    # One row per cut day: a global running sum over a calendar-sized table.
    running = Window.orderBy("cut_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows, differ, found = (F.sum(F.coalesce(c, F.lit(0))).over(running).cast("long") for c in counts)
    return (
        spark.createDataFrame([(c,) for c in cuts], "cut_date date")
        .join(deltas, "cut_date", "left")
        .select(
            "cut_date",
            F.lit(rows_full).cast("long").alias("rows_full"),
            rows.alias("rows_incremental"),
            (differ + F.lit(rows_full) - found).alias("mismatched_ids"),
        )
    )


def row_count_reconcile(registers: DataFrame, catalog: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Counts of an incremental run: read, matched, dropped, carried, replaced,
    inserted and written rows (a null id counts as one id)."""
    spark = registers.sparkSession
    mark = scalar(snapshots.agg(F.max("date")))
    cat = plan_catalog(catalog)
    new = registers.where(F.col("date") > F.lit(mark))
    flagged = new.join(cat.select("subscription", F.lit(True).alias("_m")), "subscription", "left")
    counts = flagged.agg(
        F.count(F.lit(1)).alias("journal_rows"), F.count_if(F.col("_m").isNotNull()).alias("matched_rows")
    ).first()
    base = snapshots.where(F.col("date") == F.lit(mark))
    base_rows = base.count()
    base_ids = base.select("id").distinct().select(F.col("id").alias("_b"), F.lit(True).alias("_in_b"))
    new_ids = flagged.where(F.col("_m").isNotNull()).select("id").distinct().select(
        F.col("id").alias("_n"), F.lit(True).alias("_in_n")
    )
    ids = base_ids.join(new_ids, F.col("_b").eqNullSafe(F.col("_n")), "full_outer").agg(
        F.count_if(F.col("_in_b").isNotNull() & F.col("_in_n").isNull()).alias("carried"),
        F.count_if(F.col("_in_b").isNotNull() & F.col("_in_n").isNotNull()).alias("replaced"),
        F.count_if(F.col("_in_b").isNull() & F.col("_in_n").isNotNull()).alias("inserted"),
    ).first()
    written = incremental_snapshot(base, registers, catalog, mark).count()
    return spark.createDataFrame(
        [(
            int(counts["journal_rows"]), int(counts["matched_rows"]),
            int(counts["journal_rows"]) - int(counts["matched_rows"]), int(base_rows),
            int(ids["carried"]), int(ids["replaced"]), int(ids["inserted"]), int(written),
        )],
        "journal_rows bigint, matched_rows bigint, dropped_rows bigint, base_rows bigint, "
        "carried bigint, replaced bigint, inserted bigint, snapshot_rows bigint",
    )


def plan_mix(registers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current customers per plan in the full-journal state, with shares."""
    state = build_state(registers, catalog)
    per_plan = state.groupBy("subscription").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("active")).alias("active"),
        F.count_if(~F.col("active")).alias("inactive"),
        F.count_if(F.col("active").isNull()).alias("unknown_active"),
        F.avg("cost").alias("mean_cost"),
    )
    # At most one row per catalog plan: a global window is bounded by the catalog.
    total = F.sum("customers").over(Window.partitionBy())
    return per_plan.select(
        "subscription", "customers", "active", "inactive", "unknown_active", "mean_cost",
        (F.col("customers") / total).alias("share"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------


def scd2_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The journal as a type-2 history with validity intervals."""
    t = Tables(spark, tables_dir)
    return scd2_history(t.registers(), t.subscriptions())


def plan_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between plans across consecutive customer versions."""
    t = Tables(spark, tables_dir)
    return plan_transitions(t.registers(), t.subscriptions())


def plan_tenure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long versions stay on each plan before the next change."""
    t = Tables(spark, tables_dir)
    return plan_tenure(t.registers(), t.subscriptions())


def name_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose name changed between consecutive versions."""
    return name_changes(Tables(spark, tables_dir).registers())


def churn_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deactivations, reactivations and first-seen customers per journal day."""
    return churn_daily(Tables(spark, tables_dir).registers())


def active_spells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's uninterrupted active spells."""
    return active_spells(Tables(spark, tables_dir).registers())


def daily_active_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State size, active customers and their revenue on every journal day."""
    t = Tables(spark, tables_dir)
    return daily_active_revenue(t.registers(), t.subscriptions())


def cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly signup cohorts and their active members at each month's end."""
    t = Tables(spark, tables_dir)
    return cohort_retention(t.registers(), t.subscriptions())


def snapshot_every_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one snapshot partition per journal day and read them back."""
    t = Tables(spark, tables_dir)
    journal = t.registers()
    root = new_run_folder(spark, "snapshot-every-day")
    publish_every_day(states_on_days(journal, t.subscriptions(), journal_days(journal)), root)
    return as_text(SnapshotStore(spark, root).history())


def late_data_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose 2024-04-30 state changes once late lines are included."""
    t = Tables(spark, tables_dir)
    return late_data_impact(t.registers(), t.subscriptions())


def journal_vs_prior_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal lines classified against the newest earlier snapshot (as-of join)."""
    t = Tables(spark, tables_dir)
    return journal_vs_prior_snapshot(t.registers(), t.snapshots())


def snapshot_reconcile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored snapshots against the journal's state as of their dates."""
    t = Tables(spark, tables_dir)
    return snapshot_reconcile(t.registers(), t.subscriptions(), t.snapshots())


def refresh_consistency_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental builds against the full rebuild at every cut day."""
    t = Tables(spark, tables_dir)
    return refresh_consistency_check(t.registers(), t.subscriptions())


def row_count_reconcile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of an incremental run on top of the newest stored snapshot."""
    t = Tables(spark, tables_dir)
    return row_count_reconcile(t.registers(), t.subscriptions(), t.snapshots())


def plan_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers per plan with activity counts, mean cost and share."""
    t = Tables(spark, tables_dir)
    return plan_mix(t.registers(), t.subscriptions())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_VALID_VERSIONS = """
  SELECT *, lead(date) OVER (PARTITION BY id ORDER BY date) AS valid_to FROM (
    SELECT * FROM (
      SELECT r.*, row_number() OVER (PARTITION BY r.id, r.date ORDER BY r.loaded_at DESC, r.line_no DESC) AS rn
      FROM registers r WHERE r.subscription IN (SELECT subscription FROM subscriptions)
    ) WHERE rn = 1)
"""

_ALL_VERSIONS = """
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.id, r.date ORDER BY r.loaded_at DESC, r.line_no DESC) AS rn
    FROM registers r WHERE r.id IS NOT NULL
  ) WHERE rn = 1
"""

SCD2_HISTORY_SQL = f"""
SELECT v.id, v.active, v.subscription, v.customer_first_name, v.customer_last_name, v.cost, v.start_date,
       v.end_date, c.numberOfChannels, {canonical_map_sql("c.extras")} AS extras, v.date AS valid_from,
       v.valid_to, v.valid_to IS NULL AS is_current
FROM ({_VALID_VERSIONS}) v JOIN subscriptions c ON v.subscription = c.subscription
"""

PLAN_TRANSITIONS_SQL = f"""
SELECT from_plan, to_plan, count(*) AS transitions FROM (
  SELECT lag(subscription) OVER (PARTITION BY id ORDER BY date) AS from_plan, subscription AS to_plan
  FROM ({_VALID_VERSIONS})) WHERE from_plan IS NOT NULL GROUP BY ALL
"""

PLAN_TENURE_SQL = f"""
SELECT subscription, count(*) AS versions, count(*) FILTER (WHERE valid_to IS NULL) AS open_versions,
       count(valid_to) AS closed_versions, avg(valid_to - date) AS mean_days
FROM ({_VALID_VERSIONS}) GROUP BY subscription
"""

NAME_CHANGES_SQL = f"""
SELECT id, date, old_first, old_last, new_first, new_last FROM (
  SELECT id, date, lag(date) OVER w AS prev_date,
         lag(customer_first_name) OVER w AS old_first, lag(customer_last_name) OVER w AS old_last,
         customer_first_name AS new_first, customer_last_name AS new_last
  FROM ({_ALL_VERSIONS}) WINDOW w AS (PARTITION BY id ORDER BY date))
WHERE prev_date IS NOT NULL
  AND NOT (old_first IS NOT DISTINCT FROM new_first AND old_last IS NOT DISTINCT FROM new_last)
"""

CHURN_DAILY_SQL = f"""
WITH v AS (
  SELECT date, active, lag(active) OVER w AS prev, row_number() OVER w AS n
  FROM ({_ALL_VERSIONS}) WHERE active IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY date)),
c AS (SELECT date, count(*) FILTER (WHERE NOT active AND prev) AS deactivations,
             count(*) FILTER (WHERE active AND NOT prev) AS reactivations,
             count(*) FILTER (WHERE n = 1) AS first_seen FROM v GROUP BY date)
SELECT d.date, coalesce(deactivations, 0) AS deactivations, coalesce(reactivations, 0) AS reactivations,
       coalesce(first_seen, 0) AS first_seen
FROM (SELECT DISTINCT date FROM registers) d LEFT JOIN c ON c.date = d.date
"""

ACTIVE_SPELLS_SQL = f"""
WITH v AS (
  SELECT id, date, active,
         sum(CASE WHEN active THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY date ROWS UNBOUNDED PRECEDING) AS island,
         lead(date) OVER (PARTITION BY id ORDER BY date) AS next_date
  FROM ({_ALL_VERSIONS}) WHERE active IS NOT NULL)
SELECT id, min(date) AS spell_start, arg_max_null(next_date, date) AS spell_end, count(*) AS versions
FROM v WHERE active GROUP BY id, island
"""

DAILY_ACTIVE_REVENUE_SQL = f"""
WITH v AS ({_VALID_VERSIONS}), d AS (SELECT DISTINCT date FROM registers)
SELECT d.date, count(v.date) AS customers, count(v.date) FILTER (WHERE v.active) AS active_customers,
       CAST(coalesce(sum(v.cost) FILTER (WHERE v.active), 0) AS BIGINT) AS revenue
FROM d LEFT JOIN v ON v.date <= d.date AND (v.valid_to IS NULL OR d.date < v.valid_to)
GROUP BY d.date
"""

SNAPSHOT_EVERY_DAY_SQL = f"""
WITH v AS ({_VALID_VERSIONS}), d AS (SELECT DISTINCT date AS day FROM registers)
SELECT v.id, v.active, v.subscription, v.customer_first_name, v.customer_last_name, v.cost, v.start_date,
       v.end_date, c.numberOfChannels, {canonical_map_sql("c.extras")} AS extras, d.day AS date
FROM d JOIN v ON v.date <= d.day AND (v.valid_to IS NULL OR d.day < v.valid_to)
JOIN subscriptions c ON v.subscription = c.subscription
"""

LATE_DATA_IMPACT_SQL = """
WITH valid AS (SELECT * FROM registers WHERE subscription IN (SELECT subscription FROM subscriptions)
               AND date <= DATE '2024-04-30'),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY date DESC, loaded_at DESC, line_no DESC) rn
      FROM valid WHERE loaded_at < TIMESTAMPTZ '2024-05-01 12:00:00+00') WHERE rn = 1),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY date DESC, loaded_at DESC, line_no DESC) rn
      FROM valid) WHERE rn = 1)
SELECT CASE WHEN a.date IS NOT NULL THEN a.id ELSE b.id END AS id, b.date AS before_date, a.date AS after_date,
       a.loaded_at AS after_loaded_at
FROM b FULL OUTER JOIN a ON a.id IS NOT DISTINCT FROM b.id
WHERE a.date IS NULL OR b.date IS NULL OR a.date <> b.date OR a.loaded_at <> b.loaded_at OR a.line_no <> b.line_no
"""

JOURNAL_VS_PRIOR_SNAPSHOT_SQL = """
WITH p AS (SELECT r.date, max(s.date) AS prior_date FROM (SELECT DISTINCT date FROM registers) r
           JOIN (SELECT DISTINCT date FROM snapshots) s ON s.date < r.date GROUP BY r.date)
SELECT r.date, r.loaded_at, r.line_no, r.id, p.prior_date,
       CASE WHEN s.id IS NULL THEN 'new'
            WHEN r.active IS NOT DISTINCT FROM s.active AND r.subscription IS NOT DISTINCT FROM s.subscription
             AND r.customer_first_name IS NOT DISTINCT FROM s.customer_first_name
             AND r.customer_last_name IS NOT DISTINCT FROM s.customer_last_name
             AND r.cost IS NOT DISTINCT FROM s.cost AND r.start_date IS NOT DISTINCT FROM s.start_date
             AND r.end_date IS NOT DISTINCT FROM s.end_date THEN 'same' ELSE 'changed' END AS change
FROM registers r JOIN p ON p.date = r.date
LEFT JOIN snapshots s ON s.date = p.prior_date AND s.id = r.id
WHERE r.id IS NOT NULL
"""

SNAPSHOT_RECONCILE_SQL = f"""
WITH v AS ({_VALID_VERSIONS}),
sd AS (SELECT DISTINCT date FROM snapshots),
rb AS (SELECT sd.date, v.id, v.active, v.subscription, v.customer_first_name, v.customer_last_name, v.cost,
              v.start_date, v.end_date
       FROM sd JOIN v ON v.date <= sd.date AND (v.valid_to IS NULL OR sd.date < v.valid_to)),
st AS (SELECT DISTINCT ON (date, id) * FROM snapshots),
j AS (SELECT coalesce(st.date, rb.date) AS date, st.date IS NOT NULL AS in_s, rb.date IS NOT NULL AS in_b,
             (st.active IS NOT DISTINCT FROM rb.active AND st.subscription IS NOT DISTINCT FROM rb.subscription
              AND st.customer_first_name IS NOT DISTINCT FROM rb.customer_first_name
              AND st.customer_last_name IS NOT DISTINCT FROM rb.customer_last_name
              AND st.cost IS NOT DISTINCT FROM rb.cost AND st.start_date IS NOT DISTINCT FROM rb.start_date
              AND st.end_date IS NOT DISTINCT FROM rb.end_date) AS same
      FROM st FULL OUTER JOIN rb ON st.date = rb.date AND st.id IS NOT DISTINCT FROM rb.id)
SELECT sd.date, (SELECT count(*) FROM snapshots x WHERE x.date = sd.date) AS stored_rows,
       (SELECT count(*) FROM rb WHERE rb.date = sd.date) AS rebuilt_rows,
       count(*) FILTER (WHERE in_s AND in_b AND same) AS equal,
       count(*) FILTER (WHERE in_s AND in_b AND NOT same) AS different,
       count(*) FILTER (WHERE in_s AND NOT in_b) AS only_stored,
       count(*) FILTER (WHERE in_b AND NOT in_s) AS only_rebuilt
FROM sd LEFT JOIN j ON j.date = sd.date GROUP BY sd.date
"""

PLAN_MIX_SQL = f"""
WITH w AS (SELECT * FROM (
  SELECT r.*, row_number() OVER (PARTITION BY r.id ORDER BY r.date DESC, r.loaded_at DESC, r.line_no DESC) AS rn
  FROM registers r WHERE r.subscription IN (SELECT subscription FROM subscriptions)) WHERE rn = 1)
SELECT subscription, count(*) AS customers, count(*) FILTER (WHERE active) AS active,
       count(*) FILTER (WHERE NOT active) AS inactive, count(*) FILTER (WHERE active IS NULL) AS unknown_active,
       avg(cost) AS mean_cost, count(*) / (SELECT count(*) FROM w)::DOUBLE AS share
FROM w GROUP BY subscription
"""

ROW_COUNT_RECONCILE_SQL = """
WITH m AS (SELECT max(date) AS mark FROM snapshots),
n AS (SELECT r.*, r.subscription IN (SELECT subscription FROM subscriptions) AS ok
      FROM registers r WHERE r.date > (SELECT mark FROM m)),
b AS (SELECT DISTINCT id FROM snapshots WHERE date = (SELECT mark FROM m)),
ni AS (SELECT DISTINCT id FROM n WHERE ok),
j AS (SELECT b.id IS NOT NULL OR bn IS NOT NULL AS in_b, ni.id IS NOT NULL OR nn IS NOT NULL AS in_n FROM
      (SELECT id, id IS NULL AS bn FROM b) b FULL OUTER JOIN (SELECT id, id IS NULL AS nn FROM ni) ni
      ON b.id IS NOT DISTINCT FROM ni.id)
SELECT (SELECT count(*) FROM n) AS journal_rows, (SELECT count(*) FROM n WHERE ok) AS matched_rows,
       (SELECT count(*) FROM n WHERE ok IS NOT TRUE) AS dropped_rows,
       (SELECT count(*) FROM snapshots WHERE date = (SELECT mark FROM m)) AS base_rows,
       count(*) FILTER (WHERE in_b AND NOT in_n) AS carried, count(*) FILTER (WHERE in_b AND in_n) AS replaced,
       count(*) FILTER (WHERE in_n AND NOT in_b) AS inserted, count(*) AS snapshot_rows
FROM j
"""


def approx_distinct_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per journal day (within 5%)."""
    from tidemark.operators.sketches import approx_distinct

    reg = Tables(spark, tables_dir).registers()
    return approx_distinct(reg, ["date"], "id")


def approx_ids_per_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per plan and month (within 5%)."""
    from tidemark.operators.sketches import approx_distinct

    t = Tables(spark, tables_dir)
    rows = valid_rows(t.registers().where(F.col("id").isNotNull()), plan_catalog(t.subscriptions()))
    rows = rows.withColumn("month", F.trunc("date", "month"))
    return approx_distinct(rows, ["month", "subscription"], "id")


def approx_cost_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of cost per plan."""
    from tidemark.operators.sketches import approx_quantiles

    t = Tables(spark, tables_dir)
    rows = valid_rows(t.registers().where(F.col("cost").isNotNull()), plan_catalog(t.subscriptions()))
    return approx_quantiles(rows, ["subscription"], "cost", [0.5, 0.9, 0.99])

# Brute force: the state at every cut, upserted with the later rows, against
# the full build, one cut at a time.
REFRESH_CONSISTENCY_CHECK_SQL = f"""
WITH valid AS (SELECT r.*, c.numberOfChannels, {canonical_map_sql("c.extras")} AS extras_text
               FROM registers r JOIN subscriptions c ON r.subscription = c.subscription),
cuts AS (SELECT DISTINCT date AS cut FROM registers WHERE date < (SELECT max(date) FROM registers)),
base AS (SELECT * FROM (SELECT cuts.cut, valid.*, row_number() OVER (PARTITION BY cuts.cut, valid.id
                         ORDER BY valid.date DESC, valid.loaded_at DESC, valid.line_no DESC) AS rn
                         FROM cuts JOIN valid ON valid.date <= cuts.cut) WHERE rn = 1),
win AS (SELECT * FROM (SELECT cuts.cut, valid.*, row_number() OVER (PARTITION BY cuts.cut, valid.id
                        ORDER BY valid.date DESC, valid.loaded_at DESC, valid.line_no DESC) AS rn
                        FROM cuts JOIN valid ON valid.date > cuts.cut) WHERE rn = 1),
inc AS (SELECT * FROM win UNION ALL
        SELECT * FROM base b WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.cut = b.cut AND w.id IS NOT DISTINCT FROM b.id)),
full_ AS (SELECT * FROM (SELECT valid.*, row_number() OVER (PARTITION BY id
                         ORDER BY date DESC, loaded_at DESC, line_no DESC) AS rn FROM valid) WHERE rn = 1),
cmp AS (SELECT cuts.cut, i.id AS iid, f.id AS fid, i.cut IS NOT NULL AS in_i, f.date IS NOT NULL AS in_f,
               (i.active IS NOT DISTINCT FROM f.active AND i.subscription IS NOT DISTINCT FROM f.subscription
                AND i.customer_first_name IS NOT DISTINCT FROM f.customer_first_name
                AND i.customer_last_name IS NOT DISTINCT FROM f.customer_last_name
                AND i.cost IS NOT DISTINCT FROM f.cost AND i.start_date IS NOT DISTINCT FROM f.start_date
                AND i.end_date IS NOT DISTINCT FROM f.end_date AND i.numberOfChannels IS NOT DISTINCT FROM f.numberOfChannels
                AND i.extras_text IS NOT DISTINCT FROM f.extras_text) AS same
        FROM cuts CROSS JOIN full_ f FULL OUTER JOIN inc i ON i.cut = cuts.cut AND i.id IS NOT DISTINCT FROM f.id)
SELECT cut AS cut_date, (SELECT count(*) FROM full_) AS rows_full,
       count(*) FILTER (WHERE in_i) AS rows_incremental,
       count(*) FILTER (WHERE NOT (in_i AND in_f AND same)) AS mismatched_ids
FROM cmp GROUP BY cut
"""

COHORT_RETENTION_SQL = f"""
WITH v AS (SELECT * FROM ({_VALID_VERSIONS}) WHERE id IS NOT NULL),
fst AS (SELECT id, CAST(date_trunc('month', min(date)) AS DATE) AS cohort_month FROM v GROUP BY id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM fst GROUP BY cohort_month),
mx AS (SELECT max(date) AS m FROM registers),
months AS (SELECT CAST(gs AS DATE) AS month
           FROM generate_series(CAST((SELECT min(cohort_month) FROM fst) AS TIMESTAMP),
                                CAST(date_trunc('month', (SELECT m FROM mx)) AS TIMESTAMP), INTERVAL 1 MONTH) t(gs)),
grid AS (SELECT s.cohort_month, mo.month, s.cohort_size, least(last_day(mo.month), (SELECT m FROM mx)) AS e
         FROM sizes s JOIN months mo ON mo.month >= s.cohort_month),
act AS (SELECT g.cohort_month, g.month, count(*) AS n
        FROM grid g JOIN fst f ON f.cohort_month = g.cohort_month
        JOIN v ON v.id = f.id AND v.date <= g.e AND (v.valid_to IS NULL OR g.e < v.valid_to)
        WHERE v.active GROUP BY g.cohort_month, g.month)
SELECT g.cohort_month, g.month, g.cohort_size, coalesce(act.n, 0) AS active_at_end
FROM grid g LEFT JOIN act ON act.cohort_month = g.cohort_month AND act.month = g.month
"""


def plan_revenue_daily(registers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per journal day and plan: state rows on the plan, active ones, revenue.

    The per-day state of `daily_active_revenue`, split by plan. Each version
    adds its contribution to its plan on `valid_from` and removes it on
    `valid_to`; a running sum per plan over the days gives the totals. Only
    (day, plan) pairs with at least one state row are listed.
    """
    v = valid_versions(registers, catalog)
    active = F.coalesce(F.col("active"), F.lit(False))
    amounts = {
        "c": F.lit(1).cast("long"),
        "a": active.cast("long"),
        "r": F.when(active, F.coalesce("cost", F.lit(0))).otherwise(0).cast("long"),
    }
    starts = v.select("subscription", F.col("valid_from").alias("date"), *[e.alias(n) for n, e in amounts.items()])
    ends = v.where(F.col("valid_to").isNotNull()).select(
        "subscription", F.col("valid_to").alias("date"), *[(-e).alias(n) for n, e in amounts.items()]
    )
    deltas = starts.unionByName(ends).groupBy("subscription", "date").agg(
        F.sum("c").alias("dc"), F.sum("a").alias("da"), F.sum("r").alias("dr")
    )
    # Running totals per plan at its change dates (at most one row per plan
    # and day), each valid until the plan's next change date.
    by_plan = Window.partitionBy("subscription").orderBy("date")
    running = by_plan.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = deltas.select(
        "subscription",
        F.col("date").alias("valid_from"),
        F.lead("date").over(by_plan).alias("valid_to"),
        F.sum("dc").over(running).cast("long").alias("customers"),
        F.sum("da").over(running).cast("long").alias("active_customers"),
        F.sum("dr").over(running).cast("long").alias("revenue"),
    )
    totals = explode_covered_days(levels, journal_days(registers), "date").select(
        "date", "subscription", "customers", "active_customers", "revenue"
    )
    return totals.where(F.col("customers") > 0)


def plan_revenue_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State rows, active customers and revenue per plan on every journal day."""
    t = Tables(spark, tables_dir)
    return plan_revenue_daily(t.registers(), t.subscriptions())


PLAN_REVENUE_DAILY_SQL = f"""
WITH v AS ({_VALID_VERSIONS}), d AS (SELECT DISTINCT date FROM registers)
SELECT d.date, v.subscription, count(*) AS customers, count(*) FILTER (WHERE v.active) AS active_customers,
       CAST(coalesce(sum(v.cost) FILTER (WHERE v.active), 0) AS BIGINT) AS revenue
FROM d JOIN v ON v.date <= d.date AND (v.valid_to IS NULL OR d.date < v.valid_to)
GROUP BY d.date, v.subscription
"""
