"""Building, upserting and publishing current-state snapshots.

A snapshot holds one row per customer: the customer's newest journal row
whose plan is in the catalog, taken whole (nulls included, columns never
merged), plus that plan's attributes at enrichment time. Inactive and
expired customers stay; nobody is deleted.

Rules shared by every job here:

- Valid row: its plan name equals a catalog name exactly; a null name never
  matches. Validity is decided before the newest row is picked, so a newer
  row with an unknown plan is ignored and an older valid row survives.
- Newest: later `date`, then later `loaded_at`, then larger `line_no`.
  Rows equal on all three are copies. A journal without arrival times or line
  numbers is ordered by what it has; ties are then open.
- A null id is one key.
- Snapshot label: the greatest journal date, valid or not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.maps import canonical_map_sql, map_text
from tidemark.operators.versions import (
    enrich,
    latest_rows,
    plan_catalog,
    valid_rows,
    version_order,
)
from tidemark.schemas import JOURNAL_FIELDS, SNAPSHOT_FIELDS
from tidemark.session import broadcast_if_small, new_run_folder, scalar
from tidemark.sources.snapshots import SnapshotStore
from tidemark.sources.tables import Tables

def as_text(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows with `extras` as canonical JSON, in canonical column order."""
    return snapshot.select(*JOURNAL_FIELDS, "numberOfChannels", map_text("extras"), "date")


def journal_mark(journal: DataFrame):
    """Greatest journal date over all rows, valid or not (None when empty)."""
    return scalar(journal.agg(F.max("date")))


def build_state(journal: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each id's newest valid row with its plan attributes (no date label).

    The catalog is used twice, both times as a checked broadcast: a semi
    join filters valid rows before the shuffle, and the attributes are
    attached only to the winners, so the map column never crosses the
    shuffle.
    """
    cat = plan_catalog(catalog)
    order = version_order(journal)
    winners = latest_rows(valid_rows(journal.select(*JOURNAL_FIELDS, *order), cat))
    return enrich(winners, cat).select(*SNAPSHOT_FIELDS, *order)


def full_snapshot(journal: DataFrame, catalog: DataFrame, label=None) -> DataFrame:
    """First snapshot from the whole journal, labelled with the journal mark."""
    label = journal_mark(journal) if label is None else label
    return build_state(journal, catalog).select(*SNAPSHOT_FIELDS, F.lit(label).cast("date").alias("date"))


def state_as_of(journal: DataFrame, catalog: DataFrame, day: dt.date) -> DataFrame:
    """Each id's state as of `day` from the journal alone, labelled `day`.

    Rows dated after `day` are ignored whatever their arrival; the filter is
    a literal, so it reaches the Parquet scan.
    """
    rows = journal.where(F.col("date") <= F.lit(day))
    return build_state(rows, catalog).select(*SNAPSHOT_FIELDS, F.lit(day).cast("date").alias("date"))


def increment_winners(journal: DataFrame, catalog: DataFrame, mark: dt.date) -> DataFrame:
    """Newest valid row per id among journal rows dated after `mark`, enriched."""
    return build_state(journal.where(F.col("date") > F.lit(mark)), catalog)


def upsert(
    base: DataFrame, winners: DataFrame, keys: tuple[str, ...] = ("id",), fields: list[str] = SNAPSHOT_FIELDS
) -> DataFrame:
    """Replace base rows of keys that have a winner, insert new keys, keep the rest.

    `fields` are the columns that make up a row besides the keys.

    `winners` is one row per key and is normally a small fraction of the
    state, so it is checkpointed (which cuts its lineage and gives an exact
    size) and broadcast to an anti join when small: the large base is then
    scanned once and never shuffled. A large increment falls back to a
    shuffled anti join. Keys match null-safely, so a null id is one key.
    """
    columns = [*(k for k in keys if k not in fields), *fields]
    winners = winners.select(*columns).checkpoint()
    new_keys = broadcast_if_small(winners.select(*[F.col(k).alias(f"_new_{k}") for k in keys]), 1_000_000)
    same = [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys]
    return base.select(*columns).join(new_keys, same, "left_anti").unionByName(winners)


def incremental_snapshot(
    base: DataFrame, journal: DataFrame, catalog: DataFrame, mark: dt.date, label=None
) -> DataFrame:
    """Upsert journal days after `mark` onto the snapshot `base` (rows of `mark`).

    Rows dated on or before the mark, even late arrivals, are ignored.
    Carried rows keep their stored attributes, stale or not.
    """
    label = journal_mark(journal) if label is None else label
    result = upsert(base, increment_winners(journal, catalog, mark))
    return result.select(*SNAPSHOT_FIELDS, F.lit(label).cast("date").alias("date"))


def enriched_increment(journal: DataFrame, catalog: DataFrame, mark) -> DataFrame:
    """Journal rows after `mark` with valid plans and their attributes, by id.

    Every matching row is kept (repeats too), with its own journal date.
    Sorting is the one place a global order is asked for; upserts never sort.
    """
    rows = journal if mark is None else journal.where(F.col("date") > F.lit(mark))
    enriched = enrich(rows.select(*JOURNAL_FIELDS, "date"), plan_catalog(catalog))
    return enriched.select(*SNAPSHOT_FIELDS, "date").orderBy(F.col("id").asc_nulls_first())


def refresh(store: SnapshotStore, journal: DataFrame, catalog: DataFrame) -> dict:
    """Compare marks and run a full build, an incremental build or nothing.

    | store       | journal | outcome                          |
    |-------------|---------|----------------------------------|
    | any         | empty   | no_data                          |
    | no rows     | rows    | full (publishes the full build)  |
    | mark M      | mark J  | incremental if J > M             |
    | mark M      | J <= M  | up_to_date                       |

    At most one partition is written, labelled with the journal mark, and a
    run right after a successful one writes nothing. A store that is missing
    or holds no rows counts as empty. Leftovers of a stopped run live under
    `_staging` and are never read as snapshots.
    """
    snap_mark = store.mark()
    j_mark = journal_mark(journal)
    result = {
        "outcome": None,
        "snapshot_mark": snap_mark,
        "journal_mark": j_mark,
        "snapshot_date": None,
        "rows_written": 0,
    }
    if j_mark is None:
        result["outcome"] = "no_data"
    elif snap_mark is None:
        result["outcome"] = "full"
        result["rows_written"] = store.publish(full_snapshot(journal, catalog, j_mark), j_mark)
        result["snapshot_date"] = j_mark
    elif j_mark > snap_mark:
        result["outcome"] = "incremental"
        snap = incremental_snapshot(store.read(snap_mark), journal, catalog, snap_mark, j_mark)
        result["rows_written"] = store.publish(snap, j_mark)
        result["snapshot_date"] = j_mark
    else:
        result["outcome"] = "up_to_date"
    return result


REFRESH_RESULT_SCHEMA = (
    "outcome string, snapshot_mark date, journal_mark date, snapshot_date date, rows_written bigint"
)


def refresh_result_frame(spark: SparkSession, result: dict) -> DataFrame:
    return spark.createDataFrame(
        [
            (
                result["outcome"],
                result["snapshot_mark"],
                result["journal_mark"],
                result["snapshot_date"],
                int(result["rows_written"]),
            )
        ],
        REFRESH_RESULT_SCHEMA,
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables: (spark, tables_dir) -> DataFrame
# ---------------------------------------------------------------------------


def snapshot_full_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the first snapshot from the whole journal, publish it, read it back."""
    t = Tables(spark, tables_dir)
    journal = t.registers()
    label = journal_mark(journal)
    store = SnapshotStore(spark, new_run_folder(spark, "snapshot-full"))
    store.publish(full_snapshot(journal, t.subscriptions(), label), label, count=False, replace=True)
    return as_text(store.read(label))


def snapshot_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the journal days after the newest stored snapshot and publish.

    The stored snapshots are read where they are; only the new partition is
    written.
    """
    t = Tables(spark, tables_dir)
    store = SnapshotStore(spark, new_run_folder(spark, "snapshot-incremental"), t.snapshots())
    mark = store.mark()
    journal = t.registers()
    label = journal_mark(journal)
    snap = incremental_snapshot(store.read(mark), journal, t.subscriptions(), mark, label)
    store.publish(snap, label, count=False)
    return as_text(store.read(label))


def snapshot_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the refresh entry point once on a store holding the stored snapshots."""
    t = Tables(spark, tables_dir)
    store = SnapshotStore(spark, new_run_folder(spark, "snapshot-refresh"), t.snapshots())
    return refresh_result_frame(spark, refresh(store, t.registers(), t.subscriptions()))


def snapshot_read_job(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """Rows of one stored snapshot date (default: the newest), date filled in."""
    snaps = Tables(spark, tables_dir).snapshots()
    day = scalar(snaps.agg(F.max("date"))) if day is None else day
    return as_text(snaps.where(F.col("date") == F.lit(day)))


def snapshot_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored snapshot as one table with its date, for audits across dates."""
    return as_text(Tables(spark, tables_dir).snapshots())


def snapshot_as_of_job(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2024, 5, 15)) -> DataFrame:
    """Every customer's state as of `day`, rebuilt from the journal alone."""
    t = Tables(spark, tables_dir)
    return as_text(state_as_of(t.registers(), t.subscriptions(), day))


def enrich_increment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal rows newer than the newest stored snapshot, enriched, in id order."""
    t = Tables(spark, tables_dir)
    mark = scalar(t.snapshots().agg(F.max("date")))
    inc = enriched_increment(t.registers(), t.subscriptions(), mark)
    return inc.select(*JOURNAL_FIELDS, "numberOfChannels", map_text("extras"), "date")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return; tables are views
# named registers, subscriptions and snapshots.
# ---------------------------------------------------------------------------

_J = "id, active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date"

_NEWEST_VALID = f"""
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.id ORDER BY r.date DESC, r.loaded_at DESC, r.line_no DESC) AS rn
    FROM registers r WHERE r.subscription IN (SELECT subscription FROM subscriptions) {{where}}
  ) WHERE rn = 1
"""

SNAPSHOT_FULL_SQL = f"""
WITH w AS ({_NEWEST_VALID.format(where="")})
SELECT w.id, w.active, w.subscription, w.customer_first_name, w.customer_last_name, w.cost,
       w.start_date, w.end_date, c.numberOfChannels, {canonical_map_sql("c.extras")} AS extras,
       (SELECT max(date) FROM registers) AS date
FROM w JOIN subscriptions c ON w.subscription = c.subscription
"""

SNAPSHOT_AS_OF_SQL = f"""
WITH w AS ({_NEWEST_VALID.format(where="AND r.date <= DATE '2024-05-15'")})
SELECT w.id, w.active, w.subscription, w.customer_first_name, w.customer_last_name, w.cost,
       w.start_date, w.end_date, c.numberOfChannels, {canonical_map_sql("c.extras")} AS extras,
       DATE '2024-05-15' AS date
FROM w JOIN subscriptions c ON w.subscription = c.subscription
"""

SNAPSHOT_INCREMENTAL_SQL = f"""
WITH w AS ({_NEWEST_VALID.format(where="AND r.date > (SELECT max(date) FROM snapshots)")}),
enr AS (
  SELECT w.id, w.active, w.subscription, w.customer_first_name, w.customer_last_name, w.cost,
         w.start_date, w.end_date, c.numberOfChannels, c.extras
  FROM w JOIN subscriptions c ON w.subscription = c.subscription),
base AS (
  SELECT {_J}, numberOfChannels, extras FROM snapshots
  WHERE date = (SELECT max(date) FROM snapshots)),
kept AS (
  SELECT * FROM base b WHERE NOT EXISTS (SELECT 1 FROM enr e WHERE e.id IS NOT DISTINCT FROM b.id))
SELECT {_J}, numberOfChannels, {canonical_map_sql("extras")} AS extras,
       (SELECT max(date) FROM registers) AS date
FROM (SELECT * FROM kept UNION ALL SELECT * FROM enr)
"""

ENRICH_INCREMENT_SQL = f"""
SELECT r.id, r.active, r.subscription, r.customer_first_name, r.customer_last_name, r.cost,
       r.start_date, r.end_date, c.numberOfChannels, {canonical_map_sql("c.extras")} AS extras, r.date
FROM registers r JOIN subscriptions c ON r.subscription = c.subscription
WHERE r.date > (SELECT max(date) FROM snapshots)
"""

SNAPSHOT_READ_SQL = f"""
SELECT {_J}, numberOfChannels, {canonical_map_sql("extras")} AS extras, date
FROM snapshots WHERE date = (SELECT max(date) FROM snapshots)
"""

SNAPSHOT_HISTORY_SQL = f"""
SELECT {_J}, numberOfChannels, {canonical_map_sql("extras")} AS extras, date FROM snapshots
"""

SNAPSHOT_REFRESH_SQL = f"""
WITH m AS (SELECT (SELECT max(date) FROM snapshots) AS s, (SELECT max(date) FROM registers) AS j)
SELECT CASE WHEN j IS NULL THEN 'no_data' WHEN s IS NULL THEN 'full'
            WHEN j > s THEN 'incremental' ELSE 'up_to_date' END AS outcome,
       s AS snapshot_mark, j AS journal_mark,
       CASE WHEN j IS NOT NULL AND (s IS NULL OR j > s) THEN j END AS snapshot_date,
       CAST(CASE WHEN j IS NULL THEN 0
                 WHEN s IS NULL THEN (SELECT count(*) FROM ({SNAPSHOT_FULL_SQL}))
                 WHEN j > s THEN (SELECT count(*) FROM ({SNAPSHOT_INCREMENTAL_SQL}))
                 ELSE 0 END AS BIGINT) AS rows_written
FROM m
"""
