"""Journal intake: from raw delivered lines to the typed journal table.

- `load_lines`: every raw line with the fixed journal schema applied.
- `split_lines`: typed good rows and a quarantine of bad lines with a reason.
- `to_parquet`: good, de-duplicated lines as a date-partitioned Parquet
  table, replacing only the dates present.
- `merge_files`: upsert delivered files into the typed journal by line
  identity, so reloading a file replaces its lines.
- `write_journal` / `read_journal`: the JSON-lines day-folder layout.
- `publish_catalog`: validated, whole-table replacement of the catalog.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.maps import canonical_map_json, canonical_map_sql
from tidemark.sources import lines as raw
from tidemark.sources.catalog import publish_catalog, read_catalog
from tidemark.sources.generate import generate_journal
from tidemark.sources.journal import read_journal, write_journal
from tidemark.operators.versions import enrich, newest_first, newest_per_key, plan_catalog, valid_rows
from tidemark.plans.snapshot import as_text, journal_mark
from tidemark.schemas import JOURNAL_FIELDS, SNAPSHOT_FIELDS
from tidemark.session import Files, new_run_folder
from tidemark.sources.snapshots import SnapshotStore
from tidemark.sources.tables import Tables

LINE_ID = ["file_name", "line_no"]
ROW_ID = ["date", "loaded_at", "line_no"]


def load_lines(lines: DataFrame) -> DataFrame:
    """Every raw line, repeats kept, with the eight typed journal fields."""
    parsed = raw.with_parsed_fields(lines)
    return parsed.select(*JOURNAL_FIELDS, "date", "file_name", "line_no")


def quarantine(lines: DataFrame) -> DataFrame:
    """Bad lines, repeats kept, with the first reason that applies."""
    parsed = raw.with_parsed_fields(lines)
    return parsed.where(F.col("reason").isNotNull()).select("date", "file_name", "line_no", "line", "reason")


def file_inventory(lines: DataFrame) -> DataFrame:
    """Every delivered file with its lines, bad and repeated ones, and hours from its day's start to arrival.

    Lines are first counted per number, so a large file is spread over many tasks.
    """
    file = ["date", "file_name", "loaded_at"]
    numbered = raw.with_parsed_fields(lines).groupBy(*file, "line_no").agg(
        F.count("*").alias("lines"), F.count("reason").alias("bad")
    )
    lag = F.floor((F.unix_micros("loaded_at") - F.unix_date("date") * F.lit(86_400_000_000)) / 3_600_000_000)
    return numbered.groupBy(*file).agg(
        F.sum("lines").alias("lines"),
        F.sum("bad").alias("quarantined_lines"),
        (F.sum("lines") - F.count("line_no")).alias("repeated_lines"),
    ).withColumn("lag_hours", lag.cast("long"))


def good_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of the lines that are not quarantined, with arrival columns."""
    parsed = raw.with_parsed_fields(lines)
    return parsed.where(F.col("reason").isNull()).select(*JOURNAL_FIELDS, "date", "loaded_at", "file_name", "line_no")


def split_lines(lines: DataFrame, root: str) -> dict[str, int]:
    """Write typed good lines and quarantined bad lines in one pass.

    Every line is parsed once and written to `root`, partitioned by
    `outcome` and journal date: the good lines are the typed journal table,
    the bad ones the quarantine with the raw line and its reason; `read_split`
    reads either. Returns the counts; raises if good plus bad does not equal
    the lines read.
    """
    parsed = raw.with_parsed_fields(lines)
    bad = F.col("reason").isNotNull()
    written = Observation()
    (
        parsed.select(
            *JOURNAL_FIELDS, "date", "loaded_at", "file_name", "line_no",
            F.when(bad, F.col("line")).alias("line"), "reason",
            F.when(bad, F.lit("bad")).otherwise(F.lit("good")).alias("outcome"),
        )
        # Few files per outcome and day; adaptive execution splits large days.
        .hint("rebalance", "outcome", "date")
        .observe(written, F.count(F.lit(1)).alias("lines"), F.count_if(F.col("outcome") == "bad").alias("bad"))
        .write.mode("errorifexists")
        .partitionBy("outcome", "date")
        .parquet(root)
    )
    read = lines.count()
    if written.get["lines"] != read:
        raise AssertionError(f"intake lost lines: {written.get['lines']} written of {read}")
    return {"lines": read, "good": read - written.get["bad"], "bad": written.get["bad"]}


SPLIT_SCHEMA = (
    "id long, active boolean, subscription string, customer_first_name string, customer_last_name string, cost long, "
    "start_date date, end_date date, loaded_at timestamp, file_name string, line_no long, line string, reason string, "
    "outcome string, date date"
)


def read_split(spark: SparkSession, root: str, outcome: str) -> DataFrame:
    """Lines of one outcome (`good` or `bad`) that `split_lines` wrote; there may be none."""
    return spark.read.schema(SPLIT_SCHEMA).parquet(root).where(F.col("outcome") == outcome)


def to_parquet(lines: DataFrame, root: str) -> None:
    """Good lines, one per (file_name, line_no), into a date-partitioned table.

    Dates present in `lines` are replaced (dynamic partition overwrite);
    other dates stay as they are. Values are not altered.
    """
    rows = good_rows(lines).dropDuplicates(LINE_ID)
    # Range partitions on (date, file, line): a day's lines spread over as
    # many tasks as their volume needs, and each task writes few date folders.
    (
        rows.repartitionByRange("date", "file_name", "line_no")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(root)
    )


def parse_dates(lines: DataFrame) -> DataFrame:
    """The raw start and end date texts and their strict ISO parse."""
    from tidemark.functions.dates import parse_iso_date

    df = raw.object_variant(lines)
    cols = []
    for name in ("start_date", "end_date"):
        fv = F.variant_get("_v", f"$.{name}", "variant")
        text = F.when(F.schema_of_variant(fv) == F.lit("STRING"), F.variant_get(fv, "$", "string"))
        cols.append(text.alias(name.replace("_date", "_text")))
    texts = df.select("file_name", "line_no", *cols)
    return texts.select(
        "file_name", "line_no",
        "start_text", parse_iso_date("start_text").alias("start_date"),
        "end_text", parse_iso_date("end_text").alias("end_date"),
    )


def unknown_fields(lines: DataFrame) -> DataFrame:
    """Top-level keys of JSON-object lines that the journal schema does not know."""
    keys = raw.unknown_keys(lines)
    return keys.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("lines"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def merge_files(table: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert delivered files into `table` by line identity (date, loaded_at, line_no).

    Lines of `incoming` replace lines already present and new lines are
    inserted; merging the same files again gives the same table. Copies of a
    line are identical, so one is kept.
    """
    fresh = incoming.dropDuplicates(ROW_ID)
    kept = table.join(fresh.select(*ROW_ID), ROW_ID, "left_anti")
    return kept.unionByName(fresh)


def merge_into_table(spark: SparkSession, root: str, incoming: DataFrame) -> None:
    """Merge delivered files into the date-partitioned journal table at `root`.

    Only the dates the files touch are read, merged and replaced; the merged
    rows are checkpointed first so the table is never read and overwritten
    by the same plan.
    """
    columns = incoming.columns
    if Files(spark, root).exists(root):
        # The journal days the files touch: at most one value per calendar day.
        dates = [r[0] for r in incoming.select("date").distinct().collect()]
        existing = spark.read.parquet(root).where(F.col("date").isin(dates)).select(*columns)
    else:
        existing = spark.createDataFrame([], incoming.schema)
    merged = merge_files(existing, incoming).checkpoint()
    (
        merged.repartitionByRange(*ROW_ID)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(root)
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------


def journal_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw journal lines read with the fixed journal schema, every line kept."""
    return load_lines(Tables(spark, tables_dir).register_lines())


def journal_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split raw lines into a typed journal and a quarantine; return the quarantine."""
    root = new_run_folder(spark, "intake")
    split_lines(Tables(spark, tables_dir).register_lines(), root)
    return read_split(spark, root, "bad").select("date", "file_name", "line_no", "line", "reason")


def json_snapshot(lines: DataFrame, catalog: DataFrame, label: dt.date) -> DataFrame:
    """The first snapshot straight from raw journal lines, labelled `label`.

    Unusable fields are null, as in `load_lines`. Lines of one arrival time are
    ordered by file name, then line number.
    """
    cat = plan_catalog(catalog)
    rows = raw.with_parsed_fields(lines).select(*JOURNAL_FIELDS, "date", "loaded_at", "file_name", "line_no")
    order = newest_first(["date", "loaded_at", "file_name", "line_no"])
    winners = enrich(newest_per_key(valid_rows(rows, cat), ["id"], order), cat)
    return winners.select(*SNAPSHOT_FIELDS, F.lit(label).cast("date").alias("date"))


def json_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the first snapshot from the raw lines, publish it and read it back."""
    t = Tables(spark, tables_dir)
    label = journal_mark(t.register_lines())
    store = SnapshotStore(spark, new_run_folder(spark, "json-snapshot"))
    if label is not None:
        store.publish(json_snapshot(t.register_lines(), t.subscriptions(), label), label, count=False)
    return as_text(store.history())


def journal_file_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files with their line counts and arrival lag."""
    return file_inventory(Tables(spark, tables_dir).register_lines())


def journal_to_parquet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines into a typed, date-partitioned Parquet journal; read it back."""
    root = new_run_folder(spark, "journal-parquet")
    to_parquet(Tables(spark, tables_dir).register_lines(), root)
    return spark.read.schema(SPLIT_SCHEMA).parquet(root).select(
        *JOURNAL_FIELDS, "date", "loaded_at", "file_name", "line_no"
    )


def parse_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict ISO parse of the date texts of raw journal lines."""
    return parse_dates(Tables(spark, tables_dir).register_lines())


def unknown_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field names in raw journal lines that the journal schema does not know."""
    return unknown_fields(Tables(spark, tables_dir).register_lines())


def journal_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the journal as JSON-lines day folders and read it back."""
    root = new_run_folder(spark, "journal-json")
    write_journal(Tables(spark, tables_dir).registers(), root, order_within_id=["loaded_at", "line_no"])
    return read_journal(spark, root)


def journal_generate_job(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Generate a seeded three-day journal over the catalog's plans, write it as
    JSON day folders and read it back."""
    journal = generate_journal(spark, Tables(spark, tables_dir).subscriptions(), seed)
    root = new_run_folder(spark, "journal-generated")
    write_journal(journal, root)
    return read_journal(spark, root).select(*JOURNAL_FIELDS, "date")


def journal_merge_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all delivered journal files into a typed table by line identity."""
    registers = Tables(spark, tables_dir).registers()
    root = new_run_folder(spark, "journal-merged")
    merge_into_table(spark, root, registers)
    return spark.read.parquet(root).select(*registers.columns)


def catalog_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the catalog, publish it as a whole table and read it back."""
    root = new_run_folder(spark, "catalog")
    publish_catalog(Tables(spark, tables_dir).subscriptions(), root)
    cat = read_catalog(spark, root)
    return cat.select("subscription", "numberOfChannels", canonical_map_json("extras").alias("extras"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

JOURNAL_WRITE_SQL = """
SELECT id, active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date, date
FROM registers
"""

JOURNAL_MERGE_FILES_SQL = """
SELECT DISTINCT id, active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date,
       date, loaded_at, line_no
FROM registers
"""

CATALOG_WRITE_SQL = """
SELECT subscription, numberOfChannels,
       CASE WHEN extras IS NULL THEN NULL ELSE '{' || coalesce(array_to_string(list_transform(
         list_sort(map_keys(extras)), lambda k: to_json(k) || ':' || coalesce(to_json(extras[k]), 'null')), ','), '')
         || '}' END AS extras
FROM subscriptions
"""

# Strict parse of a raw line in DuckDB: trimmed text, object test, typed fields.
_PARSED_LINES = """
  SELECT l.* EXCLUDE (raw_t), CASE WHEN is_object THEN raw_t END AS t FROM (
    SELECT *, coalesce(CASE WHEN json_valid(raw_t) THEN json_type(raw_t) END = 'OBJECT'
                       AND raw_t LIKE '{%' AND raw_t LIKE '%}'
                       AND NOT regexp_matches(raw_t, ',\\s*[}\\]]'), false) AS is_object
    FROM (SELECT *, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS raw_t FROM register_lines)) l
"""

_TYPED = """
  SELECT *,
    CASE WHEN is_object AND json_type(t, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.id') AS BIGINT) END AS id,
    CASE WHEN is_object AND json_type(t, '$.active') = 'BOOLEAN' THEN json_extract(t, '$.active')::BOOLEAN END AS active,
    CASE WHEN is_object AND json_type(t, '$.subscription') = 'VARCHAR' THEN json_extract_string(t, '$.subscription') END AS subscription,
    CASE WHEN is_object AND json_type(t, '$.customer_first_name') = 'VARCHAR' THEN json_extract_string(t, '$.customer_first_name') END AS customer_first_name,
    CASE WHEN is_object AND json_type(t, '$.customer_last_name') = 'VARCHAR' THEN json_extract_string(t, '$.customer_last_name') END AS customer_last_name,
    CASE WHEN is_object AND json_type(t, '$.cost') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.cost') AS BIGINT) END AS cost,
    CASE WHEN is_object AND json_type(t, '$.start_date') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(t, '$.start_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(json_extract_string(t, '$.start_date') AS DATE) END AS start_date,
    CASE WHEN is_object AND json_type(t, '$.end_date') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(t, '$.end_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(json_extract_string(t, '$.end_date') AS DATE) END AS end_date,
    (is_object AND json_type(t, '$.active') NOT IN ('BOOLEAN', 'NULL'))
    OR (is_object AND json_type(t, '$.subscription') NOT IN ('VARCHAR', 'NULL'))
    OR (is_object AND json_type(t, '$.customer_first_name') NOT IN ('VARCHAR', 'NULL'))
    OR (is_object AND json_type(t, '$.customer_last_name') NOT IN ('VARCHAR', 'NULL'))
    OR (is_object AND json_type(t, '$.cost') NOT IN ('BIGINT', 'UBIGINT', 'NULL'))
    OR (is_object AND json_type(t, '$.cost') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(t, '$.cost') AS BIGINT) IS NULL)
    OR (is_object AND json_type(t, '$.start_date') NOT IN ('NULL')
        AND NOT coalesce(json_type(t, '$.start_date') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(t, '$.start_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND TRY_CAST(json_extract_string(t, '$.start_date') AS DATE) IS NOT NULL, false))
    OR (is_object AND json_type(t, '$.end_date') NOT IN ('NULL')
        AND NOT coalesce(json_type(t, '$.end_date') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(t, '$.end_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND TRY_CAST(json_extract_string(t, '$.end_date') AS DATE) IS NOT NULL, false)) AS any_bad
  FROM ({parsed})
""".replace("{parsed}", _PARSED_LINES)

_REASONED = f"""
  SELECT *, CASE WHEN NOT coalesce(is_object, false) THEN 'not_json' WHEN id IS NULL THEN 'missing_id'
                 WHEN coalesce(any_bad, false) THEN 'bad_field' END AS reason
  FROM ({_TYPED})
"""

JOURNAL_LOAD_SQL = f"""
SELECT id, active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date,
       date, file_name, line_no
FROM ({_REASONED})
"""

JOURNAL_QUARANTINE_SQL = f"""
SELECT date, file_name, line_no, line, reason FROM ({_REASONED}) WHERE reason IS NOT NULL
"""

JOURNAL_FILE_INVENTORY_SQL = f"""
SELECT date, file_name, loaded_at, count(*) AS lines, count(reason) AS quarantined_lines,
       count(*) - count(DISTINCT line_no) AS repeated_lines,
       CAST(floor((epoch_us(loaded_at) - epoch_us(CAST(date AS TIMESTAMP))) / 3600000000) AS BIGINT) AS lag_hours
FROM ({_REASONED}) GROUP BY date, file_name, loaded_at
"""

JOURNAL_TO_PARQUET_SQL = f"""
SELECT DISTINCT ON (file_name, line_no) id, active, subscription, customer_first_name, customer_last_name, cost,
       start_date, end_date, date, loaded_at, file_name, line_no
FROM ({_REASONED}) WHERE reason IS NULL
"""

PARSE_DATE_SQL = f"""
SELECT file_name, line_no,
       CASE WHEN is_object AND json_type(t, '$.start_date') = 'VARCHAR' THEN json_extract_string(t, '$.start_date') END AS start_text,
       start_date,
       CASE WHEN is_object AND json_type(t, '$.end_date') = 'VARCHAR' THEN json_extract_string(t, '$.end_date') END AS end_text,
       end_date
FROM ({_TYPED})
"""

UNKNOWN_FIELDS_SQL = f"""
SELECT k AS field_name, count(*) AS lines, min(date) AS first_date, max(date) AS last_date
FROM (SELECT date, unnest(list_distinct(json_keys(t))) AS k FROM ({_PARSED_LINES}) WHERE is_object)
WHERE k NOT IN ('id', 'active', 'subscription', 'customer_first_name', 'customer_last_name', 'cost', 'start_date', 'end_date')
GROUP BY k
"""

JSON_SNAPSHOT_SQL = f"""
WITH l AS (
  SELECT j.*, loaded_at FROM (SELECT DISTINCT * FROM ({JOURNAL_LOAD_SQL})) j
  JOIN (SELECT DISTINCT file_name, line_no, loaded_at FROM register_lines) USING (file_name, line_no)
  WHERE subscription IN (SELECT subscription FROM subscriptions)
)
SELECT id, active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date, numberOfChannels,
       {canonical_map_sql("extras")} AS extras, (SELECT max(date) FROM register_lines) AS date
FROM (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY id ORDER BY date DESC, loaded_at DESC, file_name DESC, line_no DESC) = 1)
JOIN subscriptions USING (subscription)
"""
