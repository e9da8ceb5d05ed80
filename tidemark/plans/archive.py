"""All snapshots in one table of intervals.

Most customers stay the same from one snapshot to the next. The archive keeps
such a row once, with the first and last snapshot date it stood in, and gives
back the snapshot of any stored date. It is written in order of the last date,
so a reader of recent snapshots skips the files of older rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions.maps import canonical_map_sql, map_text
from tidemark.functions.rows import row_image_key
from tidemark.schemas import JOURNAL_FIELDS, SNAPSHOT_FIELDS
from tidemark.session import new_run_folder
from tidemark.sources.bucketed import row_checksum
from tidemark.sources.tables import Tables


class ArchiveIncomplete(RuntimeError):
    """Raised when a stored snapshot cannot be restored from the archive."""


def _dates(history: DataFrame) -> list[dt.date]:
    return [row[0] for row in history.select("date").distinct().orderBy("date").collect()]


def intervals(history: DataFrame) -> DataFrame:
    """One row per longest run of neighbouring snapshots in which an id's row stays equal.

    Nulls are equal and maps count by their pairs. An id that is missing from a
    snapshot in between starts a new run. A window holds one id's rows, one per snapshot.
    """
    dates = F.array(*[F.lit(day) for day in _dates(history)] or [F.lit(None).cast("date")])
    by_date = Window.partitionBy("id").orderBy("date")
    image = F.struct(*row_image_key(history, SNAPSHOT_FIELDS))
    numbered = history.select(*SNAPSHOT_FIELDS, "date", image.alias("image"), F.array_position(dates, F.col("date")).alias("place"))
    continued = (F.lag("place").over(by_date) == F.col("place") - 1) & F.lag("image").over(by_date).eqNullSafe(F.col("image"))
    runs = numbered.withColumn("starts", F.when(continued, 0).otherwise(1)).withColumn("run", F.sum("starts").over(by_date))
    return (
        runs.groupBy("id", "run")
        .agg(
            *[F.first(name).alias(name) for name in SNAPSHOT_FIELDS if name != "id"],
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .select(*SNAPSHOT_FIELDS, "first_date", "last_date")
    )


def restored(archive: DataFrame, day: dt.date) -> DataFrame:
    """The snapshot of a stored date, as it was."""
    covers = (F.col("first_date") <= F.lit(day)) & (F.col("last_date") >= F.lit(day))
    return archive.where(covers).select(*SNAPSHOT_FIELDS, F.lit(day).alias("date"))


def unrestorable_dates(archive: DataFrame, history: DataFrame) -> list[dt.date]:
    """Stored dates whose rows, by number and checksum, are not what the archive gives back."""
    days = _dates(history)
    if not days:
        return []
    covered = F.filter(F.lit(days), lambda day: (day >= F.col("first_date")) & (day <= F.col("last_date")))

    def totals(rows: DataFrame, side: str) -> DataFrame:
        checksum = F.sum(F.col("checksum").cast("decimal(20,0)"))
        return rows.groupBy("date").agg(F.struct(F.count("*"), checksum).alias(side))

    stored = totals(history.select("date", row_checksum(history).alias("checksum")), "stored")
    given = totals(archive.select(F.explode(covered).alias("date"), row_checksum(archive).alias("checksum")), "given")
    both = stored.join(given, "date", "left").where(~F.col("stored").eqNullSafe(F.col("given")))
    return sorted(row.date for row in both.collect())


def write_archive(history: DataFrame, root: str) -> DataFrame:
    """Write the archive of all snapshots to a new folder, check it and return it."""
    intervals(history).repartitionByRange("last_date", "id").sortWithinPartitions("last_date", "id").write.parquet(root)
    archive = history.sparkSession.read.parquet(root)
    lost = unrestorable_dates(archive, history)
    if lost:
        raise ArchiveIncomplete(f"snapshots of {', '.join(map(str, lost))} differ in {root}")
    return archive


def snapshot_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the stored snapshots and read the archive back."""
    archive = write_archive(Tables(spark, tables_dir).snapshots(), new_run_folder(spark, "archive"))
    return archive.select(*JOURNAL_FIELDS, "numberOfChannels", map_text("extras"), "first_date", "last_date")


SNAPSHOT_ARCHIVE_SQL = f"""
WITH days AS (SELECT date, row_number() OVER (ORDER BY date) AS place FROM (SELECT DISTINCT date FROM snapshots)),
rows AS (
  SELECT id, active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date,
         numberOfChannels, {canonical_map_sql("extras")} AS extras, date, place
  FROM snapshots JOIN days USING (date)),
islands AS (
  SELECT *, place - row_number() OVER (
    PARTITION BY id, active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date,
                 numberOfChannels, extras ORDER BY place) AS island
  FROM rows)
SELECT id, active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date, numberOfChannels,
       extras, min(date) AS first_date, max(date) AS last_date
FROM islands
GROUP BY id, active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date, numberOfChannels,
         extras, island
"""
