"""Distinct customers of any period, from one small stored sketch per journal day.

A sketch (HyperLogLog) holds a day's customers in a few kilobytes, whatever their
number. The union of several days' sketches is that of the period, so the
journal is read once per day and never again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.session import Files, new_run_folder
from tidemark.sources.tables import Tables

# 2^13 registers: a relative standard error of about 1.2%, so 5% is four of them.
SKETCH_BITS = 13


def store_day_sketches(journal: DataFrame, root: str) -> None:
    """Add the sketch of every journal day that `root` lacks; days it has stay as they are."""
    spark = journal.sparkSession
    files = Files(spark, root)
    stored = [name.removeprefix("date=") for name in files.list_dirs(root) if name.startswith("date=")]
    sketches = (
        journal.where(~F.col("date").cast("string").isin(stored))
        .groupBy("date")
        .agg(F.hll_sketch_agg("id", SKETCH_BITS).alias("sketch"))
    )
    staging = f"{root}/_staging/{uuid.uuid4().hex[:12]}"
    sketches.write.partitionBy("date").parquet(staging)
    for name in files.list_dirs(staging):
        if name.startswith("date="):
            files.rename(f"{staging}/{name}", f"{root}/{name}")


def distinct_ids_by_period(sketches: DataFrame) -> DataFrame:
    """first_date, last_date and approx_ids of every period between two stored days.

    The periods that start on one day are answered by one growing union.
    """
    days = [row[0] for row in sketches.select("date").orderBy("date").collect()]
    starts = F.filter(F.lit(days) if days else F.expr("cast(array() as array<date>)"), lambda day: day <= F.col("date"))
    period = Window.partitionBy("first_date").orderBy("date")
    return sketches.withColumn("first_date", F.explode(starts)).select(
        "first_date",
        F.col("date").alias("last_date"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(period)).cast("double").alias("approx_ids"),
    )


def distinct_ids_by_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers of every period of journal days, from freshly stored day sketches."""
    root = new_run_folder(spark, "day-sketches")
    store_day_sketches(Tables(spark, tables_dir).registers(), root)
    return distinct_ids_by_period(spark.read.schema("sketch binary, date date").parquet(root))


EXACT_IDS_BY_PERIOD_SQL = """
WITH days AS (SELECT DISTINCT date FROM registers), ids AS (SELECT DISTINCT date, id FROM registers WHERE id IS NOT NULL)
SELECT f.date AS first_date, l.date AS last_date, count(DISTINCT id) AS ids
FROM days f JOIN days l ON f.date <= l.date LEFT JOIN ids ON ids.date BETWEEN f.date AND l.date
GROUP BY f.date, l.date
"""
