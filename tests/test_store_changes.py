"""Changes to stored snapshots: several dates at once, night by night, bucket by bucket, and their archive."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.support import duck, tables_dir
from tidemark.plans import archive, periods, snapshot
from tidemark.session import new_run_folder
from tidemark.sources.tables import Tables


def _day(n):
    return dt.date(2024, 5, n)


def _snapshots(spark, rows):
    """Made-up snapshot rows from (id, cost, day)."""
    return spark.createDataFrame(rows, "id long, cost long, date date").select(
        "id", F.lit(True).alias("active"), F.lit("Basic").alias("subscription"), F.lit("Ann").alias("customer_first_name"),
        F.lit(None).cast("string").alias("customer_last_name"), "cost", F.lit(_day(1)).alias("start_date"),
        F.lit(_day(30)).alias("end_date"), F.lit(10).cast("long").alias("numberOfChannels"),
        F.create_map(F.lit("HD"), F.lit("1")).alias("extras"), "date",
    )


def _catalog(spark):
    return spark.createDataFrame([("Basic", 12, {"4K": "2"})], "subscription string, numberOfChannels long, extras map<string,string>")


def _costs(snapshots):
    return sorted(map(tuple, snapshots.select("date", "id", "cost", "numberOfChannels").collect()))


def test_day_sketches_are_added_once_and_answer_any_period(spark):
    folder = tables_dir("sf0.01")
    journal, root = Tables(spark, folder).registers(), new_run_folder(spark, "test")
    periods.store_day_sketches(journal.where("date < '2024-06-20'"), root)
    read = lambda: spark.read.schema("sketch binary, date date").parquet(root)
    files = set(read().inputFiles())
    periods.store_day_sketches(journal, root)
    assert files < set(read().inputFiles())
    got = {(r.first_date, r.last_date): r.approx_ids for r in periods.distinct_ids_by_period(read()).collect()}
    exact = {(first, last): ids for first, last, ids in duck(periods.EXACT_IDS_BY_PERIOD_SQL, folder)[1]}
    assert got.keys() == exact.keys()
    assert all(abs(got[period] - ids) <= 0.05 * ids for period, ids in exact.items())
