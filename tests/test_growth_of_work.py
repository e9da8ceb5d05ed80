"""How much jobs shuffle, broadcast and give to one task, on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from tests.rows import SNAPSHOT_DDL, D, catalog, line, registers
from tidemark.plans.erasure import without_customers
from tidemark.plans.history import publish_every_day, refresh_consistency_check
from tidemark.session import new_run_folder
from tidemark.streaming import jobs


def _customers(spark, days):
    rows = spark.range(0, 4000, 1, 4).withColumn("date", F.explode(F.array(*[F.lit(d) for d in days])))
    columns = [f"`{f.name}`" if f.name in rows.columns else f"cast(null as {f.dataType.simpleString()}) `{f.name}`"
               for f in spark.createDataFrame([], SNAPSHOT_DDL).schema]
    return rows.selectExpr(*columns)


def test_daily_states_are_written_without_a_shuffle(spark):
    days = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(3)]
    root = new_run_folder(spark, "test-days")
    context = spark.sparkContext
    context.setJobGroup(root, "daily states")
    publish_every_day(_customers(spark, days), root)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(root) for s in tracker.getJobInfo(job).stageIds}
    assert len(stages) == 1
    assert {r["date"]: r["count"] for r in spark.read.parquet(root).groupBy("date").count().collect()} == dict.fromkeys(days, 4000)


def test_many_erasure_requests_do_not_shuffle_the_table(spark):
    requests = spark.range(15_000_000).where("id % 100 = 7")
    kept = without_customers(spark.range(1000), requests)
    assert kept.count() == 990
    assert "BroadcastHashJoin" in kept._jdf.queryExecution().executedPlan().toString()


def test_consistency_check_moves_no_names(spark, capsys):
    journal = registers(spark, [line(i % 5, D(2024, 1, 1 + i), cost=i) for i in range(9)] + [line(None, D(2024, 1, 4))])
    result = refresh_consistency_check(journal, catalog(spark))
    assert {(r.rows_full, r.mismatched_ids) for r in result.collect()} == {(6, 0)}
    result.explain()
    assert "customer_first_name" not in capsys.readouterr().out


def test_change_log_keeps_no_names(spark):
    root = new_run_folder(spark, "test-feed")
    registers(spark, [line(1, D(2024, 1, 1)), line(1, D(2024, 1, 2), cost=61)]).write.parquet(f"{root}/in")
    source = jobs.journal_stream(spark, f"{root}/in", spark.read.parquet(f"{root}/in").schema)
    jobs.change_feed_stream(source, catalog(spark), f"{root}/out", f"{root}/ck")
    assert [r.change for r in jobs.read_change_feed(spark, f"{root}/out").orderBy("date").collect()] == ["insert", "update"]
    assert "customer_first_name" not in spark.read.option("mergeSchema", "true").parquet(f"{root}/out").columns
