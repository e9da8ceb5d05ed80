"""Streaming jobs stopped after a first wave of files and restarted: the final
results equal the batch answers, with nothing lost or counted twice."""

import datetime as dt

from pyspark.sql import functions as F

from tests.rows import D, REGISTERS_DDL, catalog, line, registers
from tidemark.session import Files, new_run_folder
from tidemark.streaming import jobs
from pyspark.sql import types as T


def journal():
    rows = []
    for day in range(1, 7):
        for cid in range(1, 6):
            plan = ["Basic", "Sports", "Movies", "Gone"][(cid + day) % 4]
            rows.append(line(cid, D(2024, 3, day), plan, line_no=cid, active=(cid + day) % 3 != 0))
    # a late line for an old day, a copy of a line, and a null id (all made up)
    rows.append(line(1, D(2024, 3, 1), "Movies", line_no=9, loaded=dt.datetime(2024, 3, 20)))
    rows.append(rows[3])
    rows.append(line(None, D(2024, 3, 2), "Basic", line_no=7))
    return rows


def land(spark, df, landing, wave):
    staged = new_run_folder(spark, f"test-wave{wave}")
    df.coalesce(1).write.parquet(staged)
    files = Files(spark, landing)
    files.mkdirs(landing)
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = fs_path(staged).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(fs_path(staged)):
        name = status.getPath().getName()
        if name.endswith(".parquet"):
            files.rename(status.getPath().toString(), f"{landing}/wave{wave}-{name}")


def two_waves(spark, run_job):
    df = registers(spark, journal())
    cut = dt.datetime(2024, 3, 4)
    landing = new_run_folder(spark, "test-landing")
    schema = T.StructType.fromDDL(REGISTERS_DDL)
    land(spark, df.where(F.col("loaded_at") < F.lit(cut)), landing, 1)
    run_job(jobs.journal_stream(spark, landing, schema, 1))
    land(spark, df.where(F.col("loaded_at") >= F.lit(cut)), landing, 2)
    run_job(jobs.journal_stream(spark, landing, schema, 1))
    return df


def test_dedup_keeps_lines_that_arrive_long_after_the_newest(spark):
    """The second wave is weeks older than the first and repeats one of its lines."""
    run, landing = new_run_folder(spark, "test-dedup-late"), new_run_folder(spark, "test-landing-late")
    first = [line(1, D(2024, 3, 20)), line(2, D(2024, 3, 20), line_no=2)]
    second = [line(3, D(2024, 3, 3)), line(3, D(2024, 3, 3)), first[0]]
    schema = T.StructType.fromDDL(REGISTERS_DDL)
    for wave, rows in enumerate([first, second]):
        land(spark, registers(spark, rows), landing, wave)
        for _ in range(2):  # the second start finds nothing new
            jobs.dedup_stream(jobs.journal_stream(spark, landing, schema, 1), f"{run}/out", f"{run}/ck")
    out = jobs.read_deduplicated(spark, f"{run}/out", schema).collect()
    assert sorted(r["id"] for r in out) == [1, 2, 3]


def test_change_feed_classifies_in_arrival_order(spark):
    run = new_run_folder(spark, "test-stream-feed")
    cat = catalog(spark)
    two_waves(spark, lambda src: jobs.change_feed_stream(src, cat, f"{run}/out", f"{run}/ck"))
    feed = jobs.read_change_feed(spark, f"{run}/out").collect()
    kinds = {}
    for r in feed:
        kinds.setdefault(r["change"], 0)
        kinds[r["change"]] += 1
    assert kinds.get("repeat") == 1  # the copied line
    late = [r for r in feed if r["line_no"] == 9]
    assert [r["change"] for r in late] == ["stale"]
    assert all(r["id"] is not None for r in feed)


def test_change_feed_is_the_same_for_any_split_into_batches(spark):
    """Made-up lines of one customer; the last repeats one that was superseded long before."""
    lines = [line(1, D(2024, 3, d), ["Basic", "Movies"][d // 3 % 2], start=D(2024, 1, 1), end=D(2024, 9, 9)) for d in range(1, 8)]
    lines += [line(1, D(2024, 3, 2), line_no=5, loaded=dt.datetime(2024, 3, 9)), lines[1]]
    schema = T.StructType.fromDDL(REGISTERS_DDL)
    feeds = []
    for cuts in ([0, 9], [0, 3, 8, 9]):
        run, landing = new_run_folder(spark, "test-feed-split"), new_run_folder(spark, "test-landing-split")
        for wave, (a, b) in enumerate(zip(cuts, cuts[1:])):
            land(spark, registers(spark, lines[a:b]), landing, wave)
            jobs.change_feed_stream(jobs.journal_stream(spark, landing, schema, 1), catalog(spark), f"{run}/out", f"{run}/ck")
        feeds.append(sorted(map(tuple, jobs.read_change_feed(spark, f"{run}/out").collect())))
    assert feeds[0] == feeds[1]
    assert [row[-1] for row in feeds[0]] == [
        "insert", "no_change", "repeat", "stale", "update", "no_change", "no_change", "update", "no_change",
    ]


def test_late_lines_are_routed_to_the_side_table(spark):
    run = new_run_folder(spark, "test-stream-late")
    df = two_waves(spark, lambda src: jobs.route_late_stream(src, f"{run}/main", f"{run}/side", f"{run}/ck"))
    side_schema = T.StructType.fromDDL("date date, loaded_at timestamp, line_no bigint, id bigint, lag_hours bigint")
    side = jobs.read_log(spark, f"{run}/side", side_schema).collect()
    main = jobs.read_log(spark, f"{run}/main", df.schema).count()
    assert main + len(side) == df.count()
    assert [(r["date"], r["line_no"]) for r in side] == [(D(2024, 3, 1), 9)]  # the line loaded on 2024-03-20
    assert side[0]["lag_hours"] == (dt.datetime(2024, 3, 20) - dt.datetime(2024, 3, 2)).days * 24


def test_quarantine_stream_matches_the_batch_split(spark):
    from tests.test_intake import EXPECTED_REASON, LINES_DDL, RAW, raw_lines

    run = new_run_folder(spark, "test-stream-quarantine")
    landing = new_run_folder(spark, "test-landing-lines")
    land(spark, raw_lines(spark), landing, 1)
    source = jobs.journal_stream(spark, landing, T.StructType.fromDDL(LINES_DDL), 1)
    jobs.quarantine_stream(source, f"{run}/out", f"{run}/ck")
    schema = T.StructType.fromDDL("date date, file_name string, line_no bigint, line string, reason string, outcome string")
    out = jobs.read_log(spark, f"{run}/out", schema).collect()
    reasons = {r["line_no"]: r["reason"] for r in out if r["outcome"] == "bad"}
    assert [reasons.get(i + 1) for i in range(len(RAW))] == EXPECTED_REASON
    assert len(out) == len(RAW)
