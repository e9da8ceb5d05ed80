"""Raw-line parsing, JSON day folders, typed Parquet and the generator."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tests.rows import D, catalog, line, registers
from tidemark.plans.intake import load_lines, merge_files, parse_dates, quarantine, read_split, split_lines, to_parquet
from tidemark.session import new_run_folder
from tidemark.sources.generate import generate_journal
from tidemark.sources.journal import read_journal, write_journal

LINES_DDL = "date date, file_name string, line_no bigint, loaded_at timestamp, line string"
T0 = dt.datetime(2024, 3, 2, 3, 0)

# Made-up raw lines covering each kind of damage a delivery can carry.
RAW = [
    '{"id": 1, "active": true, "subscription": "Basic", "cost": 60, "start_date": "2024-03-01", "end_date": "2024-06-01"}',
    '  {"id": 2, "customer_first_name": "Zoë", "customer_last_name": "Ng\\u00e9", "extra": {"x": [1, 2]}}\r',
    '{"id": 3, "cost": "75"}',
    '{"id": 4, "active": 1}',
    '{"id": 5, "start_date": "05/03/2024"}',
    '{"id": 6, "end_date": "2024-02-30"}',
    '{"Cost": 5, "id": 7, "cost": null}',
    '{"id": "C-123", "cost": 70}',
    '{"cost": 70}',
    '{"id": 8, "cost": 70,}',
    '{"id": 9} trailing',
    '﻿{"id": 10}',
    '{"id": 11, "cost": 7',
    '[1, 2]',
    '{}',
    '',
    '{"id": 12, "cost": 70.0}',
    '{"id": 13, "subscription": 5}',
]

EXPECTED_REASON = [
    None, None, "bad_field", "bad_field", "bad_field", "bad_field", None, "missing_id", "missing_id",
    "not_json", "not_json", "not_json", "not_json", "not_json", "missing_id", "not_json", "bad_field",
    "bad_field",
]


def raw_lines(spark):
    rows = [(D(2024, 3, 1), "date=2024-03-01/data-000.json", i + 1, T0, text) for i, text in enumerate(RAW)]
    return spark.createDataFrame(rows, LINES_DDL)


def test_reasons_and_typed_fields(spark):
    lines = raw_lines(spark)
    reasons = {r["line_no"]: r["reason"] for r in quarantine(lines).collect()}
    assert [reasons.get(i + 1) for i in range(len(RAW))] == EXPECTED_REASON
    typed = {r["line_no"]: r for r in load_lines(lines).collect()}
    assert typed[1]["start_date"] == D(2024, 3, 1) and typed[1]["active"] is True
    assert typed[2]["customer_first_name"] == "Zoë" and typed[2]["customer_last_name"] == "Ngé"
    assert typed[3]["id"] == 3 and typed[3]["cost"] is None
    assert typed[7]["cost"] is None and typed[7]["id"] == 7
    assert typed[12]["cost"] is None
    assert all(typed[i]["id"] is None for i in (8, 9, 10, 11, 12, 13, 14))
    assert len(typed) == len(RAW)


def test_split_counts_add_up(spark):
    result = split_lines(raw_lines(spark), new_run_folder(spark, "test-split"))
    assert result["good"] + result["bad"] == result["lines"] == len(RAW)
    assert result["bad"] == sum(r is not None for r in EXPECTED_REASON)


def test_only_one_whole_object_counts_as_json(spark):
    """Made-up lines with something after or around the object."""
    texts = ['{"id":1}{"id":2}', '{"id":3} junk}', '{"id":4}}', '{"id":5},{"id":6}', '{"id":7}] }', '{"id":8},1', ' {"id":9} ']
    rows = [(D(2024, 3, 1), "f", i, T0, t) for i, t in enumerate(texts)]
    bad = quarantine(spark.createDataFrame(rows, LINES_DDL)).collect()
    assert {r["line_no"]: r["reason"] for r in bad} == {i: "not_json" for i in range(6)}


def test_split_without_bad_lines_or_without_lines(spark):
    lines = raw_lines(spark).where("line_no = 1")
    for rows, good in ((lines, 1), (lines.limit(0), 0)):
        root = new_run_folder(spark, "test-split-few")
        assert split_lines(rows, root) == {"lines": good, "good": good, "bad": 0}
        assert read_split(spark, root, "bad").count() == 0 and read_split(spark, root, "good").count() == good


def test_parse_date_is_strict(spark):
    texts = ["2024-03-05", "2024-02-30", "05/03/2024", "2024/03/05", "20240305", "2024-03-05T10:00:00", "2024-3-5"]
    rows = [(D(2024, 3, 1), "f", i, T0, f'{{"id": 1, "start_date": "{t}"}}') for i, t in enumerate(texts)]
    out = {r["line_no"]: r for r in parse_dates(spark.createDataFrame(rows, LINES_DDL)).collect()}
    assert out[0]["start_date"] == D(2024, 3, 5)
    assert all(out[i]["start_date"] is None and out[i]["start_text"] == texts[i] for i in range(1, len(texts)))


def test_journal_write_replaces_only_days_present(spark):
    root = new_run_folder(spark, "test-journal")
    j = registers(spark, [line(2, D(2024, 3, 1)), line(None, D(2024, 3, 1), cost=None),
                          line(1, D(2024, 3, 1), first="Zoë"), line(5, D(2024, 3, 2))])
    write_journal(j, root)
    again = registers(spark, [line(9, D(2024, 3, 2))])
    write_journal(again, root)
    back = read_journal(spark, root)
    assert sorted((r["date"], r["id"]) for r in back.where("id is not null").collect()) == [
        (D(2024, 3, 1), 1), (D(2024, 3, 1), 2), (D(2024, 3, 2), 9)]
    folder = root.removeprefix("file:") + "/date=2024-03-01"
    ids = []
    for name in sorted(os.listdir(folder)):
        if name.endswith(".json"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                ids += [json.loads(text).get("id") for text in fh if text.strip()]
    assert ids == [None, 1, 2]  # null ids first, then ascending
    assert back.where("id is null").first()["cost"] is None
    assert back.where("id = 1").first()["customer_first_name"] == "Zoë"


def test_to_parquet_replaces_only_dates_present(spark):
    root = new_run_folder(spark, "test-parquet")
    lines = raw_lines(spark)
    to_parquet(lines.unionByName(lines), root)
    first = spark.read.parquet(root).count()
    assert first == EXPECTED_REASON.count(None)
    other = spark.createDataFrame([(D(2024, 3, 2), "g", 1, T0, '{"id": 40}')], LINES_DDL)
    to_parquet(other, root)
    to_parquet(other, root)
    assert spark.read.parquet(root).count() == first + 1


def test_merging_a_file_again_changes_nothing(spark):
    rows = [line(1, D(2024, 3, 1), line_no=1), line(2, D(2024, 3, 1), line_no=2)]
    file_a = registers(spark, rows + rows[:1])
    file_b = registers(spark, [line(3, D(2024, 3, 2), line_no=1)])
    merged = merge_files(merge_files(registers(spark, []), file_a), file_b)
    again = merge_files(merge_files(merged, file_a), file_b)
    other_order = merge_files(merge_files(registers(spark, []), file_b), file_a)
    key = sorted(tuple(r) for r in merged.collect())
    assert key == sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in other_order.collect())
    assert len(key) == 3


def test_generator_draws_all_ids_about_equally_often(spark):
    drawn = generate_journal(spark, catalog(spark), seed=3, days=400, k=10, m=25).groupBy("id").count().collect()
    assert len(drawn) == 25 and all(110 < r["count"] < 210 for r in drawn)


def test_generator_laws_and_partition_independence(spark):
    cat = catalog(spark)
    a = generate_journal(spark, cat, seed=5, start=D(2024, 3, 1), days=4, k=40, m=90)
    b = generate_journal(spark, cat, seed=5, start=D(2024, 3, 1), days=4, k=40, m=90).repartition(7)
    c = generate_journal(spark, cat, seed=6, start=D(2024, 3, 1), days=4, k=40, m=90)
    rows = a.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b.collect()))
    assert sorted(map(tuple, rows)) != sorted(map(tuple, c.collect()))
    per_day = a.groupBy("date").agg(F.count("*").alias("n"), F.count_distinct("id").alias("d")).collect()
    assert len(per_day) == 4 and all(r["n"] == r["d"] == 40 for r in per_day)
    names = {r[0] for r in cat.select("subscription").collect()}
    for r in rows:
        assert 1 <= r["id"] <= 90 and 50 <= r["cost"] <= 100 and r["subscription"] in names
        assert abs((r["start_date"] - r["date"]).days) <= 30 and 30 <= (r["end_date"] - r["date"]).days <= 365
        assert r["customer_first_name"] and r["customer_last_name"] and r["active"] is not None
