"""Rules of the jobs on past knowledge, plan paths and erasure, on small made-up tables."""

import datetime as dt
from itertools import combinations

import pytest

from tidemark.plans.erasure import erase_customers
from tidemark.plans.growth import frequent_plan_paths
from tidemark.plans.revisions import known_versions, states_as_known
from tidemark.session import new_run_folder

from tests.rows import D, catalog, line, registers

UTC = dt.timezone.utc


def test_a_late_line_ends_a_state_that_was_already_replaced(spark):
    at = lambda day: dt.datetime(2024, 1, day, 3)
    journal = registers(
        spark,
        [
            line(1, D(2024, 1, 1), cost=10, loaded=at(2)),
            line(1, D(2024, 1, 9), cost=30, loaded=at(10)),
            line(1, D(2024, 1, 5), cost=20, loaded=at(12)),
        ],
    )
    history = known_versions(journal, catalog(spark)).orderBy("valid_from", "known_from")
    found = [(r.cost, r.valid_to and r.valid_to.day, r.known_from.day, r.known_to and r.known_to.day) for r in history.collect()]
    assert found == [(10, None, 2, 10), (10, 9, 10, 12), (10, 5, 12, None), (20, 9, 12, None), (30, None, 10, None)]
    seen = lambda day: [r.cost for r in states_as_known(history, D(2024, 1, 6), dt.datetime(2024, 1, day, 12, tzinfo=UTC)).collect()]
    assert [seen(1), seen(5), seen(11), seen(13)] == [[], [10], [10], [20]]


def test_plan_paths_equal_counting_every_subsequence(spark):
    histories = [["Basic", "Sports", "Basic"], ["Basic", "Basic", "Movies"], ["Sports", "Basic", "Movies"], ["Movies"]]
    journal = registers(
        spark, [line(i, D(2024, 1, 1 + n), plan) for i, plans in enumerate(histories) for n, plan in enumerate(plans)]
    )
    merged = [[p for n, p in enumerate(plans) if n == 0 or plans[n - 1] != p] for plans in histories]
    counts = {}
    for plans in merged:
        for path in {c for size in range(2, len(plans) + 1) for c in combinations(plans, size)}:
            counts[path] = counts.get(path, 0) + 1
    found = frequent_plan_paths(journal, catalog(spark), share=0.5).collect()
    assert {(r.path, r.plans, r.customers, r.share) for r in found} == {
        (" > ".join(p), len(p), n, n / 4) for p, n in counts.items() if n >= 2
    }


def test_erasure_covers_broken_lines_and_keeps_longer_numbers(spark):
    # Made-up lines, two of them deliberately broken.
    texts = ['{"id": 107}', '{"id": 1107}', '{"id": 107', 'customer 1070 left', '{"id": 8, "cost": 107}', '{"id": null}']
    day = D(2024, 1, 1)
    lines = spark.createDataFrame(
        [(day, "a", n, dt.datetime(2024, 1, 2), text) for n, text in enumerate(texts)],
        "date date, file_name string, line_no long, loaded_at timestamp, line string",
    )
    journal = registers(spark, [line(107, day), line(107, day), line(None, day), line(8, D(2024, 1, 2))])
    requests = spark.createDataFrame([(107,), (107,)], "id long")
    root = new_run_folder(spark, "erasure-test")
    log = erase_customers({"journal": journal, "lines": lines}, requests, root)
    assert {tuple(r) for r in log.collect()} == {
        ("journal", day, 2, 1),
        ("journal", D(2024, 1, 2), 0, 1),
        ("lines", day, 2, 4),
    }
    assert {r.line for r in spark.read.parquet(f"{root}/lines").collect()} == {t for n, t in enumerate(texts) if n not in (0, 2)}


@pytest.mark.parametrize("job", [known_versions, frequent_plan_paths])
def test_no_lines_give_no_rows(spark, job):
    assert job(registers(spark, []), catalog(spark)).count() == 0
