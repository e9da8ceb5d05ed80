"""Rules that define a snapshot, each on a small hand-made journal."""

import datetime as dt

import pytest

from tests.rows import D, catalog, line, registers
from tidemark.functions.maps import canonical_map_json
from tidemark.plans import history
from tidemark.plans.snapshot import (
    as_text,
    full_snapshot,
    incremental_snapshot,
)
from tidemark.session import new_run_folder
from tidemark.sources.catalog import CatalogRejected, publish_catalog, read_catalog


def by_id(df):
    return {r["id"]: r for r in as_text(df).collect()}


def test_newest_row_replaces_the_whole_row_nulls_included(spark):
    j = registers(spark, [line(1, D(2024, 3, 1), cost=70), line(1, D(2024, 3, 2), cost=None)])
    snap = by_id(full_snapshot(j, catalog(spark)))
    assert snap[1]["cost"] is None
    assert snap[1]["date"] == D(2024, 3, 2)


@pytest.mark.parametrize("bad_plan", ["Nope", None, "basic", " Basic"])
def test_newer_row_with_unknown_plan_leaves_older_valid_row(spark, bad_plan):
    j = registers(spark, [line(1, D(2024, 3, 1), "Sports"), line(1, D(2024, 3, 2), bad_plan),
                          line(2, D(2024, 3, 2), bad_plan)])
    snap = by_id(full_snapshot(j, catalog(spark)))
    assert snap[1]["subscription"] == "Sports"
    assert 2 not in snap  # no valid row at all
    assert snap[1]["date"] == D(2024, 3, 2)  # label: greatest date, valid or not


def test_later_arrival_then_line_number_break_same_day_ties(spark):
    day = D(2024, 3, 1)
    j = registers(spark, [
        line(1, day, "Basic", line_no=9, hour=1),
        line(1, day, "Sports", line_no=1, hour=5),
        line(2, day, "Basic", line_no=1, hour=5),
        line(2, day, "Movies", line_no=2, hour=5),
    ])
    snap = by_id(full_snapshot(j, catalog(spark)))
    assert snap[1]["subscription"] == "Sports"
    assert snap[2]["subscription"] == "Movies"


def test_copies_and_null_ids_give_one_row(spark):
    row = line(None, D(2024, 3, 1))
    j = registers(spark, [row, row, line(None, D(2024, 3, 2), "Sports"), line(3, D(2024, 3, 1)),
                          line(3, D(2024, 3, 1))])
    rows = as_text(full_snapshot(j, catalog(spark))).collect()
    assert sorted((r["id"] is None, r["subscription"]) for r in rows) == [(False, "Basic"), (True, "Sports")]


def test_inactive_and_expired_customers_are_kept(spark):
    j = registers(spark, [line(1, D(2024, 3, 1), active=False, end=D(2024, 1, 1)), line(2, D(2024, 3, 5))])
    assert set(by_id(full_snapshot(j, catalog(spark)))) == {1, 2}


def test_incremental_ignores_late_rows_dated_at_or_before_the_mark(spark):
    cat = catalog(spark)
    j1 = registers(spark, [line(1, D(2024, 3, 1)), line(2, D(2024, 3, 2))])
    base = full_snapshot(j1, cat)
    late = line(1, D(2024, 3, 2), "Movies", loaded=dt.datetime(2024, 3, 20))
    j2 = registers(spark, [line(1, D(2024, 3, 1)), line(2, D(2024, 3, 2)), late, line(3, D(2024, 3, 3))])
    inc = by_id(incremental_snapshot(base, j2, cat, D(2024, 3, 2)))
    assert inc[1]["subscription"] == "Basic"  # the late row is not picked up
    assert set(inc) == {1, 2, 3}
    full = by_id(full_snapshot(j2, cat))
    assert full[1]["subscription"] == "Movies"  # a full rebuild uses it


def test_carried_rows_keep_stale_attributes(spark):
    old = catalog(spark)
    base = full_snapshot(registers(spark, [line(1, D(2024, 3, 1), "Sports"), line(2, D(2024, 3, 1), "Sports")]), old)
    new_cat = catalog(spark, [("Basic", 50, {}), ("Sports", 80, {"Arena": "4"}), ("Movies", 100, {})])
    j = registers(spark, [line(1, D(2024, 3, 1), "Sports"), line(2, D(2024, 3, 1), "Sports"),
                          line(2, D(2024, 3, 4), "Sports")])
    inc = by_id(incremental_snapshot(base, j, new_cat, D(2024, 3, 1)))
    assert inc[1]["numberOfChannels"] == 75 and inc[1]["extras"] == '{"Arena":"5"}'
    assert inc[2]["numberOfChannels"] == 80 and inc[2]["extras"] == '{"Arena":"4"}'


def test_duplicate_or_null_catalog_names_are_rejected(spark):
    root = new_run_folder(spark, "test-catalog")
    dup = catalog(spark, [("Basic", 50, {}), ("Basic", 60, {})])
    with pytest.raises(CatalogRejected):
        publish_catalog(dup, root)
    nulls = spark.createDataFrame([(None, 50, {}), ("X", None, None)], "subscription string, numberOfChannels bigint, extras map<string,string>")
    with pytest.raises(CatalogRejected):
        publish_catalog(nulls, root)
    ok = catalog(spark, [("Basic", 50, {}), ("basic", 60, None), ("Basic ", 70, {"A": "1"})])
    assert publish_catalog(ok, root) is True
    assert publish_catalog(ok, root) is False  # an identical second run changes nothing
    assert read_catalog(spark, root).count() == 3


def test_map_text_ignores_key_order_and_keeps_empty_apart_from_null(spark):
    df = spark.createDataFrame(
        [({"b": "2", "a": "1"},), ({"a": "1", "b": "2"},), ({},), (None,), ({"é": None},)],
        "m map<string,string>",
    )
    texts = [r[0] for r in df.select(canonical_map_json("m")).collect()]
    assert texts == ['{"a":"1","b":"2"}', '{"a":"1","b":"2"}', "{}", None, '{"é":null}']
