"""Reports without reference SQL, checked by brute force or by their laws."""

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from tests.rows import D, catalog, line, registers
from tests.support import tables_dir
from tidemark.operators.linkage import connected_components, deletion_variants, name_clusters
from tidemark.plans.quality import journal_profile, unmatched_plans
from tidemark.plans.store_reports import (
    catalog_validate,
    fuzzy_customer_matching,
    possible_duplicate_customers,
    sample_audit,
)
from tidemark.sources.tables import Tables

SNAP_DDL = (
    "id bigint, active boolean, subscription string, customer_first_name string, customer_last_name string, "
    "cost bigint, start_date date, end_date date, numberOfChannels bigint, extras map<string,string>, date date"
)


def test_catalog_problems(spark):
    cat = spark.createDataFrame(
        [("Basic", 50, {}), ("Basic", 60, {"A": "1"}), ("basic ", 0, None), ("Cinéma", -1, {"B": "2"}),
         ("Cinéma", None, {"B": "2"}), (None, 10, {"C": "3"}), ("Solo", 10, {"C": "3"})],
        "subscription string, numberOfChannels bigint, extras map<string,string>",
    )
    got = {(r[0], r[1]) for r in catalog_validate(cat).collect()}
    assert got == {
        ("Basic", "duplicate_name"), ("Basic", "near_duplicate"), ("Basic", "empty_extras"),
        ("basic ", "near_duplicate"), ("basic ", "edge_blanks"), ("basic ", "nonpositive_channels"),
        ("basic ", "null_extras"), ("Cinéma", "near_duplicate"), ("Cinéma", "nonpositive_channels"),
        ("Cinéma", "near_duplicate"), ("Cinéma", "null_channels"), (None, "null_name"),
    }


def test_duplicate_customers_ignore_case_padding_and_accent_form(spark):
    # Made-up customers.
    rows = [
        (1, True, "Basic", "José", "Núñez", 60, D(2024, 1, 1), D(2024, 9, 1), 50, {}, D(2024, 4, 30)),
        (2, True, "Basic", " JOSÉ ", "Núñez", 60, D(2024, 1, 1), D(2024, 9, 1), 50, {}, D(2024, 4, 30)),
        (3, True, "Basic", "Ana", "Lee", 60, D(2024, 1, 1), D(2024, 9, 1), 50, {}, D(2024, 4, 30)),
        (4, True, "Basic", "Ana", None, 60, D(2024, 1, 1), D(2024, 9, 1), 50, {}, D(2024, 4, 30)),
        (5, True, "Basic", "ana  ", "LEE", 60, D(2024, 1, 1), D(2024, 9, 1), 50, {}, D(2024, 3, 31)),
    ]
    snap = spark.createDataFrame(rows, SNAP_DDL)
    got = {(r["name_key"], r["id"], r["group_size"]) for r in possible_duplicate_customers(snap.where("date = '2024-04-30'")).collect()}
    assert got == {("josé núñez", 1, 2), ("josé núñez", 2, 2)}


def test_unmatched_plan_suggestions(spark):
    cat = catalog(spark, [("Kids Zone ", 55, {}), ("Prime", 110, {}), ("PRIME ", 100, {})])
    j = registers(spark, [line(1, D(2024, 3, 1), "kids  zone"), line(2, D(2024, 3, 2), "prime"),
                          line(None, D(2024, 3, 3), None), line(3, D(2024, 3, 1), "Kids Zone "),
                          line(4, D(2024, 3, 4), "Unknown")])
    got = {r["subscription"]: (r["rows"], r["distinct_ids"], r["suggestion"]) for r in unmatched_plans(j, cat).collect()}
    assert got == {"kids  zone": (1, 1, "Kids Zone "), "prime": (1, 1, None), None: (1, 0, None),
                   "Unknown": (1, 1, None)}


def test_profile_matches_a_brute_force_count(spark):
    folder = tables_dir("odd")
    reg = Tables(spark, folder).registers()
    prof = {r["column_name"]: r for r in journal_profile(reg).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for col in reg.columns:
        n, nulls, distinct = con.execute(
            f"SELECT count({col}), count(*) - count({col}), count(DISTINCT {col}) FROM '{folder}/registers.parquet'"
        ).fetchall()[0]
        assert (prof[col]["non_null"], prof[col]["nulls"], prof[col]["distinct_values"]) == (n, nulls, distinct), col
    assert prof["active"]["min_text"] == "false" and prof["active"]["max_text"] == "true"
    assert prof["cost"]["min_text"].lstrip("-").isdigit()
    assert len(prof["loaded_at"]["min_text"]) == len("2024-03-02 03:25:00.000000")


def test_audit_sample_laws(spark):
    snap = Tables(spark, tables_dir("sf0.01")).snapshots().where("date = '2024-04-30'")
    a = sample_audit(snap, seed=3).cache()
    b = sample_audit(snap.repartition(5), seed=3)
    c = sample_audit(snap, seed=4)
    key = lambda df: sorted(r[0] for r in df.select("id").collect())
    assert key(a) == key(b) and key(a) != key(c)
    sizes = {r[0]: r[1] for r in snap.groupBy("subscription").count().collect()}
    got = {r[0]: r[1] for r in a.groupBy("subscription").count().collect()}
    assert got == {k: min(20, v) for k, v in sizes.items()}
    assert a.count() == a.select("id").distinct().count()


def _variants(name: str) -> set[str]:
    return {name} | {name[:i] + name[i + 1:] for i in range(len(name))} if len(name) > 1 else {name}


def test_deletion_variants_meet_where_one_character_differs(spark):
    names = ["ann lee", "ann le", "zed", "z", "mia wu", ""]
    rows = spark.createDataFrame([(n,) for n in names], "name string").select("name", deletion_variants(F.col("name")))
    assert all(set(found) == _variants(name) for name, found in rows.collect())


def test_components_of_long_chains(spark):
    chain = [(i + 1, i) for i in range(60)] + [(101, 100), (101, 102)]
    found = connected_components(spark.createDataFrame(chain, "id long, center long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 102: 100}


def test_fuzzy_matching_needs_alike_names_and_the_same_contract(spark):
    """Made-up customers: two people with a second id each, and namesakes with contracts of their own."""
    rows = []
    for i in range(300):
        start = D(2024, 1, 1) + dt.timedelta(days=i % 100)
        rows.append(line(i, D(2024, 3, 1), first=["Ann", "Bea"][i % 2], last="Leemoore", start=start, end=start + dt.timedelta(days=30 + i)))
    again = {"first": "ÀNN ", "start": D(2023, 5, 5), "end": D(2024, 7, 7)}
    rows += [line(1000, D(2024, 3, 1), last="Brooks", **again), line(1001, D(2024, 3, 1), last="Broks", **again)]
    rows += [line(1002, D(2024, 3, 1), last="Brookks", **again), line(1003, D(2024, 3, 1), last="Winter", **again)]
    stored = spark.createDataFrame([], SNAP_DDL)
    found = fuzzy_customer_matching(stored, registers(spark, rows)).collect()
    assert {(r["id"], r["cluster_id"], r["cluster_size"]) for r in found} == {(i, 1000, 3) for i in (1000, 1001, 1002)}


def test_customers_left_by_a_far_centre_are_clustered_among_themselves(spark):
    names = {1: "maria lopez", 2: "mara lopezs", 3: "mara gopezs", 4: "mara gopezs", 5: "john king"}
    records = spark.createDataFrame([(i, name, "same") for i, name in names.items()], "id long, name_key string, period string")
    found = sorted(map(tuple, name_clusters(records, ["period"]).collect()))
    assert found == [(1, 1, 2), (2, 1, 2), (3, 3, 2), (4, 3, 2)]


def test_linking_many_names_broadcasts_little(spark):
    # Made-up names; only the last two are alike.
    letters = F.translate(F.md5(F.col("id").cast("string")), "0123456789", "ghijklmnop")
    name = F.when(F.col("id") == 6000, "ann example lee").when(F.col("id") == 6001, "ann exampel lee").otherwise(letters)
    records = spark.range(6002).select("id", name.alias("name_key"), F.lit(1).alias("period")).checkpoint()
    spark.conf.set("spark.sql.maxBroadcastTableSize", "4m")
    try:
        found = sorted(map(tuple, name_clusters(records, ["period"]).collect()))
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert found == [(6000, 6000, 2), (6001, 6000, 2)]
