"""Versions of a key: validity against the catalog, newest row, intervals.

These are the building blocks of every snapshot job.

Skew: one customer may hold a large share of the journal (a house account
with hundreds of lines a day). Newest-row selection is a `row_number() = 1`
filter, which Spark plans as a `WindowGroupLimit` on both sides of the
shuffle: each map task keeps only its best row per key before anything is
exchanged, so a hot key sends one row per task, not all its lines. After
per-day selection a key has at most one version per journal day, which
bounds every later per-key window by the number of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.schemas import VERSION_ORDER
from tidemark.session import broadcast_if_small


def newest_first(columns: list[str]) -> list[Column]:
    """Descending sort keys with nulls last."""
    return [F.col(c).desc_nulls_last() for c in columns]


def newest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key group under `order` (nulls in keys form one group).

    Rows tied on every `order` column are interchangeable only if they are
    copies; pass enough columns to make the order total.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


def plan_catalog(catalog: DataFrame) -> DataFrame:
    """The catalog's enrichment columns, broadcast when its size allows."""
    return broadcast_if_small(catalog.select("subscription", "numberOfChannels", "extras"))


def valid_rows(journal: DataFrame, catalog: DataFrame) -> DataFrame:
    """Journal rows whose plan name equals a catalog name exactly.

    Case, blanks and code points count; a null plan never matches. A left
    semi join cannot multiply rows even if the catalog repeated a name.
    """
    return journal.join(catalog.select("subscription"), "subscription", "left_semi")


def enrich(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach each row's plan attributes (`numberOfChannels`, `extras`)."""
    return rows.join(catalog, "subscription", "inner")


def matched_flag(journal: DataFrame, catalog: DataFrame) -> DataFrame:
    """`journal` with a boolean `matched`: the plan equals a catalog name."""
    names = catalog.select("subscription").withColumn("matched", F.lit(True))
    return journal.join(names, "subscription", "left").withColumn(
        "matched", F.coalesce(F.col("matched"), F.lit(False))
    )


def daily_versions(journal: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One row per (id, date): the latest arrival, then the largest line number."""
    keys = ["id", "date"] + (extra_keys or [])
    return newest_per_key(journal, keys, newest_first(["loaded_at", "line_no"]))


def version_order(journal: DataFrame) -> list[str]:
    """The columns that order versions, as far as the journal has them.

    A journal read from day folders knows neither arrival times nor line
    numbers; which of a customer's lines of one day counts is then open.
    """
    return [c for c in VERSION_ORDER if c in journal.columns]


def latest_rows(journal: DataFrame) -> DataFrame:
    """One row per id: later date, then later arrival, then later line wins."""
    return newest_per_key(journal, ["id"], newest_first(version_order(journal)))


def with_validity(versions: DataFrame) -> DataFrame:
    """Add `valid_from` (the version's date) and `valid_to` (next version's date).

    `versions` holds one row per (id, date); the window per id is bounded by
    the number of journal days.
    """
    w = Window.partitionBy("id").orderBy("date")
    return versions.withColumn("valid_from", F.col("date")).withColumn(
        "valid_to", F.lead("date").over(w)
    )


def explode_covered_days(versions: DataFrame, days: list[dt.date], name: str = "day") -> DataFrame:
    """One row per (version, day) for the given days inside [valid_from, valid_to).

    `days` is a short list of calendar days (journal or snapshot dates, at
    most one per day), turned into an array literal; each version keeps the
    days it covers. No join and no shuffle are needed.
    """
    arr = F.array(*[F.lit(d) for d in sorted(days)]) if days else F.array().cast("array<date>")
    covered = F.filter(
        arr,
        lambda d: (d >= F.col("valid_from")) & (F.col("valid_to").isNull() | (d < F.col("valid_to"))),
    )
    return versions.select("*", F.explode(covered).alias(name))
