"""Small hand-made tables for rule tests. All names and values are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

REGISTERS_DDL = (
    "id bigint, active boolean, subscription string, customer_first_name string, customer_last_name string, "
    "cost bigint, start_date date, end_date date, date date, loaded_at timestamp, line_no bigint"
)
CATALOG_DDL = "subscription string, numberOfChannels bigint, extras map<string,string>"
SNAPSHOT_DDL = (
    "id bigint, active boolean, subscription string, customer_first_name string, customer_last_name string, "
    "cost bigint, start_date date, end_date date, numberOfChannels bigint, extras map<string,string>, date date"
)

D = dt.date


def line(id_, day, plan="Basic", *, active=True, cost=60, line_no=1, hour=3, first="Ann", last="Lee",
         start=None, end=None, loaded=None):
    """One journal line; arrival defaults to the night after its day."""
    loaded = loaded or dt.datetime.combine(day + dt.timedelta(days=1), dt.time(hour))
    return (id_, active, plan, first, last, cost, start or day, end or day + dt.timedelta(days=90), day, loaded,
            line_no)


def registers(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), REGISTERS_DDL)


def catalog(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows if rows is not None else [
        ("Basic", 50, {}),
        ("Sports", 75, {"Arena": "5"}),
        ("Movies", 100, {"Film": "4", "Drama": "3"}),
    ]
    return spark.createDataFrame(rows, CATALOG_DDL)
