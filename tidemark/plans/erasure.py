"""Erasing customers from the journal, the raw lines and all stored snapshots.

`erase_customers` writes each table anew without the rows of the customers who
asked for it, checks that none is left, and returns a log of what was erased
where. The inputs are not touched: the caller swaps in the written tables and
deletes the old ones once the log is filed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import broadcast_if_small
from tidemark.sources import lines as raw

_LINE_KEY = ["file_name", "line_no", "line"]


# Requested ids, which are single numbers, are sent to every task up to this count, so that no table is shuffled.
BROADCAST_REQUESTS = 1_000_000


def without_customers(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows of a table with an `id` whose customer is not in `requests`; null ids stay."""
    asked = broadcast_if_small(requests.select("id").distinct(), BROADCAST_REQUESTS)
    return rows.join(asked, "id", "left_anti").select(*rows.columns)


def lines_without_customers(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Raw lines that concern no customer in `requests`.

    A line concerns the customer it names as its `id`. A line without a readable id,
    such as a broken one, concerns every customer whose number it holds anywhere.
    """
    parsed = raw.with_parsed_fields(lines).select(*lines.columns, "id")
    asked = requests.select(F.col("id").cast("string").alias("number")).distinct()
    numbers = F.array_distinct(F.regexp_extract_all("line", F.lit("[0-9]+"), F.lit(0)))
    concerned = (
        parsed.where("id is null")
        .select(*_LINE_KEY, F.explode(numbers).alias("number"))
        .join(broadcast_if_small(asked, BROADCAST_REQUESTS), "number", "left_semi")
        .select(*[F.col(c).alias(f"_{c}") for c in _LINE_KEY])
        .distinct()
        .checkpoint()
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _LINE_KEY]
    return without_customers(parsed, requests).join(broadcast_if_small(concerned), same, "left_anti").select(*lines.columns)


def erase_customers(tables: dict[str, DataFrame], requests: DataFrame, root: str) -> DataFrame:
    """Write each table below `root` without the customers in `requests`; return the log.

    Each table has a `date`, by which it is written; tables with a `line` column are
    raw lines, the others have an `id`. The log holds, per table and date, the number of
    rows erased and kept. Raises if a written table still concerns a requested customer.
    """
    spark = requests.sparkSession
    requests = requests.select("id").distinct().checkpoint()
    logs = []
    for name, rows in tables.items():
        erase = lines_without_customers if "line" in rows.columns else without_customers
        folder = f"{root}/{name}"
        erase(rows, requests).hint("rebalance", "date").write.partitionBy("date").parquet(folder)
        kept = spark.read.schema(rows.schema).parquet(folder)
        if erase(kept, requests).count() != kept.count():
            raise AssertionError(f"{folder} still holds rows of customers to erase")
        counts = rows.groupBy("date").agg(F.count("*").alias("all")).join(
            kept.groupBy("date").agg(F.count("*").alias("kept")), "date", "left"
        )
        left = F.coalesce("kept", F.lit(0)).cast("long")
        logs.append(
            counts.select(F.lit(name).alias("table_name"), "date", (F.col("all") - left).alias("erased_rows"), left.alias("kept_rows"))
        )
    log = logs[0]
    for further in logs[1:]:
        log = log.unionByName(further)
    return log
