"""The journal as JSON-lines day folders (`<root>/date=YYYY-MM-DD/*.json`).

Reading applies the fixed journal schema and takes `date` from the folder
name, so a day is pruned by partition filters and never inferred. Writing
replaces only the days present in the input (dynamic partition overwrite)
and leaves the other days as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import JOURNAL_FIELDS, JOURNAL_SCHEMA
from tidemark.session import Files


def read_journal(spark: SparkSession, root: str) -> DataFrame:
    """All days of a journal folder; an absent folder reads as no rows."""
    if not Files(spark, root).exists(root):
        return spark.createDataFrame([], JOURNAL_SCHEMA)
    return spark.read.schema(JOURNAL_SCHEMA).option("dateFormat", "yyyy-MM-dd").json(root)


def write_journal(journal: DataFrame, root: str, order_within_id: list[str] | None = None) -> None:
    """Write rows as JSON lines, one folder per `date`, lines sorted by id.

    Rows are range-partitioned on (date, id[, order_within_id...]) and
    sorted inside each task, so every output file of a day holds an id range
    and the files of a day, read in name order, list ids ascending with null
    ids first. Passing tie columns (for instance arrival time and line
    number) lets a customer with a very large share of a day's lines spread
    over several tasks instead of one.

    Days present in `journal` are replaced; other days are untouched. Nulls
    are left out of the lines and read back as null; dates are written as
    `YYYY-MM-DD`.
    """
    order_within_id = order_within_id or []
    sort_cols = ["date", F.col("id").asc_nulls_first()] + [F.col(c) for c in order_within_id]
    (
        journal.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(*JOURNAL_FIELDS, "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("dateFormat", "yyyy-MM-dd")
        .partitionBy("date")
        .json(root)
    )
