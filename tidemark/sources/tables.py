"""Access to a folder of Parquet tables, one `<name>.parquet` per table.

Reads are lazy and schema-on-footer; column pruning and filter pushdown reach
the Parquet scan because every job selects and filters declaratively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """The journal tables of one folder.

    - `registers`: the typed change journal, one row per journal line, with
      its arrival time `loaded_at` and `line_no` inside the file.
    - `register_lines`: raw journal lines as delivered, before parsing.
    - `subscriptions`: the plan catalog.
    - `snapshots`: stored current-state snapshots with their `date` label.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def registers(self) -> DataFrame:
        return self.table("registers")

    def register_lines(self) -> DataFrame:
        return self.table("register_lines")

    def subscriptions(self) -> DataFrame:
        return self.table("subscriptions")

    def snapshots(self) -> DataFrame:
        return self.table("snapshots")
