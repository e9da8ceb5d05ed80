"""The plan catalog: validation, publication as a whole table, reading back.

A stored catalog is a folder of immutable versions, `<root>/v=NNNNNNNN/`.
Publishing writes the new version under a hidden staging name and renames
it into place, so readers see either the old or the new catalog, never a
mix. Reading takes the highest version. Publishing rows equal to the current
version writes nothing, so a repeated run changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.maps import canonical_map_json
from tidemark.schemas import CATALOG_SCHEMA
from tidemark.session import Files


class CatalogRejected(ValueError):
    """The catalog breaks a rule that enrichment depends on."""


def catalog_problems(catalog: DataFrame) -> dict[str, int]:
    """Counts of the problems that make a catalog unpublishable.

    `null_name`, `null_channels` and `duplicate_name` (rows beyond the first
    of an exactly repeated name; case, blanks and code points count). One
    aggregate job; only three numbers reach the driver.
    """
    per_name = catalog.groupBy("subscription").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("numberOfChannels").isNull().cast("long")).alias("null_channels"),
    )
    row = per_name.agg(
        F.sum(F.when(F.col("subscription").isNull(), F.col("n")).otherwise(0)).alias("null_name"),
        F.sum("null_channels").alias("null_channels"),
        F.sum(
            F.when(F.col("subscription").isNotNull() & (F.col("n") > 1), F.col("n") - 1).otherwise(0)
        ).alias("duplicate_name"),
    ).first()
    return {k: int(row[k] or 0) for k in ("null_name", "null_channels", "duplicate_name")}


def _versions(files: Files, root: str) -> list[str]:
    return [d for d in files.list_dirs(root) if d.startswith("v=")]


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The newest published catalog version, or a catalog kept as one plain Parquet folder."""
    files = Files(spark, root)
    versions = _versions(files, root)
    if not versions:
        if not files.has_files(root):
            raise FileNotFoundError(f"no catalog published under {root}")
        return spark.read.schema(CATALOG_SCHEMA).parquet(root)
    return spark.read.schema(CATALOG_SCHEMA).parquet(f"{root}/{versions[-1]}")


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    def image(df):
        return df.select("subscription", "numberOfChannels", canonical_map_json("extras").alias("extras"))

    return image(a).exceptAll(image(b)).isEmpty() and image(b).exceptAll(image(a)).isEmpty()


def publish_catalog(catalog: DataFrame, root: str) -> bool:
    """Validate and publish `catalog` as the whole stored catalog.

    Raises `CatalogRejected` (and writes nothing) when a name is null, a
    channel count is null or a name occurs twice. Returns False when the
    rows equal the current version and nothing was written.
    """
    spark = catalog.sparkSession
    problems = catalog_problems(catalog)
    if any(problems.values()):
        raise CatalogRejected(
            "catalog rejected: " + ", ".join(f"{k}={v}" for k, v in problems.items() if v)
        )
    files = Files(spark, root)
    versions = _versions(files, root)
    if versions and _same_rows(catalog, read_catalog(spark, root)):
        return False
    number = int(versions[-1][2:]) + 1 if versions else 1
    staging = f"{root}/_staging/{uuid.uuid4().hex[:12]}"
    catalog.select(
        F.col("subscription").cast("string"),
        F.col("numberOfChannels").cast("long"),
        F.col("extras"),
    ).write.mode("errorifexists").parquet(staging)
    files.rename(staging, f"{root}/v={number:08d}")
    return True
