"""Joins that stay balanced when one key holds a large share of the rows.

Heavy keys are found in one pass of frequent-items counting over the key
column; there can be at most about 1 / min_share of them, so the list is
small by construction. Rows of
a heavy key on the large side are spread over `salts` buckets by a hash of
their own columns, and the matching rows on the other side are replicated
once per bucket. Other keys keep bucket 0 and join as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 32
DEFAULT_MIN_SHARE = 0.01


def heavy_keys(df: DataFrame, key: str, min_share: float = DEFAULT_MIN_SHARE) -> list:
    """Non-null values of `key` that may hold at least `min_share` of the rows.

    One distributed pass of Spark's frequent-items counting: every key above
    the share is returned (a few below it may be too, which only salts them
    needlessly), and there are at most about 1 / min_share of them.
    """
    row = df.select(key).stat.freqItems([key], support=min_share).first()
    return [v for v in (row[0] if row is not None else []) if v is not None]


def salted_join(
    large: DataFrame,
    small: DataFrame,
    condition_keys: list[tuple[str, str]],
    skew_key: tuple[str, str],
    spread_by: list[str],
    how: str = "inner",
    salts: int = DEFAULT_SALTS,
    min_share: float = DEFAULT_MIN_SHARE,
) -> DataFrame:
    """Equi-join `large` to `small` on `condition_keys`, salting heavy values of
    `skew_key` (a (large column, small column) pair).

    `spread_by` are columns of `large` whose hash spreads a heavy key's rows
    over the buckets. `how` is `inner` or `left` (the large side is kept).
    """
    large_key, small_key = skew_key
    hot = heavy_keys(large, large_key, min_share)
    if not hot:
        cond = _condition(condition_keys)
        return large.join(small, cond, how)
    is_hot_large = F.col(large_key).isin(hot)
    is_hot_small = F.col(small_key).isin(hot)
    salted_large = large.withColumn(
        "_salt", F.when(is_hot_large, F.pmod(F.xxhash64(*spread_by), F.lit(salts))).otherwise(F.lit(0))
    )
    replicas = F.when(is_hot_small, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_small = small.withColumn("_salt_r", F.explode(replicas))
    cond = _condition(condition_keys) & (F.col("_salt") == F.col("_salt_r"))
    return salted_large.join(salted_small, cond, how).drop("_salt", "_salt_r")


def _condition(pairs: list[tuple[str, str]]) -> Column:
    cond = None
    for left, right in pairs:
        c = F.col(left) == F.col(right)
        cond = c if cond is None else cond & c
    return cond
