"""Join helpers that keep hot keys and null keys from landing in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def left_join_spreading_null_keys(
    big: DataFrame, small: DataFrame, key: str, small_cols: Sequence[str], spread_by: str, buckets: int = 1024
) -> DataFrame:
    """Left join on ``key`` where null keys are spread instead of gathered.

    A shuffle sends every null key to one partition, so a table with many unidentified rows would
    pile them into one task. Null keys never match, so they are replaced for the join by negative
    values derived from ``spread_by`` (assumed: real keys are never negative), which match nothing
    and hash to ``buckets`` different partitions, in a single pass over ``big``.
    """
    join_key = F.coalesce(
        F.col(key), -F.lit(1) - F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))
    ).alias("_join_key")
    right = small.select(F.col(key).alias("_join_key"), *small_cols)
    joined = big.select("*", join_key).join(right, "_join_key", "left")
    return joined.select(*big.columns, *small_cols)
