"""Grouping operators: bounded value lists per key, and their inverse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index within its partition in the lower 33 bits


def group_values(df: DataFrame, key: str, value: str, max_list: int = 100_000) -> DataFrame:
    """(key, part, chunk, values): the non-null values of each key gathered into lists of bounded length.

    A key's values are listed per input partition and in chunks of at most ``max_list`` rows, so a key that
    holds a large share of all rows becomes many bounded lists instead of one list held by one task.
    Concatenating all lists of a key gives exactly its values.
    """
    index = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        df.select(key, value, F.spark_partition_id().alias("part"), F.floor(index / F.lit(max_list)).alias("chunk"))
        .groupBy(key, "part", "chunk")
        .agg(F.collect_list(value).alias("values"))
    )


def ungroup_values(grouped: DataFrame, key: str, value: str) -> DataFrame:
    """(key, value): one row per element of the lists made by ``group_values``."""
    return grouped.select(key, F.explode("values").alias(value))
