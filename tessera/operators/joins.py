"""Join operators: flag-filtered anti joins, lookups, co-groups, and a size-checked broadcast.

Join strategy is left to the planner (with adaptive execution it switches to a broadcast when a side turns
out small at run time, and splits skewed partitions of sort-merge joins). ``bounded_broadcast`` forces a
broadcast only after checking the row count of the side against an explicit limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    Counting costs one small job; use it for dimension-sized sides only.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def drop_flagged(
    rows: DataFrame,
    row_key: Column,
    flags: DataFrame,
    flag_key: str,
    flag: str,
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Rows of ``rows`` whose key is not listed in ``flags`` with ``flag`` true; a null key is kept.

    A key listed several times is blocked when any entry is true; false and null entries block nothing. The
    blocked keys are de-duplicated before the join, so the join side holds one row per blocked key.
    """
    blocked = flags.where(F.col(flag) == F.lit(True)).select(F.col(flag_key).alias("_blocked")).distinct()
    blocked = bounded_broadcast(blocked, max_broadcast_rows)
    return rows.join(blocked, row_key == F.col("_blocked"), "left_anti")


def lookup(
    rows: DataFrame,
    row_key: Column,
    table: DataFrame,
    table_key: str,
    columns: Sequence[str],
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """``rows`` plus ``columns`` from the ``table`` row whose key equals ``row_key``; null when none.

    ``table`` must have unique keys (one match at most per row).
    """
    side = table.select(F.col(table_key).alias("_lookup_key"), *columns)
    side = bounded_broadcast(side, max_broadcast_rows)
    return rows.join(side, row_key == F.col("_lookup_key"), "left").drop("_lookup_key")


def cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: str,
    right_value: str,
    left_name: str,
    right_name: str,
) -> DataFrame:
    """(key, left list, right list) for every key found on either side; lists sorted, never null.

    Both sides are stacked and grouped once, so there is a single shuffle and no join fan-out. Values are
    aggregated per key before the shuffle, and null values are left out of the lists.
    """
    left_type, right_type = left.schema[left_value].dataType, right.schema[right_value].dataType
    stacked = left.select(
        F.col(key), F.col(left_value).alias("_l"), F.lit(None).cast(right_type).alias("_r")
    ).unionByName(
        right.select(F.col(key), F.lit(None).cast(left_type).alias("_l"), F.col(right_value).alias("_r"))
    )
    return stacked.groupBy(key).agg(
        F.sort_array(F.collect_list("_l")).alias(left_name),
        F.sort_array(F.collect_list("_r")).alias(right_name),
    )


def semi_join(rows: DataFrame, row_key: Column, other: DataFrame, other_key: str) -> DataFrame:
    """Rows of ``rows`` whose key occurs in ``other``; each row at most once, whatever the number of matches.

    The keys of ``other`` are de-duplicated first; the planner picks broadcast or shuffled execution.
    """
    keys = other.select(F.col(other_key).alias("_semi_key")).distinct()
    return rows.join(keys, row_key == F.col("_semi_key"), "left_semi")
