"""Ordering operators: global positions, top-k, and per-group top-k and positions.

Positions over a whole table are computed without funnelling rows into one task: the table is range-sorted
across all partitions, each row gets its index inside its partition from ``monotonically_increasing_id`` (the
upper bits hold the partition number, the lower bits the row index), and a tiny table of per-partition row
counts (one row per partition) gives each partition its starting offset. The sorted rows are checkpointed to
the shared folder first, so the counts and the indexes come from the very same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import bounded_broadcast
from tessera.session import shared_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the lower 33 bits


def with_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Add ``name`` = 1-based position of each row in the total order ``order`` (bigint, no gaps).

    Rows that tie on ``order`` take consecutive positions in an unspecified order. A row id is added as the
    last sort key, so even a key value shared by a large share of the rows is split across range partitions.
    """
    shared_root(df.sparkSession)  # makes sure a checkpoint folder is set
    mid = F.monotonically_increasing_id()
    sorted_rows = (
        df.withColumn("_tie", mid)
        .orderBy(*order, F.col("_tie"))
        .drop("_tie")
        .withColumn("_part", F.shiftright(mid, _ROW_BITS))
        .withColumn("_index", mid.bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
        .checkpoint(eager=True)
    )
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a single-task running sum is the right size here.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_index") + F.lit(1))
        .drop("_part", "_index", "_offset")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with their 1-based rank.

    Planned as a partial top-k in every partition followed by one merge of at most k rows per partition, so the
    input is never sorted as a whole.
    """
    head = df.orderBy(*order).limit(k)
    # At most k rows remain, all in one partition, so a global window costs nothing.
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def group_top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """Per group of ``keys``, the first ``k`` rows in ``order`` with their rank within the group.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle, so a group holding a
    large share of the rows sends at most k rows per partition across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(k))


def with_group_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "pos"
) -> DataFrame:
    """Add ``name`` = 1-based position of each row inside its group of ``keys`` in ``order``; no limit.

    A window partitioned by the keys would put a large group into a single task. Instead the rows get a global
    position in (keys, order) -- spread over all partitions even within one group -- and each group's first
    position is subtracted. The per-group table, one row per group, is broadcast while it is small.
    """
    key_order = [F.col(k).asc_nulls_first() for k in keys]
    ranked = with_position(df, [*key_order, *order], "_gpos")
    renamed = {k: f"_key{i}" for i, k in enumerate(keys)}
    starts = ranked.groupBy(*keys).agg(F.min("_gpos").alias("_start"))
    starts = starts.select(*[F.col(k).alias(v) for k, v in renamed.items()], "_start")
    cond = [F.col(k).eqNullSafe(F.col(v)) for k, v in renamed.items()]
    return (
        ranked.join(bounded_broadcast(starts, 1_000_000), cond)
        .withColumn(name, F.col("_gpos") - F.col("_start") + F.lit(1))
        .select(*df.columns, name)
    )
