"""Stable placement of documents into numbered shards by jump consistent hashing.

A document's shard follows from its key and the number of shards alone: there is no ring or lookup table. When
a shard is appended, a document either stays or moves to the new shard, so only about one in ``shards + 1``
documents is rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text import text_of
from tessera.session import read_table

SHARDS = 24
SLOT_GROUPS = 256  # independent runs of slots per shard, so that no task numbers a whole shard


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (int, 0 to ``shards - 1``) of ``key``; equal keys, null included, share a shard.

    The hash proposes a growing series of shard numbers; the last one below ``shards`` is the answer. A larger
    number of shards only lengthens the series, which is why no key moves between old shards.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    top = float(1 << 31)

    def jump(state: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + F.lit(1)
        later = F.floor((state["next"] + F.lit(1)) * (F.lit(top) / draw)).cast("bigint")
        moved = F.struct(state["next"].alias("shard"), later.alias("next"))
        return F.when(state["next"] >= F.lit(shards), state).otherwise(moved)

    start = F.struct(F.lit(0).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(shards))
    return F.aggregate(steps, start, jump, lambda state: state["shard"].cast("int"))


def assign_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the UTF-8 length of the text plus eight bytes for the key; a null text has length 0 and the
    checksum of the empty text. ``slot`` numbers the documents of a shard from 0 without gaps. ``grown_shard``
    is the shard after one more has been appended. Repeated keys share a shard and take separate slots. Other
    columns of ``docs`` are ignored; an empty table gives an empty result.

    Slots are counted within groups of a shard and shifted by the sizes of the groups before, a table of at
    most ``shards * SLOT_GROUPS`` rows. Those sizes need the keys alone, so the texts are read once.
    """
    placed = docs.select(
        F.col(key),
        (F.octet_length(text_of(text)) + F.lit(8)).cast("bigint").alias("size"),
        F.crc32(text_of(text).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"),
        _slot_group(F.col(key)).alias("_group"),
    )
    sizes = (
        docs.select(jump_shard(F.col(key), shards).alias("_shard"), _slot_group(F.col(key)).alias("_part"))
        .groupBy("_shard", "_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    before = Window.partitionBy("_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("shard", "_group").orderBy(key)) - F.lit(1)
    return (
        placed.withColumn("_inside", inside)
        .join(F.broadcast(starts), (F.col("shard") == F.col("_shard")) & (F.col("_group") == F.col("_part")))
        .select(
            key,
            "size",
            "text_crc32",
            "law",
            "shard",
            (F.col("_start") + F.col("_inside")).cast("bigint").alias("slot"),
            "grown_shard",
        )
    )


def _slot_group(key: Column) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(SLOT_GROUPS)).cast("int")


def run_document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place all ``documents`` into 24 shards and say where each goes when a 25th is appended."""
    return assign_shards(read_table(spark, tables_dir, "documents"))
