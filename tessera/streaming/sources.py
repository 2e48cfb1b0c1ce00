"""Streaming sources: new files in a folder, message-queue topics, network text connections."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A file source skips files much older than the newest it has seen; no arrival may be lost to that.
KEEP_OLD_FILES = {"maxFileAge": "36500d"}


def text_file_lines(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """(value, arrived_at, file_path): lines of text files as they appear in ``folder``.

    ``arrived_at`` is the file's modification time, so all lines of a file arrive together. Files are taken
    in modification-time order, late and old ones included. ``options`` go to the file source.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").options(**KEEP_OLD_FILES | (options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(folder)
    return lines.select(
        "value",
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_path").alias("file_path"),
    )


def appeared_since(lines: DataFrame, start: datetime | Column) -> DataFrame:
    """Only the lines of files that appeared at or after ``start``; files already present are skipped.

    The condition is on a per-file metadata field, so whole files are pruned from each batch's scan.
    """
    bound = start if isinstance(start, Column) else F.lit(start).cast("timestamp")
    return lines.where(F.col("arrived_at") >= bound)


def row_files(
    spark: SparkSession,
    folder: str,
    schema: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of data files (``fmt``, with the given schema) as they appear in ``folder``."""
    reader = spark.readStream.format(fmt).schema(schema).options(**KEEP_OLD_FILES | (options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def kafka_messages(
    spark: SparkSession,
    brokers: str,
    topics: Sequence[str],
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Raw messages of the Kafka ``topics`` at ``brokers`` (needs the Spark Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def message_lines(messages: DataFrame) -> DataFrame:
    """(value, arrived_at): message values decoded as UTF-8 text, with the message timestamp."""
    return messages.select(F.col("value").cast("string").alias("value"), F.col("timestamp").alias("arrived_at"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """(value, arrived_at): lines received on a text connection to ``host:port``, with their arrival time."""
    lines = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", str(port))
        .option("includeTimestamp", "true")
        .load()
    )
    return lines.select("value", F.col("timestamp").alias("arrived_at"))
