"""File sources and sinks.

Text is always read with an explicit ``\\n`` line separator: the default reader also ends lines at a lone
carriage return and drops the ``\\r`` of ``\\r\\n``, which would change the text of the lines.
"""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def worker_files(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder``, which has its scheme, and the path there, for tasks that read or write files."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", folder)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def read_text_lines(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """One row (``value string``) per line of the text files under ``path`` (nested folders included)."""
    df = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def read_byte_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``raw binary``) per ``\\n``-terminated line of the files under ``path``, bytes untouched.

    The text reader hands each line over as its raw bytes; casting to binary recovers them exactly, whatever
    the encoding of the file.
    """
    return read_text_lines(spark, path).select(F.col("value").cast("binary").alias("raw"))


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one line per row, the value of ``column`` as text, into the new folder ``path``.

    Fails, and leaves the existing folder unchanged, when ``path`` already exists.
    """
    df.select(F.col(column).cast("string")).write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_format(
    spark: SparkSession, fmt: str, path: str, schema: StructType | str | None = None, **options: str
) -> DataFrame:
    """Load ``path`` through the data source named ``fmt`` (json, parquet, orc, csv, text, ...)."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_format(df: DataFrame, fmt: str, path: str, mode: str = "errorifexists", **options: str) -> None:
    """Save ``df`` to ``path`` through the data source named ``fmt`` with the given save mode."""
    df.write.format(fmt).mode(mode).options(**options).save(path)
