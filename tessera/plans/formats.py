"""Storage round trips: several file formats, named catalog tables, and GBK-encoded byte lines.

Each ``run_*`` function loads the job's input tables from a folder of Parquet files (``<name>.parquet``) and
returns the job's result for them.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.charset import decode_lines
from tessera.session import full_path, new_folder, read_table
from tessera.sources.catalog import EXACT_TEXT, save_as_table
from tessera.sources.files import read_byte_lines, read_format, worker_files, write_format

# Formats written and read back by ``format_round_trip``, with the options each needs.
ROUND_TRIP_FORMATS = {
    "json": {},
    "parquet": {},
    "orc": {},
    "csv": {"header": "true", **EXACT_TEXT},
}

_CATALOG_COLUMNS = "ad_id, advertiser, category, bid_cents, active"

# Reference SQL (DuckDB, view ad_catalog): the catalog once per format.
FORMAT_ROUND_TRIP_SQL = f"""
SELECT f.format, {_CATALOG_COLUMNS} FROM ad_catalog, (VALUES ('json'), ('parquet'), ('orc'), ('csv')) f(format)
"""

# Reference SQL: the catalog as stored.
CATALOG_TABLE_ROUND_TRIP_SQL = f"SELECT {_CATALOG_COLUMNS} FROM ad_catalog"


def format_round_trip(df: DataFrame, folder: str, formats: dict[str, dict] = ROUND_TRIP_FORMATS) -> DataFrame:
    """Write ``df`` once per format into ``folder/<format>``, read each back by format name with ``df``'s
    column types, and stack the results with a leading ``format`` column."""
    spark = df.sparkSession
    parts = []
    for fmt, options in formats.items():
        path = f"{folder}/{fmt}"
        write_format(df, fmt, path, "errorifexists", **options)
        back = read_format(spark, fmt, path, df.schema, **options)
        parts.append(back.select(F.lit(fmt).alias("format"), *df.columns))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def table_round_trip(df: DataFrame, table: str, fmt: str = "parquet") -> DataFrame:
    """Save ``df`` as the catalog table ``table`` (replacing any old one) and read it back by name with SQL."""
    name = save_as_table(df, table, fmt=fmt, mode="overwrite")
    return df.sparkSession.sql(f"SELECT * FROM {name}")


def decoded_lines(lines: DataFrame, key: str = "line_id", raw: str = "raw", charset: str = "gbk") -> DataFrame:
    """(key, text): every byte line decoded from ``charset``."""
    return lines.select(key, decode_lines(lines.sparkSession, raw, charset).alias("text"))


def read_charset_files(spark: SparkSession, path: str, charset: str = "gbk") -> DataFrame:
    """(text): the lines of the ``charset``-encoded text files under ``path``, read as bytes, then decoded."""
    return read_byte_lines(spark, path).select(decode_lines(spark, "raw", charset).alias("text"))


def read_numbered_charset_files(spark: SparkSession, path: str, charset: str = "gbk") -> DataFrame:
    """(line_id, text): lines of the form ``number<tab>text`` of ``charset``-encoded files, read as bytes, then decoded.

    Large files are read in parallel from line end to line end, as no character of a charset such as GBK holds that byte.
    """
    lines = read_byte_lines(spark, path)
    number = F.substring_index(F.col("raw").cast("string"), "\t", 1)
    text = F.col("raw").substr(F.octet_length(number) + F.lit(2), F.octet_length("raw"))
    return lines.select(number.cast("bigint").alias("line_id"), decode_lines(spark, text, charset).alias("text"))


def convert_charset_files(spark: SparkSession, source: str, target: str, charset: str = "gbk") -> DataFrame:
    """Write every file of the folder ``source`` as UTF-8 under the same name into ``target``.

    Returns (file_name, lines, damaged_lines): a line is damaged if some of its bytes are no characters, which become
    U+FFFD. Tasks stream their files line by line; each is written under another name first, so that a task that runs
    again leaves one whole file. A carriage return at the end of a line goes, and the last line gets a line feed. Empty
    files are left out.
    """
    target = full_path(spark, target)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, name = worker_files(path)
                out_files, folder = worker_files(target)
                out_files.create_dir(folder, recursive=True)
                own, part = f"{folder}/{name.rsplit('/', 1)[-1]}", f"{folder}/_{uuid.uuid4().hex}"
                lines = damaged = 0
                with io.BufferedReader(files.open_input_file(name)) as rows, out_files.open_output_stream(part, buffer_size=1 << 20) as out:
                    for raw in rows:
                        raw = raw.removesuffix(b"\n").removesuffix(b"\r")
                        text = raw.decode(charset, "replace")
                        lines, damaged = lines + 1, damaged + ("\ufffd" in text)
                        out.write(text.encode() + b"\n")
                out_files.move(part, own)
                row = {"file_name": [own.rsplit("/", 1)[-1]], "lines": [lines], "damaged_lines": [damaged]}
                yield pa.RecordBatch.from_pydict(row)

    paths = spark.read.format("binaryFile").load(source).select("path")
    return paths.mapInArrow(convert, "file_name string, lines bigint, damaged_lines bigint")


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_catalog").select("ad_id", "advertiser", "category", "bid_cents", "active")


def run_format_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return format_round_trip(_catalog(spark, tables_dir), new_folder(spark, "formats"))


def run_catalog_table_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_round_trip(_catalog(spark, tables_dir), "ad_catalog")
