"""Catalog tables: a job database in the shared folder, delimited tables, loading, truncating, inserting.

Tables live in a database whose location is inside the session's shared folder, so their files are visible
to every executor and managed tables can be truncated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tessera.session import shared_root

DEFAULT_DATABASE = "tessera_jobs"

# Options that keep text exactly as stored: no trimming, doubled quotes, a null that no text equals, and rows that end
# with a record separator, so that a value may hold line breaks and files can still be split.
EXACT_TEXT = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "nullValue": "\u0001",
    "lineSep": "\u001e",
}


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> str:
    """Create ``database`` (located in the shared folder) when missing; returns its name."""
    location = f"{shared_root(spark)}/warehouse/{spark.sparkContext.applicationId}/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    return database


def recreate_delimited_table(
    spark: SparkSession, table: str, ddl_columns: str, sep: str = ",", database: str = DEFAULT_DATABASE
) -> str:
    """Drop ``table`` if it exists and create it empty as a ``sep``-delimited text table; returns its full name."""
    name = f"`{ensure_database(spark, database)}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    options = ", ".join(f"'{k}' '{v}'" for k, v in {"sep": sep, **EXACT_TEXT}.items())
    spark.sql(f"CREATE TABLE {name} ({ddl_columns}) USING csv OPTIONS ({options})")
    return name


def recreate_table(
    spark: SparkSession, table: str, ddl_columns: str, fmt: str = "parquet", database: str = DEFAULT_DATABASE
) -> str:
    """Drop ``table`` if it exists and create it empty in format ``fmt``; returns its full name."""
    name = f"`{ensure_database(spark, database)}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl_columns}) USING {fmt}")
    return name


def load_delimited_file(spark: SparkSession, path: str, table: str, sep: str = ",") -> None:
    """Append the rows of the delimited file(s) at ``path`` to ``table``, typed by the table's schema."""
    schema = spark.table(table).schema
    rows = spark.read.schema(schema).options(sep=sep, **EXACT_TEXT).csv(path)
    rows.write.insertInto(table)


def write_delimited_file(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as a ``sep``-delimited file set without a header, text kept exactly."""
    df.write.mode("errorifexists").options(sep=sep, **EXACT_TEXT).csv(path)


def save_as_table(
    df: DataFrame,
    table: str,
    fmt: str = "parquet",
    database: str = DEFAULT_DATABASE,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> str:
    """Save ``df`` as a managed catalog table in format ``fmt`` (replacing it by default); returns its name."""
    name = f"`{ensure_database(df.sparkSession, database)}`.`{table}`"
    df.write.format(fmt).mode(mode).partitionBy(*partition_by).saveAsTable(name)
    return name


def save_bucketed(
    df: DataFrame, table: str, buckets: int, keys: Sequence[str], database: str = DEFAULT_DATABASE
) -> str:
    """Save ``df`` as a managed Parquet table, dealt into ``buckets`` and sorted by ``keys``; returns its name.

    Tables with the same buckets and keys are joined on the keys without a shuffle.
    """
    name = f"`{ensure_database(df.sparkSession, database)}`.`{table}`"
    df.write.mode("overwrite").bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name)
    return name


def create_table(spark: SparkSession, table: str, ddl_columns: str, fmt: str = "parquet",
                 database: str = DEFAULT_DATABASE) -> str:
    """Create an empty managed table when it does not exist; returns its full name."""
    name = f"`{ensure_database(spark, database)}`.`{table}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl_columns}) USING {fmt}")
    return name


def truncate(spark: SparkSession, table: str) -> None:
    """Remove every row of ``table``, keeping its schema."""
    spark.sql(f"TRUNCATE TABLE {table}")


def insert_by_position(df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table`` matching columns by position, casting to the table's column types."""
    df.write.insertInto(table)


def insert_from_query(spark: SparkSession, table: str, query: str) -> None:
    """Append the result of the SQL ``query`` to ``table``."""
    spark.sql(f"INSERT INTO {table} {query}")
