"""Row-level operators: sampling, bounded fetch to the caller, and per-partition export."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import full_path
from tessera.sources.files import worker_files


def stored_row() -> list[Column]:
    """Columns that identify a row of Parquet files: the file's name and the row's number in it."""
    return [F.col("_metadata.file_name"), F.col("_metadata.row_index")]


def _draw(seed: int, identity: Sequence[Column] | None) -> Column:
    """A number that looks random, the same for a row in every run and however the files are split."""
    return F.xxhash64(F.lit(seed), *(identity or stored_row()))


def sample_fraction(df: DataFrame, fraction: float, seed: int, identity: Sequence[Column] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The same seed over the same rows gives the same sample. ``identity`` tells rows apart; by default they are those
    of Parquet files, which ``df`` must then read directly.
    """
    share = F.shiftrightunsigned(_draw(seed, identity), 11) / F.lit(float(1 << 53))
    return df.where(share < F.lit(fraction))


def sample_n(df: DataFrame, n: int, seed: int, identity: Sequence[Column] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows drawn uniformly without replacement.

    Every row gets a seeded number (see ``sample_fraction``) and the ``n`` smallest are kept; the planner keeps only
    n rows per partition before merging, so the input is never sorted as a whole.
    """
    return df.withColumn("_draw", _draw(seed, identity)).orderBy("_draw").limit(n).select(*df.columns)


def fetch_rows(df: DataFrame, max_rows: int | None = None) -> list:
    """All rows of ``df`` delivered to the calling program, one partition at a time.

    With ``max_rows`` a larger result is refused.
    """
    rows = list((df if max_rows is None else df.limit(max_rows + 1)).toLocalIterator())
    if max_rows is not None and len(rows) > max_rows:
        raise ValueError(f"result has more than {max_rows} rows; write it to storage instead of fetching it")
    return rows


def rewrite_as_files(df: DataFrame, n: int, folder: str) -> DataFrame:
    """Write ``df`` as ``n`` Parquet files of about equal size into the new ``folder``; (file_no, n_rows) per file.

    The counts come from the files themselves. A file that would be empty is reported with 0 rows.
    """
    redistribute(df, n).write.parquet(folder)
    spark = df.sparkSession
    sizes = spark.read.parquet(folder).groupBy(F.col("_metadata.file_name").alias("_file")).agg(F.count(F.lit(1)).alias("n_rows"))
    # At most n rows are numbered.
    numbered = sizes.select((F.row_number().over(Window.orderBy("_file")) - F.lit(1)).alias("file_no"), "n_rows")
    every = spark.range(n).select(F.col("id").cast("int").alias("file_no"))
    return every.join(numbered, "file_no", "left").na.fill(0, ["n_rows"])


def export_partitions_tsv(df: DataFrame, key: str, text: str, folder: str) -> int:
    """Every partition writes its rows to its own file ``part-NNNNN.tsv`` in ``folder``: key, a tab, text.

    A line feed is written as ``\\n``, a backslash as two, and null as ``\\N``.

    The workers write directly (through the Arrow file-system layer, so any shared file system works). A
    retried or speculative task rewrites the same file name through a temporary file, so no row is written
    twice. Returns the number of rows written.
    """

    def escaped(value: object) -> str:
        return "\\N" if value is None else str(value).replace("\\", "\\\\").replace("\n", "\\n")

    folder = full_path(df.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        filesystem, base = worker_files(folder)
        filesystem.create_dir(base, recursive=True)
        final = f"{base}/part-{part:05d}.tsv"
        temp = f"{base}/_tmp-{part:05d}-{uuid.uuid4().hex}"
        written = 0
        with filesystem.open_output_stream(temp) as out:
            for batch in batches:
                keys = batch.column(0).to_pylist()
                texts = batch.column(1).to_pylist()
                out.write("".join(f"{escaped(k)}\t{escaped(t)}\n" for k, t in zip(keys, texts)).encode("utf-8"))
                written += batch.num_rows
        filesystem.move(temp, final)
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([written], pa.int64())], names=["part", "rows"]
        )

    summary = df.select(key, text).mapInArrow(write, "part int, rows bigint")
    return summary.agg(F.sum("rows")).first()[0] or 0


def read_tsv_export(spark: SparkSession, folder: str, key: str, text: str) -> DataFrame:
    """Read files written by ``export_partitions_tsv`` back as (key bigint, text string)."""
    lines = spark.read.option("lineSep", "\n").text(f"{folder}/part-*.tsv")
    value = F.col("value")
    written = value.substr(F.instr(value, "\t") + 1, F.length(value))
    parts = F.transform(F.split(written, r"\\\\"), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n")))
    return lines.select(
        F.substring_index(value, "\t", 1).try_cast("bigint").alias(key),
        F.when(written != F.lit("\\N"), F.array_join(parts, "\\")).alias(text),
    )


def keep_listed(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose ``column`` is one of ``values`` (a literal list; an empty list keeps nothing).

    The values are bound as literals, never pasted into SQL text, so quotes in them are harmless.
    """
    if not values:
        return df.limit(0)
    return df.where(F.col(column).isin(list(values)))


def tag_partition(df: DataFrame, name: str = "partition") -> DataFrame:
    """``df`` plus the number of the partition that holds each row."""
    return df.withColumn(name, F.spark_partition_id())


def merge_partitions(df: DataFrame, n: int) -> DataFrame:
    """The same rows in at most ``n`` partitions, merged without a shuffle."""
    return df.coalesce(n)


def redistribute(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """The same rows spread over ``n`` partitions by a shuffle (round robin, or by ``keys`` when given)."""
    return df.repartition(n, *keys) if keys else df.repartition(n)
