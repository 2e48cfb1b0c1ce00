"""Batch-id partitioned sinks for ``foreachBatch`` and readers of their final content."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Store one micro-batch's output in ``folder/batch_id=N``, replacing what an earlier attempt wrote."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def show_rows(rows: DataFrame, count: int, batch_id: int, show: Callable[[str], None] = print) -> None:
    """Pass the first ``count`` rows of a batch to ``show``, one line each; by default they are printed."""
    for row in rows.limit(count).collect():
        show(f"batch {batch_id}: {row}")


def batch_writer(
    folder: str,
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
    preview_rows: int = 0,
    show: Callable[[str], None] = print,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: optional per-batch ``transform``, a short preview, then store.

    ``folder`` belongs to one checkpoint: batch numbers start again with a new one. With a preview the batch is
    kept while it is written, so it is computed once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        if preview_rows:
            out = out.persist()
            show_rows(out, preview_rows, batch_id, show)
        write_batch(out, folder, batch_id)
        if preview_rows:
            out.unpersist()

    return handle


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, however long it takes, then stop; offsets are kept in ``checkpoint``.

    A later call with the same checkpoint resumes after the last committed batch. A failure of the query is raised.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()


def start_every(writer: DataStreamWriter, checkpoint: str, every: str = "5 seconds") -> StreamingQuery:
    """Start a long-running query that triggers every ``every`` (for sources that never end, such as sockets
    or message queues); state and offsets are kept in ``checkpoint``."""
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


def stop_when_idle(query: StreamingQuery, poll_s: float = 0.2) -> None:
    """Stop ``query`` in an orderly way: wait until no trigger is running, then stop it.

    A batch that was in progress is finished and committed first, so a restart from the checkpoint neither
    repeats nor loses input.
    """
    while query.isActive and query.status.get("isTriggerActive"):
        time.sleep(poll_s)
    query.stop()


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Everything stored by ``batch_writer`` in ``folder`` (with its ``batch_id`` column)."""
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(folder)


def read_latest_per_key(spark: SparkSession, folder: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """For update-mode output: per key, the row of the latest batch that emitted it."""
    rows = read_batches(spark, folder, schema)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    )
    order = [c for c in rows.columns if c != "batch_id"]
    return latest.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in order])
