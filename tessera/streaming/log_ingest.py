"""Loading a live application log into a table of events and a table of everything else, with an account of every row.

A message that arrives again is an exact copy, however much later, so its copies are of one day. Each batch is compared
with the ids stored for the days it touches, not with the whole table, and no ids are held in memory between batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.times import utc_day
from tessera.session import file_exists
from tessera.streaming.sinks import run_to_end
from tessera.streaming.totals import RunningTable

_STAMP = r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) ([A-Z]+) "
_ROWS = "day date, log_id bigint, received_at timestamp, host string, event_time timestamp, level string, line string"
_ACCOUNT = "day date, received bigint, resent bigint, stored bigint, rejected bigint, errors bigint"


def parsed(logs: DataFrame) -> DataFrame:
    """(log_id, received_at, host, event_time, level, line); time and level are null where the line is no event."""
    stamp = F.nullif(F.regexp_extract("line", _STAMP, 1), F.lit(""))
    time: Column = F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss.SSSX"))
    rows = logs.select("log_id", "received_at", "host", time.alias("event_time"), "line")
    level = F.when(F.col("event_time").isNotNull(), F.regexp_extract("line", _STAMP, 2))
    return rows.withColumn("level", level)


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    if not file_exists(spark, folder):
        return spark.createDataFrame([], f"{_ROWS}, batch_id bigint")
    return spark.read.schema(f"{_ROWS}, batch_id bigint").parquet(folder)


def log_events_in(spark: SparkSession, sink: str) -> DataFrame:
    """(day, log_id, received_at, host, event_time, level, line): the events stored so far, by UTC day of the event."""
    return _stored(spark, f"{sink}/events").drop("batch_id")


def log_rejects_in(spark: SparkSession, sink: str) -> DataFrame:
    """(day, log_id, received_at, host, line): all other messages stored so far, by UTC day of arrival."""
    return _stored(spark, f"{sink}/rejects").drop("batch_id", "event_time", "level")


def ingest_logs(logs: DataFrame, sink: str, checkpoint: str, report: Callable[[str], None] = print) -> DataFrame:
    """(day, received, resent, stored, rejected, errors): what became of the rows received on each UTC day.

    ``received`` rows are ``resent`` copies of earlier ones, ``stored`` events, or ``rejected`` other messages; ``errors``
    are the events of level ERROR. Rows and errors of each batch are passed to ``report``, counted while the batch is
    read. A batch that is repeated after a failure replaces what it wrote before.
    """
    spark = logs.sparkSession
    account = RunningTable(spark, f"{checkpoint}/account", _ACCOUNT, ["day"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen, is_event = Observation(), F.col("event_time").isNotNull()
        counted = parsed(batch).observe(
            seen, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("level") == F.lit("ERROR")).alias("errors")
        )
        day = F.when(is_event, utc_day("event_time")).otherwise(utc_day("received_at"))
        fields = F.struct("day", "received_at", "host", "event_time", "level", "line")
        once = counted.withColumn("day", day).groupBy("log_id")
        once = once.agg(F.count(F.lit(1)).alias("_copies"), F.any_value(fields).alias("_row"))
        once = once.select("log_id", "_copies", "_row.*").persist()
        try:
            # A batch touches few days; their list lets the scan skip the folders of all others.
            days = [r.day for r in once.select("day").distinct().collect()]
            report(f"batch {batch_id}: {seen.get['rows']} rows, {seen.get['errors']} errors")
            earlier = _stored(spark, f"{sink}/events").unionByName(_stored(spark, f"{sink}/rejects"))
            earlier = earlier.where(F.col("day").isin(days) & (F.col("batch_id") < F.lit(batch_id)))
            known = earlier.select("log_id", F.lit(True).alias("_known")).distinct()
            rows = once.join(known, "log_id", "left").withColumn("_new", F.col("_known").isNull())
            for name, kind in (("events", is_event), ("rejects", ~is_event)):
                new = rows.where(F.col("_new") & kind).drop("_copies", "_known", "_new")
                new.write.mode("overwrite").partitionBy("day").parquet(f"{sink}/{name}/batch_id={batch_id}")
            account.add(
                rows.groupBy(utc_day("received_at").alias("day")).agg(
                    F.sum("_copies").alias("received"),
                    F.sum(F.col("_copies") - F.col("_new").cast("int")).alias("resent"),
                    F.count_if(F.col("_new") & is_event).alias("stored"),
                    F.count_if(F.col("_new") & ~is_event).alias("rejected"),
                    F.count_if(F.col("_new") & (F.col("level") == F.lit("ERROR"))).alias("errors"),
                ),
                batch_id,
            )
        finally:
            once.unpersist()

    run_to_end(logs.writeStream.foreachBatch(handle), checkpoint)
    return account.read()
