"""Structured views of the application log: requests per endpoint, and events with their stack traces.

A log row that was shipped again is an exact copy and counts once.

Each ``run_*`` function loads the job's input tables from a folder of Parquet files (``<name>.parquet``) and
returns the job's result for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.records import SCORE_PARSE_OPTIONS, integer_score
from tessera.functions.times import utc_day
from tessera.session import new_folder, read_table
from tessera.sources.catalog import save_as_table

# TIME LEVEL [THREAD] LOGGER - MESSAGE
EVENT = (
    r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) ([A-Z]+) \[([^\]]*)\] (\S+) - (.*)\z"
)

# Reference SQL (DuckDB, view app_log_lines): events with the lines that follow them.
LOG_EVENTS_SQL = rf"""
WITH l AS (SELECT DISTINCT log_id, host, file_name, line FROM app_log_lines),
     e AS (SELECT *, CASE WHEN try_strptime(regexp_extract(line, '{EVENT}', 1), '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL
                          THEN log_id END AS own FROM l),
     p AS (SELECT *, max(own) OVER (PARTITION BY host, file_name ORDER BY log_id) AS event_id FROM e)
SELECT event_id AS log_id, any_value(host) AS host,
       max(try_strptime(regexp_extract(line, '{EVENT}', 1), '%Y-%m-%d %H:%M:%S.%g')) FILTER (own IS NOT NULL) AS event_time,
       max(regexp_extract(line, '{EVENT}', 2)) FILTER (own IS NOT NULL) AS level,
       max(regexp_extract(line, '{EVENT}', 3)) FILTER (own IS NOT NULL) AS thread,
       max(regexp_extract(line, '{EVENT}', 4)) FILTER (own IS NOT NULL) AS logger,
       string_agg(CASE WHEN own IS NULL THEN line ELSE regexp_extract(line, '{EVENT}', 5) END, chr(10) ORDER BY log_id)
         AS message
FROM p WHERE event_id IS NOT NULL GROUP BY event_id
"""

BLOCK = 100_000  # consecutive log ids that one task puts in order


def requests(lines: DataFrame) -> DataFrame:
    """(log_id, endpoint, day, code, cost_ms) of each request: a line with a JSON object that has a text ``uri``.

    The object starts right after the first " - "; what follows it is ignored, and a repeated key takes its last
    value. Numbers in the path are replaced by ``{id}``. ``code`` is null unless it is a text, ``cost_ms`` unless it is
    a whole number.
    """
    at = F.instr("line", " - ")
    payload = F.when(at > F.lit(0), F.substr("line", at + F.lit(3)))
    parsed = F.from_json("payload", "uri variant, code variant, costMs variant, _corrupt_record string", SCORE_PARSE_OPTIONS)
    found = (
        lines.select("log_id", utc_day("received_at").alias("day"), payload.alias("payload"))
        .where(F.col("payload").startswith("{"))
        .select("log_id", "day", parsed.alias("r"))
        .where("r._corrupt_record IS NULL")
        .select("log_id", "day", _text(F.col("r.uri")).alias("uri"), _text(F.col("r.code")).alias("code"),
                integer_score(F.col("r.costMs")).alias("cost_ms"))
        .where("uri IS NOT NULL")
    )
    endpoint = F.regexp_replace("uri", r"(^|/)[0-9]+(?=/|\z)", "$1{id}").alias("endpoint")
    return found.select("log_id", endpoint, "day", "code", "cost_ms").distinct()


def _text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.variant_get(value, "$", "string"))


def endpoint_latency(lines: DataFrame) -> DataFrame:
    """(endpoint, day, requests, server_errors, p50_ms, p95_ms) per endpoint and UTC day of ``received_at``.

    A percentile is the smallest time that so many percent of the requests do not exceed. Requests are counted per time
    first, so that a busy endpoint is a row per different time.
    """
    counts = requests(lines).groupBy("endpoint", "day", "cost_ms").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("code").startswith("5")).alias("errors")
    )
    timed = F.when(F.col("cost_ms").isNotNull(), F.col("n"))
    same = Window.partitionBy("endpoint", "day")
    counts = counts.withColumns({"upto": F.sum(timed).over(same.orderBy("cost_ms")), "timed": F.sum(timed).over(same)})

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("upto") * F.lit(100) >= F.col("timed") * F.lit(percent), F.col("cost_ms")))

    return counts.groupBy("endpoint", "day").agg(
        F.sum("n").alias("requests"),
        F.sum("errors").alias("server_errors"),
        percentile(50).alias("p50_ms"),
        percentile(95).alias("p95_ms"),
    )


def event_time(line: Column) -> Column:
    """The time of an event line, read as UTC; null for any other line."""
    stamp = F.nullif(F.regexp_extract(line, EVENT, 1), F.lit(""))
    return F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss.SSSX"))


def with_event(lines: DataFrame) -> DataFrame:
    """(log_id, host, file_name, line, event_id) with ``event_id`` the log id of the event a line belongs to.

    That is the nearest event line at or above it with the same host and file; null if there is none. Lines are ordered
    in blocks of ``BLOCK`` ids, each of which starts with the last event of the blocks before, so a large file is
    shared between tasks.
    """
    event = F.when(event_time(F.col("line")).isNotNull(), F.col("log_id"))
    rows = lines.select(
        "host", "file_name", (F.col("log_id") - F.pmod("log_id", F.lit(BLOCK))).alias("_block"), "log_id", "line"
    )
    last = rows.groupBy("host", "file_name", "_block").agg(F.max(event).alias("_last"))
    before = Window.partitionBy("host", "file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = last.select("host", "file_name", "_block", F.max("_last").over(before).alias("_event"))
    once = rows.repartition("host", "file_name", "_block").distinct().withColumn("_event", event)
    both = once.unionByName(starts.where("_event IS NOT NULL"), allowMissingColumns=True)
    upward = Window.partitionBy("host", "file_name", "_block").orderBy(F.col("log_id").asc_nulls_first())
    placed = both.withColumn("event_id", F.max("_event").over(upward)).where("log_id IS NOT NULL")
    return placed.select("log_id", "host", "file_name", "line", "event_id")


def join_events(placed: DataFrame) -> DataFrame:
    """One row per event from ``with_event``'s rows: the event line's fields, its message followed by its other lines."""
    row = F.struct("log_id", "host", "line")
    events = placed.where("event_id IS NOT NULL").groupBy("event_id").agg(F.sort_array(F.collect_list(row)).alias("_rows"))
    first = F.col("_rows")[0]

    def field(group: int) -> Column:
        return F.regexp_extract(first["line"], EVENT, group)

    more = F.transform(F.slice("_rows", F.lit(2), F.size("_rows")), lambda r: F.concat(F.lit("\n"), r["line"]))
    return events.select(
        F.col("event_id").alias("log_id"),
        first["host"].alias("host"),
        event_time(first["line"]).alias("event_time"),
        field(2).alias("level"),
        field(3).alias("thread"),
        field(4).alias("logger"),
        F.concat(field(5), F.array_join(more, "")).alias("message"),
    )


def save_event_tables(lines: DataFrame, events_table: str, rejects_table: str) -> DataFrame:
    """Write the events, split by UTC day, and the lines without an event as catalog tables; returns the events.

    The lines are put beside their events once, in the shared folder, and both tables are written from there.
    """
    spark = lines.sparkSession
    folder = new_folder(spark, "log-events")
    with_event(lines).write.parquet(folder)
    placed = spark.read.parquet(folder)
    save_as_table(placed.where("event_id IS NULL").drop("event_id"), rejects_table)
    events = join_events(placed).withColumn("event_day", utc_day("event_time")).hint("rebalance", "event_day")
    return spark.table(save_as_table(events, events_table, partition_by=["event_day"])).drop("event_day")


def run_endpoint_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, server errors and response times per endpoint and day of the whole log."""
    return endpoint_latency(read_table(spark, tables_dir, "app_log_lines"))


def run_log_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole log as a table of events by day; lines without an event go to a table of their own."""
    return save_event_tables(read_table(spark, tables_dir, "app_log_lines"), "log_events", "log_rejects")
