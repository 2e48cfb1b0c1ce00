"""Application log jobs: response codes found in log lines, counted by code, host and file.

The code of a line comes from ``tessera.functions.log_code`` (the first comma-separated piece starting with
``"code":"``). Every count is a partial aggregation before one shuffle on the grouping keys, so a host or code
holding a large share of the lines is combined inside each partition first.

Each ``run_*`` function loads the job's input tables from a folder of Parquet files (``<name>.parquet``) and
returns the job's result for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import log_code
from tessera.operators.grid import all_combinations
from tessera.session import read_table, shared_root
from tessera.sources.files import read_text_lines

# Labels of common response codes: code, label.
CODE_LABELS = [
    ("200", "ok"),
    ("301", "redirect"),
    ("302", "redirect"),
    ("304", "not modified"),
    ("404", "not found"),
    ("500", "server error"),
]

_CODE_SQL = """(CASE WHEN length(regexp_extract(line, '(?:^|,)("code":"[^,]*)', 1)) > 8
  THEN substr(regexp_extract(line, '(?:^|,)("code":"[^,]*)', 1), 9,
              length(regexp_extract(line, '(?:^|,)("code":"[^,]*)', 1)) - 9) END)"""

# Reference SQL (DuckDB, view app_log_lines): the code of every line.
LOG_LINE_CODE_SQL = f"SELECT log_id, {_CODE_SQL} AS code FROM app_log_lines"

# Reference SQL: messages per pattern, with every word that has a digit replaced.
MESSAGE_PATTERNS_SQL = r"""
SELECT array_to_string(list_transform(string_split(substr(line, instr(line, ' - ') + 3), ' '),
         lambda w: CASE WHEN regexp_matches(w, '[0-9]') THEN '#' ELSE w END), ' ') AS pattern,
       count(*)::BIGINT AS cnt, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT DISTINCT log_id, line, received_at FROM app_log_lines) WHERE instr(line, ' - ') > 0 GROUP BY 1
"""

# Reference SQL: lines per code.
LOG_CODE_COUNT_SQL = f"""
SELECT code, count(*)::BIGINT AS cnt FROM ({LOG_LINE_CODE_SQL}) WHERE code IS NOT NULL GROUP BY code
"""

# Reference SQL: lines per host and code.
LOG_CODE_COUNT_BY_HOST_SQL = f"""
SELECT host, code, count(*)::BIGINT AS cnt
FROM (SELECT host, {_CODE_SQL} AS code FROM app_log_lines) WHERE code IS NOT NULL GROUP BY host, code
"""

# Reference SQL: lines per file and code.
LOG_CODE_COUNT_BY_FILE_SQL = f"""
SELECT file_name, code, count(*)::BIGINT AS cnt
FROM (SELECT file_name, {_CODE_SQL} AS code FROM app_log_lines) WHERE code IS NOT NULL GROUP BY file_name, code
"""

# Reference SQL: every host against every code, zero where none.
HOST_CODE_GRID_SQL = f"""
WITH c AS (SELECT host, {_CODE_SQL} AS code FROM app_log_lines),
     h AS (SELECT DISTINCT host FROM c WHERE host IS NOT NULL),
     k AS (SELECT DISTINCT code FROM c WHERE code IS NOT NULL),
     n AS (SELECT host, code, count(*) AS cnt FROM c WHERE host IS NOT NULL AND code IS NOT NULL GROUP BY 1, 2)
SELECT h.host, k.code, coalesce(n.cnt, 0)::BIGINT AS cnt
FROM h CROSS JOIN k LEFT JOIN n ON n.host = h.host AND n.code = k.code
"""

# Reference SQL: counts per code with their label.
CODE_LABEL_LOOKUP_SQL = f"""
SELECT c.code, c.cnt, l.label FROM ({LOG_CODE_COUNT_SQL}) c LEFT JOIN (VALUES
  ('200', 'ok'), ('301', 'redirect'), ('302', 'redirect'), ('304', 'not modified'),
  ('404', 'not found'), ('500', 'server error')) l(code, label) ON l.code = c.code
"""

# Reference SQL: one row per distinct log row.
DISTINCT_LOG_LINES_SQL = "SELECT DISTINCT log_id, received_at, host, file_name, line FROM app_log_lines"

# Reference SQL: number of log lines.
LOG_LINE_COUNT_SQL = "SELECT count(*)::BIGINT AS n_lines, 6 AS runs FROM app_log_lines"


# Leading "yyyy-MM-dd HH:mm:ss.SSS LEVEL " of a log line: event time and level.
_PREFIX = r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) ([^ ]+) "

# Reference SQL: lines per level.
LOG_LEVEL_COUNT_SQL = r"""
SELECT level, count(*)::BIGINT AS cnt FROM (
  SELECT regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) ([^ ]+) ', 2) AS level
  FROM app_log_lines) WHERE level <> '' GROUP BY level
"""

# Reference SQL: rows whose line time is more than a minute before their arrival.
LATE_LOG_ROWS_SQL = r"""
SELECT log_id, received_at, event_ms, (epoch_us(received_at) // 1000 - event_ms)::BIGINT AS delay_ms FROM (
  SELECT log_id, received_at, epoch_ms(try_strptime(regexp_extract(line,
    '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) ([^ ]+) ', 1), '%Y-%m-%d %H:%M:%S.%g')) AS event_ms
  FROM app_log_lines) WHERE epoch_us(received_at) // 1000 - event_ms > 60000
"""


# Reference SQL: share of ERROR lines among lines with a level, per host.
HOST_ERROR_RATE_SQL = r"""
SELECT host, count(*)::BIGINT AS lines, count(*) FILTER (WHERE level = 'ERROR')::BIGINT AS errors,
       (count(*) FILTER (WHERE level = 'ERROR'))::DOUBLE / count(*)::DOUBLE AS error_rate
FROM (SELECT host, regexp_extract(line,
        '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) ([^ ]+) ', 2) AS level
      FROM app_log_lines) WHERE level <> '' GROUP BY host
"""


def log_level(line: str = "line"):
    """Level word of a line that starts with ``yyyy-MM-dd HH:mm:ss.SSS LEVEL``; null for other lines."""
    level = F.regexp_extract(F.col(line), _PREFIX, 2)
    return F.when(level != F.lit(""), level)


def event_time(line: str = "line"):
    """Event time written at the start of a log line (read as UTC), or null when the line has none."""
    stamp = F.regexp_extract(F.col(line), _PREFIX, 1)
    return F.when(
        stamp != F.lit(""),
        F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss.SSSX")),
    )


def count_by_level(lines: DataFrame) -> DataFrame:
    """(level, cnt): lines per level; lines without the time and level prefix are left out."""
    levels = lines.select(log_level().alias("level")).where(F.col("level").isNotNull())
    return levels.groupBy("level").agg(F.count(F.lit(1)).alias("cnt"))


def error_rate_by_host(lines: DataFrame) -> DataFrame:
    """(host, lines, errors, error_rate): per host (null host one group), lines that carry a level, those at
    level ERROR, and their ratio."""
    levelled = lines.select("host", log_level().alias("level")).where(F.col("level").isNotNull())
    counts = levelled.groupBy("host").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("level") == F.lit("ERROR"), 1).otherwise(0)).cast("bigint").alias("errors"),
    )
    return counts.withColumn("error_rate", F.col("errors").cast("double") / F.col("lines").cast("double"))


def late_rows(lines: DataFrame, min_delay_ms: int = 60_000) -> DataFrame:
    """(log_id, received_at, event_ms, delay_ms) of rows that arrived more than ``min_delay_ms`` after the
    event time in their line; every shipped row counts. ``delay_ms`` is received_at in whole milliseconds
    (truncated) minus the event time."""
    timed = lines.select("log_id", "received_at", F.unix_millis(event_time()).alias("event_ms"))
    delayed = timed.withColumn("delay_ms", F.unix_millis("received_at") - F.col("event_ms"))
    return delayed.where(F.col("delay_ms") > F.lit(min_delay_ms))


def with_code(lines: DataFrame, line: str = "line") -> DataFrame:
    """``lines`` plus a ``code`` column (null when the line carries no code)."""
    return lines.withColumn("code", log_code(line))


def count_by_code(lines: DataFrame, *keys: str, line: str = "line") -> DataFrame:
    """(keys..., code, cnt): lines per code and optional extra keys; lines without a code are left out."""
    coded = lines.select(*keys, log_code(line).alias("code")).where(F.col("code").isNotNull())
    return coded.groupBy(*keys, "code").agg(F.count(F.lit(1)).alias("cnt"))


def count_codes_in_folder(spark: SparkSession, log_dir: str) -> DataFrame:
    """Lines per code over all log files under ``log_dir``, read as lines of text."""
    return count_by_code(read_text_lines(spark, log_dir).withColumnRenamed("value", "line"))


def host_code_grid(lines: DataFrame) -> DataFrame:
    """(host, code, cnt) for every non-null host against every code seen, 0 where a pair never occurs.

    The log is scanned once: lines are counted per (host, code) including null hosts and missing codes, that
    small aggregate is checkpointed, and the host set, the code set and the pair counts all come from it.
    """
    shared_root(lines.sparkSession)  # makes sure a checkpoint folder is set
    pairs = lines.select("host", log_code("line").alias("code")).groupBy("host", "code").agg(
        F.count(F.lit(1)).alias("cnt")
    ).checkpoint(eager=True)
    hosts = pairs.where(F.col("host").isNotNull()).select("host").distinct()
    codes = pairs.where(F.col("code").isNotNull()).select("code").distinct()
    counts = pairs.where(F.col("host").isNotNull() & F.col("code").isNotNull())
    grid = all_combinations(hosts, codes)
    return (
        grid.join(counts, ["host", "code"], "left")
        .select("host", "code", F.coalesce(F.col("cnt"), F.lit(0)).alias("cnt"))
    )


# Literal label tables up to this many entries are broadcast; their size is known without running a job.
MAX_LITERAL_LABELS = 100_000


def label_codes(counts: DataFrame, labels: list[tuple[str, str]] = CODE_LABELS) -> DataFrame:
    """(code, cnt, label): ``counts`` with the label of each code from the small literal table ``labels``."""
    table = counts.sparkSession.createDataFrame(labels, "code string, label string")
    side = F.broadcast(table) if len(labels) <= MAX_LITERAL_LABELS else table
    return counts.join(side, "code", "left").select("code", "cnt", "label")


def count_lines_cached(lines: DataFrame, runs: int = 3) -> DataFrame:
    """Count ``lines`` ``runs`` times uncached, then ``runs`` times from a cached copy; one row of results.

    Raises if the counts disagree. The cache is released before returning.
    """
    counts = [lines.count() for _ in range(runs)]
    cached = lines.cache()
    try:
        counts += [cached.count() for _ in range(runs)]
    finally:
        cached.unpersist()
    if len(set(counts)) != 1:
        raise AssertionError(f"line counts differ between runs: {counts}")
    return lines.sparkSession.createDataFrame([(counts[0], len(counts))], "n_lines bigint, runs int")


def message_patterns(logs: DataFrame) -> DataFrame:
    """(pattern, cnt, first_seen, last_seen): messages that differ only in words with a digit, which become ``#``.

    The message is what follows the first `` - `` of a line; lines without it are left out. Rows of one ``log_id`` count once.
    """
    at = F.instr("line", " - ")
    message = F.col("line").substr(at + F.lit(3), F.length("line"))
    pattern = F.regexp_replace(message, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", "#")
    found = logs.where(at > F.lit(0)).select("log_id", pattern.alias("pattern"), "received_at").dropDuplicates(["log_id"])
    return found.groupBy("pattern").agg(
        F.count(F.lit(1)).alias("cnt"), F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen")
    )


def run_log_line_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_code(read_table(spark, tables_dir, "app_log_lines")).select("log_id", "code")


def run_log_code_count_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by_code(read_table(spark, tables_dir, "app_log_lines"), "host")


def run_log_code_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by_code(read_table(spark, tables_dir, "app_log_lines"), "file_name")


def run_host_code_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_code_grid(read_table(spark, tables_dir, "app_log_lines"))


def run_code_label_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_codes(count_by_code(read_table(spark, tables_dir, "app_log_lines")))


def run_distinct_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipped log rows without exact repeats (nulls equal to nulls)."""
    logs = read_table(spark, tables_dir, "app_log_lines")
    return logs.select("log_id", "received_at", "host", "file_name", "line").distinct()


def errors_per_file_and_hour(lines: DataFrame) -> DataFrame:
    """(file_name, hour, cnt): lines that start with a valid time, a space and the word ERROR.

    ``hour`` is the time written in the line, read as UTC and cut to the full hour.
    """
    written = F.regexp_extract("line", r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) ERROR(?: |\z)", 1)
    time = F.try_to_timestamp(F.concat(written, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss.SSSX"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(time) / F.lit(3600)) * F.lit(3600)).alias("hour")
    errors = lines.select("file_name", hour).where(F.col("hour").isNotNull())
    return errors.groupBy("file_name", "hour").agg(F.count(F.lit(1)).alias("cnt"))


def run_file_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return errors_per_file_and_hour(read_table(spark, tables_dir, "app_log_lines"))


def run_log_line_count_cached(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_lines_cached(read_table(spark, tables_dir, "app_log_lines").select("line"))


def run_log_level_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by_level(read_table(spark, tables_dir, "app_log_lines"))


def run_late_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_rows(read_table(spark, tables_dir, "app_log_lines"))


def run_host_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_rate_by_host(read_table(spark, tables_dir, "app_log_lines"))


def run_message_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_patterns(read_table(spark, tables_dir, "app_log_lines"))
