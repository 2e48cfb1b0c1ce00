"""What click users do over time: their visits, and clicking one ad suspiciously often.

A message that was sent again is an exact copy and counts once. Fields follow ``tessera.functions.click_fields``.

Each ``run_*`` function loads the job's input tables from a folder of Parquet files (``<name>.parquet``) and
returns the job's result for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import strict_integer
from tessera.functions.times import utc_day
from tessera.operators.joins import lookup
from tessera.plans.clicks import FIELDS_SQL, with_fields
from tessera.session import read_table, shared_root
from tessera.sources.catalog import insert_by_position, save_as_table

VISIT_GAP_MS = 30 * 60 * 1000
CLICKS_PER_AD_AND_DAY = 3
SKETCH_BITS = 14
LARGEST_MS = (1 << 63) // 1000 - 1  # later times do not fit a timestamp

_CLICKS_SQL = f"""(SELECT DISTINCT click_id, arrived_at, p[3] AS user_name,
  CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS ms,
  CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS ad_id
  FROM {FIELDS_SQL})"""

# Reference SQL (DuckDB, view ad_click_lines): visits of each user, split at gaps of more than 30 minutes.
CLICK_SESSIONS_SQL = f"""
WITH c AS (SELECT * FROM {_CLICKS_SQL} WHERE user_name IS NOT NULL AND ms IS NOT NULL AND ad_id IS NOT NULL),
     g AS (SELECT *, coalesce(ms - lag(ms) OVER (PARTITION BY user_name ORDER BY ms) > 1800000, true) AS opens FROM c),
     s AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_name ORDER BY ms, opens DESC ROWS UNBOUNDED PRECEDING) AS n
           FROM g)
SELECT user_name, make_timestamptz(min(ms) * 1000) AS session_start, make_timestamptz(max(ms) * 1000) AS session_end,
       count(*)::BIGINT AS clicks, count(DISTINCT ad_id)::BIGINT AS ads
FROM s GROUP BY user_name, n
"""

# Reference SQL: users with more than three clicks on one ad in a UTC day, and whether they are not blocked yet.
FREQUENT_CLICKERS_SQL = f"""
SELECT user_name, max(n)::BIGINT AS max_clicks,
       user_name NOT IN (SELECT user_name FROM click_blacklist WHERE enabled) AS newly_blocked
FROM (SELECT user_name, count(*) AS n FROM {_CLICKS_SQL} WHERE user_name IS NOT NULL AND ad_id IS NOT NULL
      GROUP BY user_name, ad_id, epoch_us(arrived_at) // 86400000000 HAVING count(*) > 3)
GROUP BY user_name
"""

# Reference SQL: users of each day's cohort with a click so many days later.
CLICK_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT user_name, epoch_us(arrived_at) // 86400000000 AS day FROM {_CLICKS_SQL} WHERE user_name IS NOT NULL),
     f AS (SELECT *, min(day) OVER (PARTITION BY user_name) AS first FROM d)
SELECT DATE '1970-01-01' + first::INT AS cohort_day, (day - first)::INT AS days_later, count(*)::BIGINT AS users
FROM f GROUP BY 1, 2
"""


def click_sessions(clicks: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """(user_name, session_start, session_end, clicks, ads): visits, which end when ``gap_ms`` pass without a click.

    The click time is the one in the line. Clicks without a user, a whole-number time or a whole-number ad are left
    out, as are times beyond what a timestamp holds.

    Clicks of a user within one slot of ``gap_ms`` belong to the same visit, so they are added up before visits are
    looked for: what remains of a busy user is a row per slot, not every click.
    """
    width = F.lit(max(gap_ms, 1))
    time = F.col("time_ms")
    once = (
        with_fields(clicks)
        .select("click_id", "user_name", strict_integer("click_time").alias("time_ms"), strict_integer("ad").alias("ad_id"))
        .where(F.col("user_name").isNotNull() & F.col("ad_id").isNotNull() & time.between(-LARGEST_MS, LARGEST_MS))
        .distinct()
    )
    parts = once.groupBy("user_name", (time - F.pmod(time, width)).alias("slot"), "ad_id").agg(
        F.min("time_ms").alias("first"), F.max("time_ms").alias("last"), F.count(F.lit(1)).alias("n")
    )
    slots = parts.groupBy("user_name", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_name").orderBy("slot")
    before = F.lag("last").over(in_order)
    opening = F.when(before.isNull() | (F.col("first") - before > F.lit(gap_ms)), F.col("first"))
    visits = slots.withColumn("_opening", opening).select(
        "user_name", "slot", F.max("_opening").over(in_order).alias("start")
    )
    per_ad = parts.join(visits, ["user_name", "slot"]).groupBy("user_name", "start", "ad_id").agg(
        F.max("last").alias("last"), F.sum("n").alias("n")
    )
    return per_ad.groupBy("user_name", "start").agg(
        F.max("last").alias("end"), F.sum("n").alias("clicks"), F.count(F.lit(1)).alias("ads")
    ).select(
        "user_name",
        F.timestamp_millis("start").alias("session_start"),
        F.timestamp_millis("end").alias("session_end"),
        "clicks",
        "ads",
    )


def frequent_clickers(clicks: DataFrame, blacklist: DataFrame, limit: int = CLICKS_PER_AD_AND_DAY) -> DataFrame:
    """(user_name, max_clicks, newly_blocked): users with more than ``limit`` clicks on one ad in one UTC day.

    ``max_clicks`` is the most of them; ``newly_blocked`` says that ``blacklist`` has no enabled entry for the user.
    """
    once = (
        with_fields(clicks)
        .select("click_id", "user_name", strict_integer("ad").alias("ad_id"), utc_day("arrived_at").alias("day"))
        .where(F.col("user_name").isNotNull() & F.col("ad_id").isNotNull())
        .distinct()
    )
    daily = once.groupBy("user_name", "ad_id", "day").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > F.lit(limit))
    offenders = daily.groupBy("user_name").agg(F.max("n").alias("max_clicks"))
    blocked = blacklist.where("enabled").select(F.col("user_name").alias("_blocked")).distinct()
    return offenders.join(blocked, F.col("user_name") == F.col("_blocked"), "left").select(
        "user_name", "max_clicks", F.col("_blocked").isNull().alias("newly_blocked")
    )


def block_frequent_clickers(clicks: DataFrame, table: str, limit: int = CLICKS_PER_AD_AND_DAY) -> DataFrame:
    """``frequent_clickers``, after adding the newly blocked ones to the catalog table ``table``.

    ``table`` holds (user_name, enabled, updated_at); its old entries stay. A second run finds the same users, all of
    them blocked already.
    """
    spark = clicks.sparkSession
    shared_root(spark)  # makes sure a checkpoint folder is set
    found = frequent_clickers(clicks, spark.table(table), limit).checkpoint()
    entries = found.where("newly_blocked").select("user_name", F.lit(True), F.current_timestamp())
    insert_by_position(entries, table)
    return found


def retention(clicks: DataFrame) -> DataFrame:
    """(cohort_day, days_later, users): how many users of each day's new ones click again so many days later.

    A user is new on the UTC day of the first click. Clicks are reduced to a row per user and day before days meet.
    """
    days = clicks_by_user(clicks).select("user_name", utc_day("arrived_at").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_name"))
    return (
        days.select(first.alias("cohort_day"), F.date_diff("day", first).alias("days_later"))
        .groupBy("cohort_day", "days_later")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def clicks_by_user(clicks: DataFrame) -> DataFrame:
    """The clicks that have a user, with their fields."""
    return with_fields(clicks).where(F.col("user_name").isNotNull())


def daily_reach(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """(advertiser, day, users): per advertiser and UTC day, a sketch of the users who clicked one of its ads.

    A sketch has a bounded size, is exact up to ``2**SKETCH_BITS`` users and about one percent off beyond, and sketches can be
    merged. Store them to answer later questions without the clicks.
    """
    named = clicks_by_user(clicks).withColumn("_ad", strict_integer("ad"))
    known = lookup(named, F.col("_ad"), catalog, "ad_id", ["advertiser"]).where(F.col("advertiser").isNotNull())
    users = F.theta_sketch_agg("user_name", SKETCH_BITS).alias("users")
    return known.groupBy("advertiser", utc_day("arrived_at").alias("day")).agg(users)


def reach(daily: DataFrame, span: int = 3) -> DataFrame:
    """(advertiser, day, reach_day, reach_span) from the sketches of ``daily_reach``.

    ``reach_day`` is the number of different users of that day, ``reach_span`` that of the ``span`` days up to it. Days
    without a click have no row.
    """
    later = F.explode(F.sequence(F.lit(0), F.lit(span - 1))).alias("_later")
    spread = daily.select("advertiser", "day", "users", later).withColumn("_own", F.when(F.col("_later") == 0, F.col("users")))
    merged = spread.groupBy("advertiser", F.date_add("day", F.col("_later")).alias("day")).agg(
        F.max("_own").alias("_own"), F.theta_union_agg("users", SKETCH_BITS).alias("_span")
    )
    return merged.where(F.col("_own").isNotNull()).select(
        "advertiser",
        "day",
        F.theta_sketch_estimate("_own").alias("reach_day"),
        F.theta_sketch_estimate("_span").alias("reach_span"),
    )


def run_click_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of all click users, split at half an hour without a click."""
    return click_sessions(read_table(spark, tables_dir, "ad_click_lines"))


def run_click_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention(read_table(spark, tables_dir, "ad_click_lines"))


def run_advertiser_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each day's sketches as the table daily_reach, then answer from them."""
    daily = daily_reach(read_table(spark, tables_dir, "ad_click_lines"), read_table(spark, tables_dir, "ad_catalog"))
    return reach(spark.table(save_as_table(daily, "daily_reach", partition_by=["day"])))
