"""Ad click jobs: blacklist filtering, advertiser lookup, per-user counts, samples and exports.

A click line is ``EPOCH_MS AD_ID USER_NAME``; ``tessera.functions.click_fields`` cuts it by the space rule into
time, ad and user pieces (absent pieces are null). Blacklist and catalog sides are reduced to one row per key
before joining, and only broadcast after their size is checked.

Each ``run_*`` function loads the job's input tables from a folder of Parquet files (``<name>.parquet``) and
returns the job's result for them.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import click_fields, strict_integer
from tessera.operators.joins import drop_flagged, lookup, semi_join
from tessera.operators.rows import (
    export_partitions_tsv,
    fetch_rows,
    read_tsv_export,
    rewrite_as_files,
    sample_fraction,
    sample_n,
)
from tessera.operators.ranking import top_k
from tessera.operators.udfs import map_partitions, map_records
from tessera.plans.words import java_space_split
from tessera.session import new_folder, read_table
from tessera.sources.files import worker_files


FIELDS_SQL = """(SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
   ELSE string_split(rtrim(line, ' '), ' ') END AS p FROM ad_click_lines)"""

# Reference SQL (DuckDB, views ad_click_lines and click_blacklist): clicks of users not enabled on the list.
CLICK_BLACKLIST_FILTER_SQL = f"""
SELECT click_id, line FROM {FIELDS_SQL} c
WHERE p[3] IS NULL OR NOT EXISTS (SELECT 1 FROM click_blacklist b WHERE b.enabled AND b.user_name = c.p[3])
"""

# Reference SQL: the advertiser of each click's ad.
CLICK_ADVERTISER_LOOKUP_SQL = f"""
SELECT c.click_id, c.ad_id, a.advertiser FROM
  (SELECT click_id, CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS ad_id
   FROM {FIELDS_SQL}) c
LEFT JOIN ad_catalog a ON a.ad_id = c.ad_id
"""

# Reference SQL: clicks per user.
CLICKS_PER_USER_SQL = f"""
SELECT p[3] AS user_name, count(*)::BIGINT AS cnt FROM {FIELDS_SQL} WHERE p[3] IS NOT NULL GROUP BY 1
"""

# Reference SQL: distinct (user, ad) pairs.
DISTINCT_USER_AD_PAIRS_SQL = f"SELECT DISTINCT p[3] AS user_name, p[2] AS ad FROM {FIELDS_SQL} WHERE p[3] IS NOT NULL"

# Reference SQL: listed users who clicked.
BLACKLISTED_CLICKERS_SQL = f"""
SELECT p[3] AS user_name FROM {FIELDS_SQL} WHERE p[3] IS NOT NULL
INTERSECT SELECT user_name FROM click_blacklist
"""

# Reference SQL: click users and listed users stacked.
UNION_ALL_NAMES_SQL = f"""
SELECT p[3] AS name, 'click' AS source FROM {FIELDS_SQL} WHERE p[3] IS NOT NULL
UNION ALL SELECT user_name, 'blacklist' FROM click_blacklist
"""

# Reference SQL: clicks of users that are on the blacklist with any flag.
CLICKS_OF_LISTED_USERS_SQL = f"""
SELECT click_id, line FROM {FIELDS_SQL} c WHERE EXISTS (SELECT 1 FROM click_blacklist b WHERE b.user_name = c.p[3])
"""

# Reference SQL: clicks per catalog category, clicks on unknown ads left out.
CLICKS_PER_AD_CATEGORY_SQL = f"""
SELECT a.category, count(*)::BIGINT AS cnt FROM {FIELDS_SQL} c
JOIN ad_catalog a ON a.ad_id = CASE WHEN regexp_full_match(c.p[2], '[+-]?[0-9]+') THEN TRY_CAST(c.p[2] AS BIGINT) END
GROUP BY a.category
"""

# Reference SQL: clicks per whole minute of delay between click time and arrival.
CLICK_DELAY_HISTOGRAM_SQL = f"""
SELECT floor((epoch_us(arrived_at) // 1000 - t) / 60000.0)::BIGINT AS delay_minute, count(*)::BIGINT AS cnt
FROM (SELECT arrived_at, CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS t
      FROM {FIELDS_SQL}) WHERE t IS NOT NULL GROUP BY 1
"""

# Reference SQL: the ten ads with the most unblocked clicks (ties by ad id).
TOP_ADS_BY_VALID_CLICKS_SQL = f"""
SELECT rank, ad_id, cnt FROM (
  SELECT (row_number() OVER (ORDER BY count(*) DESC, ad_id))::INTEGER AS rank, ad_id, count(*)::BIGINT AS cnt
  FROM (SELECT CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS ad_id
        FROM {FIELDS_SQL} c
        WHERE p[3] IS NULL OR NOT EXISTS (SELECT 1 FROM click_blacklist b WHERE b.enabled AND b.user_name = c.p[3]))
  WHERE ad_id IS NOT NULL GROUP BY ad_id) WHERE rank <= 10
"""

# Reference SQL: distinct unblocked users per ad piece.
DISTINCT_USERS_PER_AD_SQL = f"""
SELECT p[2] AS ad, count(DISTINCT p[3])::BIGINT AS users FROM {FIELDS_SQL} c
WHERE p[3] IS NOT NULL AND p[2] IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM click_blacklist b WHERE b.enabled AND b.user_name = c.p[3])
GROUP BY 1
"""

# Reference SQL: one label per ad.
AD_LABELS_SQL = "SELECT ad_id, concat_ws(':', ad_id, advertiser, category) AS label FROM ad_catalog"

# Reference SQL: the parsed record of each click.
UDF_PARSE_CLICK_RECORD_SQL = f"""
SELECT click_id,
  CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS click_ms,
  CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS ad_id,
  p[3] AS user_name
FROM {FIELDS_SQL}
"""

# Reference SQL: the catalog as it is.
COLLECT_ROWS_SQL = "SELECT ad_id, advertiser, category, bid_cents, active FROM ad_catalog"

# Reference SQL: every click message once per occurrence.
FOREACH_PARTITION_EXPORT_SQL = "SELECT click_id, line FROM ad_click_lines"


def with_fields(clicks: DataFrame) -> DataFrame:
    """``clicks`` plus the pieces ``click_time``, ``ad`` and ``user_name`` of its line."""
    f = click_fields("line")
    return clicks.withColumns({"click_time": f["time"], "ad": f["ad"], "user_name": f["user"]})


def without_blocked(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Click rows (click_id, line) whose user is not enabled on ``blacklist``; clicks without a user stay."""
    parsed = with_fields(clicks)
    kept = drop_flagged(parsed, F.col("user_name"), blacklist, "user_name", "enabled")
    return kept.select("click_id", "line")


def with_advertiser(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """(click_id, ad_id, advertiser) for every click; advertiser null for ads missing from the catalog."""
    parsed = clicks.select("click_id", strict_integer(click_fields("line")["ad"]).alias("ad_id"))
    return lookup(parsed, F.col("ad_id"), catalog, "ad_id", ["advertiser"]).select("click_id", "ad_id", "advertiser")


def with_advertiser_per_partition(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Same result as ``with_advertiser``, looked up by a function that loads the catalog map once per partition.

    The catalog is saved as Parquet in the shared folder, and each partition reads it from there.
    """
    parsed = clicks.select("click_id", strict_integer(click_fields("line")["ad"]).alias("ad_id"))
    folder = new_folder(clicks.sparkSession, "ad-map")
    catalog.where(F.col("ad_id").isNotNull()).select("ad_id", "advertiser").write.parquet(folder)

    def make_lookup() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        files, path = worker_files(folder)
        table = parquet.read_table(path, filesystem=files).combine_chunks()

        def look_up(batch: pa.RecordBatch) -> pa.RecordBatch:
            ads = batch.column(1)
            found = table["advertiser"].combine_chunks().take(pc.index_in(ads, table["ad_id"].combine_chunks()))
            return pa.RecordBatch.from_arrays([batch.column(0), ads, found], names=["click_id", "ad_id", "advertiser"])

        return look_up

    return map_partitions(parsed, make_lookup, "click_id bigint, ad_id bigint, advertiser string")


def parse_click(line: str) -> tuple[int | None, int | None, str | None]:
    """(click_ms, ad_id, user_name) of one click line, in plain Python; bad or absent numbers give None."""
    pieces = java_space_split(line)

    def number(i: int) -> int | None:
        if i >= len(pieces):
            return None
        text = pieces[i]
        body = text[1:] if text[:1] in "+-" else text
        if not body or not body.isascii() or not body.isdigit():
            return None
        value = int(text)
        return value if -(2**63) <= value < 2**63 else None

    return number(0), number(1), pieces[2] if len(pieces) > 2 else None


def parsed_by_function(clicks: DataFrame) -> DataFrame:
    """(click_id, click_ms, ad_id, user_name) produced by a Python record-mapping function per line."""
    record = map_records("line", parse_click, "click_ms bigint, ad_id bigint, user_name string")
    return clicks.select("click_id", record.alias("r")).select("click_id", "r.*")


def clicks_per_category(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """(category, cnt): clicks per catalog category of the clicked ad (null category one group).

    Clicks are first counted per ad (one row per ad and partition crosses the network), then the small
    per-ad table is joined to the catalog and summed per category.
    """
    ads = clicks.select(strict_integer(click_fields("line")["ad"]).alias("ad_id")).where(F.col("ad_id").isNotNull())
    per_ad = ads.groupBy("ad_id").agg(F.count(F.lit(1)).alias("n"))
    known = per_ad.join(catalog.select("ad_id", "category"), "ad_id", "inner")
    return known.groupBy("category").agg(F.sum("n").alias("cnt"))


def delay_histogram(clicks: DataFrame) -> DataFrame:
    """(delay_minute, cnt): clicks per whole minute (rounded down) between the click time in the line and the
    message's arrival; clicks without a numeric time are left out."""
    click_ms = strict_integer(click_fields("line")["time"])
    delay = F.unix_millis("arrived_at") - click_ms
    minutes = clicks.select(F.floor(delay / F.lit(60000.0)).cast("bigint").alias("delay_minute"))
    return minutes.where(F.col("delay_minute").isNotNull()).groupBy("delay_minute").agg(
        F.count(F.lit(1)).alias("cnt")
    )


def top_ads(clicks: DataFrame, blacklist: DataFrame, k: int = 10) -> DataFrame:
    """(rank, ad_id, cnt): the ``k`` ads with the most clicks of unblocked users (ties by ad id).

    Clicks are counted per ad with partial aggregation, then only the per-ad counts are ranked.
    """
    kept = drop_flagged(with_fields(clicks), F.col("user_name"), blacklist, "user_name", "enabled")
    ads = kept.select(strict_integer("ad").alias("ad_id")).where(F.col("ad_id").isNotNull())
    per_ad = ads.groupBy("ad_id").agg(F.count(F.lit(1)).alias("cnt"))
    best = top_k(per_ad, [F.col("cnt").desc(), F.col("ad_id").asc()], k, "rank")
    return best.select(F.col("rank").cast("int").alias("rank"), "ad_id", "cnt")


def distinct_users_per_ad(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """(ad, users): the exact number of distinct unblocked users per ad piece.

    (ad, user) pairs are de-duplicated in every partition before the shuffle, so a popular ad is not counted
    from its raw clicks in one task.
    """
    kept = drop_flagged(with_fields(clicks), F.col("user_name"), blacklist, "user_name", "enabled")
    pairs = kept.where(F.col("user_name").isNotNull() & F.col("ad").isNotNull()).select("ad", "user_name").distinct()
    return pairs.groupBy("ad").agg(F.count(F.lit(1)).alias("users"))


def clicks_per_user(clicks: DataFrame) -> DataFrame:
    """(user_name, cnt) for every non-null user piece, exact comparison."""
    users = with_fields(clicks).where(F.col("user_name").isNotNull())
    return users.groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt"))


def user_ad_pairs(clicks: DataFrame) -> DataFrame:
    """Distinct (user_name, ad) text pairs over clicks that name a user."""
    return with_fields(clicks).where(F.col("user_name").isNotNull()).select("user_name", "ad").distinct()


def clicks_of_listed_users(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """(click_id, line) of clicks whose user is on ``blacklist`` with any flag, each click once."""
    kept = semi_join(with_fields(clicks), F.col("user_name"), blacklist, "user_name")
    return kept.select("click_id", "line")


def listed_clickers(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Distinct names that are both click users and blacklist entries (any flag)."""
    users = with_fields(clicks).where(F.col("user_name").isNotNull()).select("user_name").distinct()
    return users.intersect(blacklist.select("user_name"))


def all_names(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """(name, source): every click user and every blacklist entry, repeats kept."""
    users = with_fields(clicks).where(F.col("user_name").isNotNull())
    return users.select(F.col("user_name").alias("name"), F.lit("click").alias("source")).unionByName(
        blacklist.select(F.col("user_name").alias("name"), F.lit("blacklist").alias("source"))
    )


def ad_labels(catalog: DataFrame) -> DataFrame:
    """(ad_id, label) with label ``ID:ADVERTISER:CATEGORY``, the category part left out when null."""
    return catalog.select("ad_id", F.concat_ws(":", "ad_id", "advertiser", "category").alias("label"))


def export_and_read_back(clicks: DataFrame, folder: str) -> DataFrame:
    """Each partition writes its (click_id, line) rows to its own file; the files are read back."""
    export_partitions_tsv(clicks, "click_id", "line", folder)
    return read_tsv_export(clicks.sparkSession, folder, "click_id", "line")


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_click_lines")


def run_click_blacklist_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return without_blocked(_clicks(spark, tables_dir), read_table(spark, tables_dir, "click_blacklist"))


def run_click_advertiser_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_advertiser(_clicks(spark, tables_dir), read_table(spark, tables_dir, "ad_catalog"))


def run_udf_map_partitions_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_advertiser_per_partition(_clicks(spark, tables_dir), read_table(spark, tables_dir, "ad_catalog"))


def run_udf_parse_click_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_by_function(_clicks(spark, tables_dir))


def run_clicks_per_ad_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks_per_category(_clicks(spark, tables_dir), read_table(spark, tables_dir, "ad_catalog"))


def run_click_delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_histogram(_clicks(spark, tables_dir))


def run_top_ads_by_valid_clicks(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return top_ads(_clicks(spark, tables_dir), read_table(spark, tables_dir, "click_blacklist"), k)


def run_distinct_users_per_ad(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_users_per_ad(_clicks(spark, tables_dir), read_table(spark, tables_dir, "click_blacklist"))


def run_clicks_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks_per_user(_clicks(spark, tables_dir))


def run_distinct_user_ad_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_ad_pairs(_clicks(spark, tables_dir))


def run_blacklisted_clickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listed_clickers(_clicks(spark, tables_dir), read_table(spark, tables_dir, "click_blacklist"))


def run_clicks_of_listed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks_of_listed_users(_clicks(spark, tables_dir), read_table(spark, tables_dir, "click_blacklist"))


def run_union_all_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_names(_clicks(spark, tables_dir), read_table(spark, tables_dir, "click_blacklist"))


def run_ad_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad_labels(read_table(spark, tables_dir, "ad_catalog"))


def run_sample_clicks_fraction(
    spark: SparkSession, tables_dir: str, fraction: float = 0.33, seed: int = 17
) -> DataFrame:
    return sample_fraction(_clicks(spark, tables_dir), fraction, seed).select("click_id", "arrived_at", "line")


def run_sample_clicks_n(spark: SparkSession, tables_dir: str, n: int = 2, seed: int = 17) -> DataFrame:
    return sample_n(_clicks(spark, tables_dir), n, seed).select("click_id", "arrived_at", "line")


def run_foreach_partition_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_and_read_back(_clicks(spark, tables_dir), new_folder(spark, "click-export"))


def run_collect_rows(spark: SparkSession, tables_dir: str, max_rows: int | None = None) -> DataFrame:
    """The ad catalog fetched to this program, then handed back as a DataFrame of the fetched rows."""
    catalog = read_table(spark, tables_dir, "ad_catalog").select(
        "ad_id", "advertiser", "category", "bid_cents", "active"
    )
    return spark.createDataFrame(fetch_rows(catalog, max_rows), catalog.schema)


def run_click_files_compaction(spark: SparkSession, tables_dir: str, n: int = 6) -> DataFrame:
    """Rewrite the click data as ``n`` files of about equal size and report the rows in each."""
    return rewrite_as_files(_clicks(spark, tables_dir), n, new_folder(spark, "click-files"))
