"""Product revenue jobs: totals, top revenues overall and per category, sorted positions.

Categories compare exactly (case and spaces count) and a null category is a group of its own. Per-category
rankings use a window with a row limit, which Spark evaluates partially before the shuffle; unlimited
per-category positions use distributed global positions instead of one task per category.

Each ``run_*`` function loads the job's input tables from a folder of Parquet files (``<name>.parquet``) and
returns the job's result for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.grouping import group_values, ungroup_values
from tessera.operators.ranking import group_top_k, top_k, with_group_position, with_position
from tessera.session import read_table
from tessera.sources.catalog import load_delimited_file, recreate_delimited_table

REVENUE_COLUMNS = "product STRING, category STRING, revenue BIGINT"

# Reference SQL (DuckDB, view product_revenue): total revenue per category.
REVENUE_BY_CATEGORY_SQL = "SELECT category, sum(revenue)::BIGINT AS total FROM product_revenue GROUP BY category"

# Reference SQL: total of all revenue.
TOTAL_REVENUE_SQL = "SELECT sum(revenue)::BIGINT AS total FROM product_revenue"

# Reference SQL: the three largest revenues.
TOP_N_SQL = """
SELECT (row_number() OVER (ORDER BY revenue DESC))::INTEGER AS pos, revenue
FROM product_revenue WHERE revenue IS NOT NULL ORDER BY revenue DESC LIMIT 3
"""

# Reference SQL: the two largest revenues per category as a list.
GROUP_TOP_N_SQL = """
SELECT category, list(revenue ORDER BY revenue DESC) FILTER (WHERE revenue IS NOT NULL AND rn <= 2) AS top_revenues
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS rn FROM product_revenue)
GROUP BY category
"""

# Reference SQL: every revenue with its position in its category.
GROUP_SORT_SQL = """
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST))::INTEGER AS pos, revenue
FROM product_revenue
"""

# Reference SQL: group then ungroup gives the non-null (category, revenue) rows.
FLAT_MAP_VALUES_SQL = "SELECT category, revenue FROM product_revenue WHERE revenue IS NOT NULL"

# Reference SQL: every row with revenue times three.
BROADCAST_FACTOR_SQL = "SELECT product, category, revenue, revenue * 3 AS scaled FROM product_revenue"

# Reference SQL: rows in ascending revenue order (ties by product, then category).
REVENUE_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY revenue ASC NULLS FIRST, product, category NULLS FIRST) AS pos,
       product, category, revenue FROM product_revenue
"""

# Reference SQL: the two best rows of each category (ties at the cut by product).
TOP2_REVENUE_PER_CATEGORY_SQL = """
SELECT product, category, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product) AS rn
  FROM product_revenue) WHERE rn <= 2
"""

# Reference SQL: each category's share of all revenue.
REVENUE_SHARE_BY_CATEGORY_SQL = """
SELECT category, sum(revenue)::BIGINT AS total,
       sum(revenue)::DOUBLE / (SELECT sum(revenue) FROM product_revenue)::DOUBLE AS share
FROM product_revenue GROUP BY category
"""

_TOP_PER_CATEGORY_QUERY = """
SELECT product, category, revenue FROM (
  SELECT product, category, revenue,
         row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product) AS rn
  FROM {table}) ranked
WHERE rn <= {n}
"""


def revenue_by_category(rows: DataFrame) -> DataFrame:
    """(category, total): sum of non-null revenues per category, null when all are null."""
    return rows.groupBy("category").agg(F.sum("revenue").alias("total"))


def total_revenue(rows: DataFrame) -> DataFrame:
    """One row (total): the sum of all non-null revenues."""
    return rows.agg(F.sum("revenue").alias("total"))


def revenue_shares(rows: DataFrame) -> DataFrame:
    """(category, total, share): each category's total and its fraction of the overall total.

    The overall total is one number, computed by a global aggregate and applied to the per-category totals as
    a constant; share is null when a total is null.
    """
    overall = rows.agg(F.sum("revenue")).first()[0]
    totals = revenue_by_category(rows)
    share = F.col("total").cast("double") / F.lit(overall).cast("double") if overall else F.lit(None).cast("double")
    return totals.select("category", "total", share.alias("share"))


def top_revenues(rows: DataFrame, n: int = 3) -> DataFrame:
    """(pos, revenue): the ``n`` largest non-null revenues, duplicates kept."""
    values = rows.where(F.col("revenue").isNotNull()).select("revenue")
    best = top_k(values, [F.col("revenue").desc()], n, "pos")
    return best.select(F.col("pos").cast("int").alias("pos"), "revenue")


def top_revenue_lists(rows: DataFrame, n: int = 2) -> DataFrame:
    """(category, top_revenues): each category's ``n`` largest non-null revenues, largest first."""
    best = group_top_k(rows, ["category"], [F.col("revenue").desc_nulls_last()], n)
    return best.groupBy("category").agg(F.sort_array(F.collect_list("revenue"), asc=False).alias("top_revenues"))


def positions_in_category(rows: DataFrame) -> DataFrame:
    """(category, pos, revenue): every row with its 1-based position in its category, revenue descending."""
    ranked = with_group_position(rows.select("category", "revenue"), ["category"],
                                 [F.col("revenue").desc_nulls_last()])
    return ranked.select("category", F.col("pos").cast("int").alias("pos"), "revenue")


def regrouped_values(rows: DataFrame) -> DataFrame:
    """(category, revenue): revenues gathered into per-category lists, then expanded back to rows."""
    return ungroup_values(group_values(rows, "category", "revenue"), "category", "revenue")


def scaled_revenue(rows: DataFrame, factor: int = 3) -> DataFrame:
    """Every row plus ``scaled`` = revenue * factor; the factor is one constant shipped with the plan."""
    return rows.select("product", "category", "revenue", (F.col("revenue") * F.lit(factor)).alias("scaled"))


def sorted_positions(rows: DataFrame) -> DataFrame:
    """(pos, product, category, revenue) in ascending revenue order, null revenues first."""
    order = [F.col("revenue").asc_nulls_first(), F.col("product").asc(), F.col("category").asc_nulls_first()]
    return with_position(rows.select("product", "category", "revenue"), order, "pos").select(
        "pos", "product", "category", "revenue"
    )


def load_and_rank(spark: SparkSession, revenue_file: str, table: str, n: int = 2) -> DataFrame:
    """Drop and re-create the comma-delimited table ``table``, load ``revenue_file`` into it, and return the
    ``n`` highest-revenue rows of each category with SQL."""
    name = recreate_delimited_table(spark, table, REVENUE_COLUMNS)
    load_delimited_file(spark, revenue_file, name)
    return spark.sql(_TOP_PER_CATEGORY_QUERY.format(table=name, n=int(n)))


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_revenue")


def run_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_category(_rows(spark, tables_dir))


def run_revenue_share_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_shares(_rows(spark, tables_dir))


def run_total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_revenue(_rows(spark, tables_dir))


def run_top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_revenues(_rows(spark, tables_dir), 3)


def run_group_top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_revenue_lists(_rows(spark, tables_dir), 2)


def run_group_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positions_in_category(_rows(spark, tables_dir))


def run_flat_map_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regrouped_values(_rows(spark, tables_dir))


def run_broadcast_factor(spark: SparkSession, tables_dir: str, factor: int = 3) -> DataFrame:
    return scaled_revenue(_rows(spark, tables_dir), factor)


def run_revenue_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sorted_positions(_rows(spark, tables_dir))
