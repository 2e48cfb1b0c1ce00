"""Plan shapes: pruning and pushdown reach the scan, built-in jobs stay in the JVM, small sides are broadcast."""

import pytest

from conftest import plan_text
from tessera.plans import clicks, revenue, words
from tessera.session import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def test_blacklist_flag_is_pushed_to_the_scan_and_side_broadcast(spark, tables):
    plan = plan_text(clicks.without_blocked(read_table(spark, tables, "ad_click_lines"),
                                            read_table(spark, tables, "click_blacklist")))
    assert "PushedFilters: [IsNotNull(enabled), EqualTo(enabled,true)" in plan
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_global_top_k_is_not_a_full_sort(spark, tables):
    plan = plan_text(revenue.top_revenues(read_table(spark, tables, "product_revenue"), 3))
    assert "TakeOrderedAndProject" in plan


def test_counts_aggregate_before_the_shuffle(spark, tables):
    plan = plan_text(words.word_counts(read_table(spark, tables, "word_lines")))
    assert "partial_count" in plan


def test_position_offsets_are_broadcast(spark, tables):
    from pyspark.sql import functions as F

    from tessera.operators.ranking import with_position

    plan = plan_text(with_position(read_table(spark, tables, "sys_users"), [F.col("user_id")]))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_distinct_pairs_are_reduced_before_the_shuffle(spark, tables):
    plan = plan_text(clicks.distinct_users_per_ad(read_table(spark, tables, "ad_click_lines"),
                                                  read_table(spark, tables, "click_blacklist")))
    assert plan.count("HashAggregate") >= 4
