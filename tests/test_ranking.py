import random

from pyspark.sql import functions as F

from conftest import plan_text
from tessera.operators.grid import all_combinations
from tessera.operators.ranking import group_top_k, top_k, with_group_position, with_position


def test_with_position_is_a_gapless_total_order(spark):
    random.seed(3)
    data = [(i, random.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(data, "id long, v long").repartition(7)
    got = with_position(df, [F.col("v").desc(), F.col("id")], "pos").orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, 2001))
    assert [(r.v, r.id) for r in got] == sorted(((v, i) for i, v in data), key=lambda x: (-x[0], x[1]))


def test_with_position_empty(spark):
    df = spark.createDataFrame([], "v long")
    assert with_position(df, [F.col("v")]).count() == 0


def test_group_position_with_a_dominant_group(spark):
    # One group holds most rows; null keys form their own group.
    data = [("hot", i % 97) for i in range(3000)] + [("cold", 5), ("cold", 9), (None, 1), (None, None)]
    df = spark.createDataFrame(data, "k string, v long").repartition(5)
    got = with_group_position(df, ["k"], [F.col("v").desc_nulls_last()]).collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r.k, []).append((r.pos, r.v))
    for k, items in by_key.items():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        values = [v for _, v in items]
        assert values == sorted(values, key=lambda v: (v is None, -(v or 0)))
    assert len(by_key["hot"]) == 3000 and by_key[None] == [(1, 1), (2, None)]


def test_top_k_and_group_top_k(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, "a", 9), (3, "a", 9), (4, "b", 1), (5, None, 3)],
                               "id long, k string, v long")
    top = top_k(df, [F.col("v").desc(), F.col("id")], 2).collect()
    assert [(r.rank, r.id) for r in top] == [(1, 2), (2, 3)]
    best = group_top_k(df, ["k"], [F.col("v").desc(), F.col("id")], 2).collect()
    assert sorted((r.k or "", r.rank, r.id) for r in best) == [("", 1, 5), ("a", 1, 2), ("a", 2, 3), ("b", 1, 4)]


def test_group_top_k_plans_a_partial_limit(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    plan = plan_text(group_top_k(df, ["k"], [F.col("v").desc()], 2))
    assert "WindowGroupLimit" in plan


def test_all_combinations(spark):
    a = spark.createDataFrame([("x",), ("y",), ("z",)], "a string")
    b = spark.createDataFrame([(1,), (2,)], "b long")
    got = sorted(tuple(r) for r in all_combinations(a, b).collect())
    assert got == [(x, n) for x in "xyz" for n in (1, 2)]
    assert all_combinations(a, b.where("b > 5")).count() == 0


def test_positions_with_one_dominant_key_spread_over_partitions(spark):
    # Every row has the same sort key; the row id tie-break still yields balanced range partitions.
    df = spark.range(4000).select(F.lit(1).alias("v"), F.col("id"))
    ranked = with_position(df, [F.col("v")], "pos")
    assert sorted(r.pos for r in ranked.collect()) == list(range(1, 4001))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sorted_parts = df.withColumn("_tie", F.monotonically_increasing_id()).orderBy("v", "_tie")
        sizes = [r[0] for r in sorted_parts.groupBy(F.spark_partition_id()).count().select("count").collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) > 1 and max(sizes) < 4000
