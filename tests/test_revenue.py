from collections import Counter, defaultdict


from conftest import plan_text
from tessera.plans import revenue
from tessera.session import new_folder, read_table
from tessera.sources.catalog import write_delimited_file

# Made-up revenue rows: ties, a one-row category, case and space variants, nulls.
ROWS = [("p1", "phones", 500), ("p2", "phones", 500), ("p3", "phones", 300), ("p4", "PHONES", 100),
        ("p5", "phones ", 200), ("p6", None, 50), ("p7", None, None), ("p8", "solo", None), ("p9", "one", 7),
        ("p1", "phones", 500), ("p10", "phones", -100)]


def _df(spark):
    return spark.createDataFrame(ROWS, revenue.REVENUE_COLUMNS)


def test_totals(spark):
    got = {r.category: r.total for r in revenue.revenue_by_category(_df(spark)).collect()}
    assert got == {"phones": 1700, "PHONES": 100, "phones ": 200, None: 50, "solo": None, "one": 7}
    assert revenue.total_revenue(_df(spark)).first().total == sum(r[2] for r in ROWS if r[2] is not None)


def test_top_lists_and_top_n(spark):
    got = {r.category: r.top_revenues for r in revenue.top_revenue_lists(_df(spark), 2).collect()}
    assert got == {"phones": [500, 500], "PHONES": [100], "phones ": [200], None: [50], "solo": [], "one": [7]}
    assert [(r.pos, r.revenue) for r in revenue.top_revenues(_df(spark), 3).collect()] == [(1, 500), (2, 500), (3, 500)]


def test_positions_in_category(spark):
    got = defaultdict(list)
    for r in revenue.positions_in_category(_df(spark)).collect():
        got[r.category].append((r.pos, r.revenue))
    assert sorted(got["phones"]) == [(1, 500), (2, 500), (3, 500), (4, 300), (5, -100)]
    assert sorted(got[None], key=repr) == [(1, 50), (2, None)]


def test_sorted_positions_and_regroup(spark, tables):
    rows = read_table(spark, tables, "product_revenue")
    got = revenue.sorted_positions(rows).orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, rows.count() + 1))
    values = [r.revenue for r in got]
    assert values == sorted(values, key=lambda v: (v is not None, v or 0))
    regrouped = Counter(tuple(r) for r in revenue.regrouped_values(rows).collect())
    assert regrouped == Counter(tuple(r) for r in rows.where("revenue IS NOT NULL").select("category", "revenue").collect())


def test_scaled(spark):
    got = sorted((r.revenue, r.scaled) for r in revenue.scaled_revenue(_df(spark), 3).collect() if r.revenue is not None)
    assert all(s == 3 * v for v, s in got)


def test_load_and_rank_keeps_categories_exact(spark):
    path = new_folder(spark, "revenue")
    write_delimited_file(_df(spark), path)
    table = "product_revenue"
    first = revenue.load_and_rank(spark, path, table, 2)
    got = Counter((r.category, r.revenue) for r in first.collect())
    assert got == Counter({("phones", 500): 2, ("PHONES", 100): 1, ("phones ", 200): 1, (None, 50): 1,
                           (None, None): 1, ("solo", None): 1, ("one", 7): 1})
    again = revenue.load_and_rank(spark, path, table, 2)
    assert again.count() == sum(got.values())


def test_group_lists_plan_limits_before_shuffle(spark, tables):
    plan = plan_text(revenue.top_revenue_lists(read_table(spark, tables, "product_revenue"), 2))
    assert plan.count("WindowGroupLimit") >= 2


def test_totals_of_empty_input_are_null(spark):
    empty = spark.createDataFrame([], revenue.REVENUE_COLUMNS)
    assert revenue.total_revenue(empty).first().total is None
    assert revenue.top_revenues(empty, 3).count() == 0
    assert revenue.positions_in_category(empty).count() == 0


def test_value_lists_are_bounded(spark):
    from tessera.operators.grouping import group_values, ungroup_values

    df = spark.range(5000).selectExpr("'hot' AS k", "id AS v").repartition(3)
    lists = group_values(df, "k", "v", max_list=100)
    assert max(len(r["values"]) for r in lists.collect()) <= 100
    assert sorted(r.v for r in ungroup_values(lists, "k", "v").collect()) == list(range(5000))


def test_revenue_shares(spark):
    got = {r.category: (r.total, r.share) for r in revenue.revenue_shares(_df(spark)).collect()}
    overall = sum(r[2] for r in ROWS if r[2] is not None)
    assert got["phones"] == (1700, 1700 / overall) and got["solo"] == (None, None)
    assert abs(sum(s for _, s in got.values() if s is not None) - 1.0) < 1e-9
    zero = spark.createDataFrame([("p", "c", None)], revenue.REVENUE_COLUMNS)
    assert revenue.revenue_shares(zero).first().share is None
