"""Results must not depend on how the input is split into partitions."""

from collections import Counter

import pytest

from tessera.plans import clicks, logs, revenue, students, words
from tessera.session import read_table

JOBS = [
    ("word_lines", lambda df: words.word_counts(df)),
    ("word_lines", lambda df: words.ranked_word_counts(df)),
    ("app_log_lines", lambda df: logs.count_by_code(df, "host")),
    ("app_log_lines", lambda df: logs.host_code_grid(df)),
    ("ad_click_lines", lambda df: clicks.clicks_per_user(df)),
    ("ad_click_lines", lambda df: clicks.user_ad_pairs(df)),
    ("product_revenue", lambda df: revenue.revenue_by_category(df)),
    ("product_revenue", lambda df: revenue.top_revenue_lists(df, 2)),
    ("product_revenue", lambda df: revenue.positions_in_category(df).select("category", "pos", "revenue")),
    ("product_revenue", lambda df: revenue.regrouped_values(df)),
    ("score_json_lines", lambda df: students.folded_scores(students.score_records(df))),
    ("score_json_lines", lambda df: students.score_lists(students.score_records(df))),
]


@pytest.mark.parametrize("table,job", JOBS)
def test_same_result_for_any_partitioning(spark, odd_tables, table, job):
    df = read_table(spark, odd_tables, table)
    results = [Counter(repr(tuple(r)) for r in job(df.repartition(n)).collect()) for n in (1, 7)]
    assert results[0] == results[1]
