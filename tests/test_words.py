from collections import Counter

from pyspark.sql import functions as F

from tessera.plans import words
from tessera.session import new_folder, read_table, unique_name

# Made-up lines covering the token rule's edge cases.
LINES = ["the cat  the ", "", "   ", " the", "Spark spark SPARK", "data, data", "tab\there", "cr\r", "café café"]


def _brute_counts(lines):
    return Counter(t for line in lines for t in words.java_space_split(line))


def test_word_counts_small(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(LINES)], "line_id long, value string")
    got = {r.word: r.cnt for r in words.word_counts(df).collect()}
    assert got == dict(_brute_counts(LINES))
    assert got[""] == 3 and got["the"] == 3


def test_word_counts_whole_table_against_python(spark, tables):
    lines = read_table(spark, tables, "word_lines")
    values = [r.value for r in lines.select("value").collect()]
    got = {r.word: r.cnt for r in words.word_counts(lines).collect()}
    want = _brute_counts(values)
    assert got == dict(want)
    assert sum(got.values()) == sum(len(words.java_space_split(v)) for v in values)


def test_ranked_and_top_words(spark, tables):
    lines = read_table(spark, tables, "word_lines")
    ranked = words.ranked_word_counts(lines).collect()
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
    keys = [(-r.cnt, r.word) for r in ranked]
    assert keys == sorted(keys)
    top = words.top_words(lines, 5).collect()
    assert [(r.rank, r.word, r.cnt) for r in top] == [(r.rank, r.word, r.cnt) for r in ranked[:5]]


def test_ranking_does_not_depend_on_partitioning(spark, tables):
    lines = read_table(spark, tables, "word_lines")
    a = [tuple(r) for r in words.ranked_word_counts(lines.repartition(1)).collect()]
    b = [tuple(r) for r in words.ranked_word_counts(lines.repartition(13)).collect()]
    assert a == b


def test_line_token_counts_and_function_tokens(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(LINES)], "line_id long, value string")
    counts = {r.line_id: r.n_tokens for r in words.line_token_counts(df).collect()}
    assert counts == {i: len(words.java_space_split(v)) for i, v in enumerate(LINES)}
    by_fn = sorted(tuple(r) for r in words.line_tokens_by_function(df).collect())
    builtin = df.select("line_id", F.posexplode(words.space_tokens("value")))
    want = sorted((r.line_id, r.pos + 1, r.col) for r in builtin.collect())
    assert by_fn == want
    assert (2, 1, "") not in by_fn and (1, 1, "") in by_fn


def test_count_words_in_folder_keeps_carriage_returns(spark):
    folder = new_folder(spark, "test-words")
    spark.createDataFrame([("a b\r",), ("",), ("a",)], "value string").coalesce(1).write.text(folder)
    got = {r.word: r.cnt for r in words.count_words_in_folder(spark, folder, unique_name("counts")).collect()}
    assert got == {"a": 2, "b\r": 1, "": 1}


def test_counts_by_file_sum_to_totals(spark, tables):
    lines = read_table(spark, tables, "word_lines")
    by_file = words.word_counts_by(lines, "file_name")
    summed = {r.word: r.cnt for r in by_file.groupBy("word").agg(F.sum("cnt").alias("cnt")).collect()}
    assert summed == {r.word: r.cnt for r in words.word_counts(lines).collect()}
