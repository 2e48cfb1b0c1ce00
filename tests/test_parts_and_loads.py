"""Exports, loads and summaries on small tables made up for the test."""

import os
import uuid
from collections import Counter
from datetime import date, datetime

import pytest
from conftest import plan_text
from pyspark.sql import functions as F

from tessera.operators.rows import export_partitions_tsv, read_tsv_export
from tessera.plans import click_users, formats, json_fields, students, words
from tessera.session import new_folder
from tessera.streaming.log_ingest import ingest_logs, log_events_in, log_rejects_in
from tessera.streaming.sources import row_files

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_exported_text_comes_back_unchanged(spark):
    texts = ["plain", "two\nlines", "back\\slash", "\\n", "\\\n\\", "\\N", "", "\t tab \r", None]
    rows = list(enumerate(texts)) + [(None, "no key")]
    folder = new_folder(spark, "export")
    assert export_partitions_tsv(spark.createDataFrame(rows, "id long, text string").repartition(3), "id", "text", folder) == len(rows)
    assert Counter(map(tuple, read_tsv_export(spark, folder, "id", "text").collect())) == Counter(rows)


def test_fields_that_differ_in_case_are_told_apart(spark):
    lines = spark.createDataFrame([('{"Name": 1, "in": {"A": true, "a": 2}}',), ('{"name": 2.5, "NAME": "x"}',)], "value string")
    found = {r.field: (r.type, r.n_values) for r in json_fields.load_json_lines(lines, "cases").collect()}
    assert found == {"Name": ("bigint", 1), "name": ("double", 1), "NAME": ("string", 1), "in": ("struct", 1),
                     "in.A": ("boolean", 1), "in.a": ("bigint", 1)}
    table = spark.table("tessera_jobs.cases") if spark.catalog.tableExists("tessera_jobs.cases") else None
    if table is not None:
        assert sorted(c.lower() for c in table.columns) == ["in", "name", "name_2", "name_3"]


def _derby(spark, rows, schema):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"
    spark.createDataFrame(rows, schema).write.jdbc(url, "PEOPLE", mode="overwrite", properties=DERBY)
    return url


def test_charset_files_keep_their_names(spark):
    source, target = new_folder(spark, "gbk-in"), new_folder(spark, "gbk-out")
    os.makedirs(source.removeprefix("file:"))
    for name, data in {"a.csv": "第一行\r\n\n".encode("gbk") + b"bad \xff\n", "b.csv": "末行".encode("gbk"), "c.csv": b""}.items():
        with open(os.path.join(source.removeprefix("file:"), name), "wb") as out:
            out.write(data)
    got = {r.file_name: (r.lines, r.damaged_lines) for r in formats.convert_charset_files(spark, source, target).collect()}
    assert got == {"a.csv": (3, 1), "b.csv": (1, 0)}  # c.csv is empty
    assert sorted(os.listdir(target.removeprefix("file:"))) == ["a.csv", "b.csv"]
    with open(os.path.join(target.removeprefix("file:"), "a.csv"), encoding="utf-8", newline="") as text:
        assert text.read() == "第一行\n\nbad \ufffd\n"


def test_reach_of_several_days_comes_from_stored_sketches(spark):
    ads = spark.createDataFrame([(7, "acme"), (8, "acme"), (9, "zeta")], "ad_id long, advertiser string")
    made = [(1, 7, "ann"), (1, 8, "ann"), (1, 7, "bob"), (2, 8, "cat"), (4, 7, "ann"), (4, 9, "ann"), (4, 99, "ann")]
    clicks = spark.createDataFrame([(i, datetime(2025, 6, day), f"1 {ad} {user}") for i, (day, ad, user) in enumerate(made)],
                                   "click_id long, arrived_at timestamp, line string")
    got = {(r.advertiser, r.day): (r.reach_day, r.reach_span) for r in click_users.reach(click_users.daily_reach(clicks, ads)).collect()}
    assert got == {("acme", date(2025, 6, 1)): (2, 2), ("acme", date(2025, 6, 2)): (1, 3), ("acme", date(2025, 6, 4)): (1, 2),
                   ("zeta", date(2025, 6, 4)): (1, 1)}


def test_tables_bucketed_alike_join_without_a_shuffle(spark):
    lines = spark.createDataFrame([("f", i, f"a w{i}  b") for i in range(40)], "file_name string, line_no int, value string")
    first, second = (words.save_word_index(lines, name, 4) for name in ("index_one", "index_two"))
    joined = first.hint("merge").join(second, "word")
    assert "Exchange" not in plan_text(joined, "simple") and joined.count() == 42


def test_a_score_beyond_the_int_range_stops_nothing(spark):
    records = spark.createDataFrame([("a", 1 << 40), ("a", 90)], "name string, score long")
    ages = spark.createDataFrame([("a", 17)], "name string, age int")
    assert {r.score for r in students.high_scorers_with_age(records, ages).collect()} == {None, 90}


@pytest.mark.parametrize("per_trigger", [1, 10])
def test_every_log_row_is_accounted_for(spark, per_trigger):
    # Made-up log rows; each copy arrives in a later file than the first one.
    schema = "log_id long, received_at timestamp, host string, file_name string, line string"
    lines = ["2025-06-02 10:00:00.000 INFO [a] b - c", "2025-06-01 23:59:59.999 ERROR x", "2025-02-30 10:00:00.000 INFO no such day",
             "\tat com.example.A", ""]
    rows = [(i, datetime(2025, 6, 2, 12, i), "h", "f", line) for i, line in enumerate(lines)]
    folder, sink, checkpoint = (new_folder(spark, f"logs-{x}") for x in ("in", "sink", "ckpt"))
    told = []
    for part in (rows[:3], [rows[0], rows[0], rows[3]], [rows[1], rows[4], rows[4], rows[2]]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)
        account = ingest_logs(row_files(spark, folder, schema, max_files_per_trigger=per_trigger), sink, checkpoint, told.append)
    assert list(map(tuple, account.collect())) == [(date(2025, 6, 2), 10, 5, 2, 3, 1)]
    assert sorted((r.log_id, r.day.day, r.level) for r in log_events_in(spark, sink).collect()) == [(0, 2, "INFO"), (1, 1, "ERROR")]
    assert sorted(r.log_id for r in log_rejects_in(spark, sink).select(F.col("log_id")).collect()) == [2, 3, 4]
    assert told == ["batch 0: 3 rows, 1 errors", "batch 1: 3 rows, 0 errors", "batch 2: 4 rows, 1 errors"]
