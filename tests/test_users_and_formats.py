import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.plans import formats
from tessera.session import new_folder, read_table, unique_name

# Embedded in-memory Derby ships with Spark; it is visible only inside this test process.
DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_format_round_trip_keeps_nulls(spark, tables):
    cat = read_table(spark, tables, "ad_catalog")
    got = formats.format_round_trip(cat, new_folder(spark, "fmt"))
    want = Counter(tuple(r) for r in cat.collect())
    for fmt in formats.ROUND_TRIP_FORMATS:
        part = got.where(F.col("format") == fmt).drop("format")
        assert Counter(tuple(r) for r in part.collect()) == want, fmt


def test_catalog_table_replaced_not_appended(spark, tables):
    cat = read_table(spark, tables, "ad_catalog")
    name = unique_name("ads")
    formats.table_round_trip(cat, name)
    assert formats.table_round_trip(cat, name).count() == cat.count()


# Made-up GBK lines: Chinese text with quotes and commas, an empty line, a CRLF ending, a stray 0xFF byte and a
# two-byte character cut in half at the end.
GBK_RAW = [
    "中文，“引号”, abc 123".encode("gbk"),
    b"",
    "纯文本".encode("gbk") + b"\r",
    "坏".encode("gbk") + b"\xff" + "字节".encode("gbk"),
    "截断".encode("gbk")[:-1],
]


def test_gbk_decode(spark):
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(GBK_RAW)], "line_id long, raw binary")
    got = {r.line_id: r.text for r in formats.decoded_lines(df).collect()}
    assert got[0] == "中文，“引号”, abc 123" and got[1] == "" and got[2] == "纯文本"
    assert got[3] == "坏\ufffd字节" and got[4].startswith("截") and got[4].endswith("\ufffd")


def test_gbk_files_read_as_bytes(spark):
    folder = new_folder(spark, "gbk")
    import os
    local = folder.removeprefix("file:")
    os.makedirs(local)
    with open(f"{local}/a.txt", "wb") as out:
        out.write("第一行\r\n".encode("gbk") + "第二,行".encode("gbk") + b"\n")
    assert sorted(r.text for r in formats.read_charset_files(spark, folder).collect()) == ["第一行", "第二,行"]


def test_gbk_table_against_python(spark, tables):
    import re

    lines = read_table(spark, tables, "gbk_lines")
    want = {}
    for r in lines.collect():
        raw = bytes(r.raw)
        raw = raw[:-1] if raw.endswith(b"\r") else raw
        want[r.line_id] = re.sub("�+", "�", raw.decode("gbk", errors="replace"))
    got = {r.line_id: re.sub("�+", "�", r.text) for r in formats.decoded_lines(lines).collect()}
    assert got == want
