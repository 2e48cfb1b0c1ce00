import os

from tessera.session import new_folder
from tessera.sources.files import read_byte_lines, read_text_lines, write_text_lines


def test_text_lines_keep_carriage_returns_and_empty_lines(spark):
    folder = new_folder(spark, "text").removeprefix("file:")
    os.makedirs(f"{folder}/nested")
    with open(f"{folder}/nested/a.txt", "wb") as out:
        out.write(b"one\r\n\ntwo\rthree\n")
    lines = [r.value for r in read_text_lines(spark, folder).collect()]
    assert lines == ["one\r", "", "two\rthree"]
    raw = [bytes(r.raw) for r in read_byte_lines(spark, folder).collect()]
    assert raw == [b"one\r", b"", b"two\rthree"]


def test_minimum_partitions_and_write_refuses_existing_folder(spark):
    df = spark.createDataFrame([(str(i),) for i in range(50)], "v string").coalesce(1)
    folder = new_folder(spark, "lines").removeprefix("file:")
    write_text_lines(df, "v", folder)
    assert read_text_lines(spark, folder, min_partitions=4).rdd.getNumPartitions() >= 4
    try:
        write_text_lines(df, "v", folder)
        raised = False
    except Exception:
        raised = True
    assert raised
    assert sorted(r.value for r in read_text_lines(spark, folder).collect()) == sorted(str(i) for i in range(50))
