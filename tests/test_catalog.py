from tessera.session import new_folder, unique_name
from tessera.plans import formats
from tessera.sources import catalog

# Made-up rows with spaces that must survive the delimited round trip.
ROWS = [("a", "x ", 1), (" b", None, 2), ("c,d", "y", None)]
COLUMNS = "product STRING, category STRING, revenue BIGINT"


def test_delimited_table_create_load_recreate(spark):
    path = new_folder(spark, "delimited")
    catalog.write_delimited_file(spark.createDataFrame(ROWS, COLUMNS), path)
    table = unique_name("t")
    name = catalog.recreate_delimited_table(spark, table, COLUMNS)
    catalog.load_delimited_file(spark, path, name)
    catalog.load_delimited_file(spark, path, name)
    got = sorted(map(tuple, spark.table(name).collect()), key=repr)
    assert got == sorted(ROWS * 2, key=repr)
    name = catalog.recreate_delimited_table(spark, table, COLUMNS)
    assert spark.table(name).count() == 0


def test_truncate_and_inserts(spark):
    df = spark.createDataFrame([("a", 80), ("b", 90)], "n string, s long")
    name = catalog.create_table(spark, unique_name("scores"), "name STRING, score STRING")
    catalog.insert_by_position(df, name)
    catalog.truncate(spark, name)
    catalog.insert_by_position(df.where("s > 85"), name)
    assert [tuple(r) for r in spark.table(name).collect()] == [("b", "90")]
    view = unique_name("v")
    df.createOrReplaceTempView(view)
    catalog.insert_from_query(spark, name, f"SELECT * FROM `{view}`")
    assert spark.table(name).count() == 3
    saved = catalog.save_as_table(df, unique_name("saved"), fmt="json")
    catalog.save_as_table(df, saved.split(".")[-1].strip("`"), fmt="json")
    assert spark.table(saved).count() == 2


def test_delimited_text_survives_exactly(spark):
    # Made-up values that delimiters, quotes, line ends and nulls could damage.
    values = ["", " ", None, 'a"b', 'a\\"b', "a\nb", "a\r\nb", "\n", ",", "\\", '"', "NULL", "\\N", " x "]
    df = spark.createDataFrame([(v, v, i) for i, v in enumerate(values)], "product string, category string, revenue long")
    path = new_folder(spark, "exact")
    catalog.write_delimited_file(df, path)
    name = catalog.recreate_delimited_table(spark, unique_name("exact"), "product STRING, category STRING, revenue BIGINT")
    catalog.load_delimited_file(spark, path, name)
    assert sorted(map(tuple, spark.table(name).collect()), key=lambda r: r[2]) == [(v, v, i) for i, v in enumerate(values)]
    for row in formats.format_round_trip(df, new_folder(spark, "exact-formats")).collect():
        assert (row.product, row.category) == (values[row.revenue], values[row.revenue]), row.format
