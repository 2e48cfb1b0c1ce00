from collections import Counter

from pyspark.sql import functions as F

from tessera.plans import clicks, words
from tessera.session import new_folder, read_table


def _user(line):
    pieces = words.java_space_split(line)
    return pieces[2] if len(pieces) > 2 else None


def test_blacklist_filter_against_python(spark, tables):
    c = read_table(spark, tables, "ad_click_lines")
    b = read_table(spark, tables, "click_blacklist")
    blocked = {r.user_name for r in b.collect() if r.enabled is True}
    want = Counter((r.click_id, r.line) for r in c.collect() if _user(r.line) is None or _user(r.line) not in blocked)
    got = Counter(tuple(r) for r in clicks.without_blocked(c, b).collect())
    assert got == want


def test_blacklist_flags(spark):
    # Made-up clicks and blacklist entries.
    cl = spark.createDataFrame([(1, "1 1001 loud"), (2, "1 1001 quiet"), (3, "1 1001 Quiet"), (4, "1 1001"),
                                (5, "1 1001 off"), (5, "1 1001 off")], "click_id long, line string")
    bl = spark.createDataFrame([("loud", False), ("loud", True), ("quiet", True), ("off", False), ("off", None),
                                (" quiet", True)], "user_name string, enabled boolean")
    assert sorted(r.click_id for r in clicks.without_blocked(cl, bl).collect()) == [3, 4, 5, 5]


def test_lookup_paths_agree(spark, tables):
    c = read_table(spark, tables, "ad_click_lines")
    cat = read_table(spark, tables, "ad_catalog")
    a = Counter(tuple(r) for r in clicks.with_advertiser(c, cat).collect())
    b = Counter(tuple(r) for r in clicks.with_advertiser_per_partition(c, cat).collect())
    assert a == b and sum(a.values()) == c.count()
    assert any(ad is not None and adv is None for _, ad, adv in a)


def test_parse_click_function_equals_builtin_fields(spark, tables):
    c = read_table(spark, tables, "ad_click_lines")
    by_fn = Counter(tuple(r) for r in clicks.parsed_by_function(c).collect())
    f = clicks.with_fields(c)
    from tessera.functions import strict_integer
    builtin = f.select("click_id", strict_integer("click_time").alias("t"), strict_integer("ad").alias("a"),
                       "user_name")
    assert by_fn == Counter(tuple(r) for r in builtin.collect())


def test_samples(spark, tables):
    c = read_table(spark, tables, "ad_click_lines")
    n = c.count()
    s1 = clicks.sample_fraction(c, 0.33, 7)
    k = s1.count()
    assert abs(k - 0.33 * n) <= 5 * (n * 0.33 * 0.67) ** 0.5
    assert Counter(tuple(r) for r in s1.collect()) == Counter(tuple(r) for r in clicks.sample_fraction(c, 0.33, 7).collect())
    full = Counter(tuple(r) for r in c.collect())
    assert not (Counter(tuple(r) for r in s1.collect()) - full)
    two = clicks.sample_n(c, 2, 5).collect()
    assert len(two) == 2 and two == clicks.sample_n(c, 2, 5).collect()
    assert clicks.sample_n(c.limit(1), 5, 1).count() == 1


def test_partition_export_round_trip(spark):
    # Made-up click lines, some with tabs and carriage returns inside.
    data = [(i, f"{i}\t100{i % 3}\tuser{i}" if i % 4 == 0 else f"{i} 1001 u{i}\r") for i in range(200)] + [(7, "7 1001 u7\r")]
    df = spark.createDataFrame(data, "click_id long, line string").repartition(6)
    back = clicks.export_and_read_back(df, new_folder(spark, "export"))
    assert Counter(tuple(r) for r in back.collect()) == Counter(data)


def test_sets_and_names(spark, tables):
    c = read_table(spark, tables, "ad_click_lines")
    b = read_table(spark, tables, "click_blacklist")
    users = {_user(r.line) for r in c.collect()} - {None}
    assert {r.user_name for r in clicks.listed_clickers(c, b).collect()} == users & {r.user_name for r in b.collect()}
    names = clicks.all_names(c, b)
    assert names.where(F.col("source") == "blacklist").count() == b.count()
    labels = {r.ad_id: r.label for r in clicks.ad_labels(read_table(spark, tables, "ad_catalog")).collect()}
    assert all(lbl.startswith(f"{k}:") for k, lbl in labels.items())


def test_semi_join_keeps_each_row_once(spark):
    # Made-up clicks; "amy" is listed twice.
    cl = spark.createDataFrame([(1, "1 1001 amy"), (2, "1 1001 bob"), (3, "1 1001")], "click_id long, line string")
    bl = spark.createDataFrame([("amy", True), ("amy", False)], "user_name string, enabled boolean")
    assert [r.click_id for r in clicks.clicks_of_listed_users(cl, bl).collect()] == [1]


def test_clicks_per_category(spark, tables):
    c = read_table(spark, tables, "ad_click_lines")
    cat = read_table(spark, tables, "ad_catalog")
    got = {r.category: r.cnt for r in clicks.clicks_per_category(c, cat).collect()}
    via_lookup = clicks.with_advertiser(c, cat).where("advertiser IS NOT NULL").join(cat.select("ad_id", "category"), "ad_id")
    assert got == {r.category: r["count"] for r in via_lookup.groupBy("category").count().collect()}


def test_delay_histogram(spark):
    # Made-up clicks: one arrives 2.5 s after its time, one 95 s after, one has an ISO time.
    from datetime import datetime, timezone
    at = datetime(2025, 6, 2, tzinfo=timezone.utc)
    base = int(at.timestamp() * 1000)
    rows = [(1, at.replace(tzinfo=None), f"{base - 2500} 1001 a"), (2, at.replace(tzinfo=None), f"{base - 95000} 1001 b"),
            (3, at.replace(tzinfo=None), "2025-06-02T00:00:00 1001 c")]
    df = spark.createDataFrame(rows, "click_id long, arrived_at timestamp, line string")
    assert {r.delay_minute: r.cnt for r in clicks.delay_histogram(df).collect()} == {0: 1, 1: 1}


def test_partition_export_to_a_folder_without_a_scheme(spark):
    df = spark.createDataFrame([(1, "1 1001 a"), (2, "2 1002 b")], "click_id long, line string").repartition(2)
    back = clicks.export_and_read_back(df, new_folder(spark, "export-path").removeprefix("file:"))
    assert sorted(map(tuple, back.collect())) == [(1, "1 1001 a"), (2, "2 1002 b")]


def test_per_partition_lookup_keeps_large_ids_next_to_nulls(spark):
    big = 9007199254740993  # not a double
    c = spark.createDataFrame([(1, f"5 {big} amy"), (2, "5 x bob"), (3, "5")], "click_id long, line string").coalesce(1)
    cat = spark.createDataFrame([(big, "acme"), (big - 1, "other"), (None, "none")], "ad_id long, advertiser string")
    got = {r.click_id: (r.ad_id, r.advertiser) for r in clicks.with_advertiser_per_partition(c, cat).collect()}
    assert got == {1: (big, "acme"), 2: (None, None), 3: (None, None)}


def test_samples_do_not_depend_on_file_splits(spark, tables):
    path = f"{tables}/ad_click_lines.parquet"
    small, drawn = spark.conf.get("spark.sql.files.maxPartitionBytes"), []
    try:
        for size in ("128m", "20k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = spark.read.parquet(path)
            part = Counter(map(tuple, clicks.sample_fraction(rows, 0.2, 3).collect()))
            drawn.append((part, clicks.sample_n(rows, 7, 3).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", small)
    assert drawn[0] == drawn[1]


def test_clicks_are_rewritten_as_equal_files(spark, tables):
    rows = clicks.run_click_files_compaction(spark, tables, 5).collect()
    total = read_table(spark, tables, "ad_click_lines").count()
    assert sorted(r.file_no for r in rows) == list(range(5)) and sum(r.n_rows for r in rows) == total
    assert all(abs(r.n_rows - total / 5) <= max(20, total / 100) for r in rows)


def test_number_pieces_are_digits_only(spark):
    lines = spark.createDataFrame([("17\n 5 a",), ("18\r 5 a",), ("+19 5 a",)], "line string")
    assert sorted(r[0] for r in clicks.delay_histogram(lines.selectExpr("line", "timestamp_millis(19) arrived_at")).collect()) == [0]
