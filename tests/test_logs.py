import re
from collections import Counter


from conftest import plan_text
from tessera.plans import logs
from tessera.session import read_table


def _python_code(line):
    # Brute-force twin of the code rule.
    for piece in line.split(","):
        if piece.startswith('"code":"'):
            return piece[8:-1] if len(piece) > 8 else None
    return None


def test_codes_of_whole_table_against_python(spark, tables):
    lines = read_table(spark, tables, "app_log_lines")
    data = lines.select("host", "file_name", "line").collect()
    got = {(r.code): r.cnt for r in logs.count_by_code(lines).collect()}
    want = Counter(c for c in (_python_code(r.line) for r in data) if c is not None)
    assert got == dict(want)
    by_host = {(r.host, r.code): r.cnt for r in logs.count_by_code(lines, "host").collect()}
    assert by_host == dict(Counter((r.host, _python_code(r.line)) for r in data if _python_code(r.line) is not None))
    summed = Counter()
    for (_, code), n in by_host.items():
        summed[code] += n
    assert summed == want


def test_host_code_grid_fills_zeros(spark):
    # Made-up log lines.
    rows = [("h1", 'a,"code":"200"}'), ("h1", 'a,"code":"200"}'), ("h2", 'a,"code":"404",x'),
            (None, 'a,"code":"500",x'), ("h3", "no code here")]
    df = spark.createDataFrame(rows, "host string, line string")
    got = {(r.host, r.code): r.cnt for r in logs.host_code_grid(df).collect()}
    hosts, codes = ["h1", "h2", "h3"], ['200"', "404", "500"]
    assert set(got) == {(h, c) for h in hosts for c in codes}
    assert got[("h1", '200"')] == 2 and got[("h2", "404")] == 1 and got[("h3", "500")] == 0


def test_label_codes(spark):
    counts = spark.createDataFrame([("200", 3), ("500\"", 1), (" 200", 2), ("301", 1)], "code string, cnt long")
    got = {r.code: r.label for r in logs.label_codes(counts).collect()}
    assert got == {"200": "ok", '500"': None, " 200": None, "301": "redirect"}


def test_cached_counts_agree(spark, tables):
    lines = read_table(spark, tables, "app_log_lines")
    row = logs.count_lines_cached(lines).first()
    assert (row.n_lines, row.runs) == (lines.count(), 6)
    assert not lines.is_cached


def test_code_count_plan_is_jvm_only_with_partial_aggregation(spark, tables):
    plan = plan_text(logs.count_by_code(read_table(spark, tables, "app_log_lines")))
    assert len(re.findall(r"HashAggregate", plan)) >= 2
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_levels_and_late_rows(spark):
    # Made-up log lines; the second arrives two minutes after its event time.
    from datetime import datetime
    rows = [(1, datetime(2025, 6, 2, 0, 0, 1), "2025-06-02 00:00:00.500 INFO [t] a - x"),
            (2, datetime(2025, 6, 2, 0, 2, 0), "2025-06-02 00:00:00.000 WARN [t] b - y"),
            (3, datetime(2025, 6, 2, 0, 3, 0), "\tat com.example.A.b(A.java:1)"),
            (4, datetime(2025, 6, 2, 0, 3, 0), "")]
    df = spark.createDataFrame(rows, "log_id long, received_at timestamp, line string")
    assert {r.level: r.cnt for r in logs.count_by_level(df).collect()} == {"INFO": 1, "WARN": 1}
    late = logs.late_rows(df, 60_000).collect()
    assert [(r.log_id, r.delay_ms) for r in late] == [(2, 120_000)]


def test_distinct_log_lines_are_hashed_not_sorted(spark, odd_tables):
    lines = read_table(spark, odd_tables, "app_log_lines").select("log_id", "received_at", "host", "file_name", "line")
    got = logs.run_distinct_log_lines(spark, odd_tables)
    assert Counter(map(tuple, got.collect())) == Counter(set(map(tuple, lines.collect())))
    assert "Sort" not in plan_text(got)


def test_error_lines_per_file_and_hour(spark):
    # Made-up log lines.
    rows = [("a", "2025-06-02 10:59:59.999 ERROR [t] x - y"), ("a", "2025-06-02 10:00:00.000 ERROR"), ("a", "2025-06-02 10:00:00.000 ERRORS x"),
            ("a", "2025-13-02 10:00:00.000 ERROR x"), ("b", "\tat ERROR"), ("b", "2025-06-02 11:00:00.000 INFO ERROR")]
    got = logs.errors_per_file_and_hour(spark.createDataFrame(rows, "file_name string, line string")).collect()
    assert [(r.file_name, str(r.hour), r.cnt) for r in got] == [("a", "2025-06-02 10:00:00", 2)]
