"""Visits, suspicious clicking, endpoint times, log events and unknown JSON fields."""

import json
import math
import random
import re
from collections import defaultdict
from datetime import datetime, timezone

from conftest import plan_text, rows
from tessera.plans import click_users, json_fields, log_events
from tessera.session import read_table
from tessera.sources.catalog import save_as_table


def test_visits_split_only_after_the_gap(spark):
    # Made-up clicks: exactly the gap continues a visit, one millisecond more starts another.
    lines = [(1, "0 7 ann"), (2, "1000 8 ann"), (3, "2001 7 ann"), (3, "2001 7 ann"), (4, "2002 7 bo"), (5, "x 7 ann"),
             (6, "9223372036854775807 7 ann"), (7, "-5 7 bo")]
    got = click_users.click_sessions(spark.createDataFrame(lines, "click_id long, line string"), gap_ms=1000)
    spans = got.selectExpr("user_name", "unix_millis(session_start)", "unix_millis(session_end)", "clicks", "ads")
    assert rows(spans) == [("ann", 0, 1000, 2, 2), ("ann", 2001, 2001, 1, 1), ("bo", -5, -5, 1, 1), ("bo", 2002, 2002, 1, 1)]


def test_blocked_users_stay_blocked(spark, tables):
    clicks = read_table(spark, tables, "ad_click_lines")
    entries = read_table(spark, tables, "click_blacklist").select("user_name", "enabled", "updated_at")
    table = save_as_table(entries, "blocked_twice")
    first = click_users.block_frequent_clickers(clicks, table).collect()
    added = sum(r.newly_blocked for r in first)
    assert added and spark.table(table).count() == entries.count() + added
    second = click_users.block_frequent_clickers(clicks, table).collect()
    assert sorted((r.user_name, r.max_clicks, False) for r in first) == sorted(map(tuple, second))
    assert spark.table(table).count() == entries.count() + added


def _request(line):
    _, found, payload = line.partition(" - ")
    try:
        record = json.JSONDecoder().raw_decode(payload)[0] if payload.startswith("{") else None
    except ValueError:
        return None
    return record if found and record and isinstance(record.get("uri"), str) else None


def test_endpoint_times_against_python(spark, tables):
    lines = read_table(spark, tables, "app_log_lines")
    groups = defaultdict(list)
    for r in {r.log_id: r for r in lines.collect()}.values():
        record = _request(r.line)
        if record:
            endpoint = "/".join("{id}" if re.fullmatch("[0-9]+", p) else p for p in record["uri"].split("/"))
            groups[endpoint, r.received_at.date()].append(record)
    want = []
    for (endpoint, day), records in groups.items():
        costs = sorted(r["costMs"] for r in records if type(r.get("costMs")) is int)
        at = [costs[math.ceil(len(costs) * p / 100) - 1] if costs else None for p in (50, 95)]
        errors = sum(isinstance(r.get("code"), str) and r["code"].startswith("5") for r in records)
        want.append((endpoint, day, len(records), errors, *at))
    assert rows(log_events.endpoint_latency(lines)) == sorted(want, key=repr)


def test_events_take_the_lines_below_them(spark, monkeypatch):
    # Made-up log lines; small blocks, so that events reach over several of them.
    monkeypatch.setattr(log_events, "BLOCK", 3)
    head = "2025-06-02 10:00:00.000 INFO [main] a.B - "
    lines = [(1, "h", "f", "\tlost"), (2, "h", "f", head + "one"), (3, "h", "f", "\tat x"), (4, "g", "f", "\tlost too"),
             (9, "h", "f", ""), (20, "h", "f", "2025-02-30 10:00:00.000 INFO [main] a.B - no such day"),
             (21, "h", "f", head), (22, None, "f", head + "two"), (30, None, "f", "\tat y"), (30, None, "f", "\tat y")]
    random.Random(3).shuffle(lines)
    df = spark.createDataFrame(lines, "log_id long, host string, file_name string, line string")
    events = log_events.save_event_tables(df, "events_small", "rejects_small")
    lost = "2025-02-30 10:00:00.000 INFO [main] a.B - no such day"
    assert rows(events, "log_id", "host", "message") == [
        (2, "h", f"one\n\tat x\n\n{lost}"), (21, "h", ""), (22, None, "two\n\tat y")]
    assert events.first().event_time.astimezone(timezone.utc) == datetime(2025, 6, 2, 10, tzinfo=timezone.utc)
    assert rows(spark.table("tessera_jobs.rejects_small"), "log_id") == [(1,), (4,)]
    assert "event_day" in plan_text(spark.table("tessera_jobs.events_small").where("event_day = '2025-06-02'"))


def test_unknown_fields_are_found_and_loaded(spark):
    # Made-up records.
    lines = ['{"a":1,"b":{"c":true,"d":[1]},"e":null} {"z":1}', '{"a":2.5,"b":{"c":false},"a":3,"f":"1"}', '{"a":1e2,"g":{}}',
             '{"f":2,"h":99999999999999999999}', '{"a":', "[1]", "", None]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = json_fields.load_json_lines(df, "found_records")
    assert rows(got) == [
        ("a", "double", 3), ("b", "struct", 2), ("b.c", "boolean", 2), ("b.d", "array", 1), ("e", "string", 0),
        ("f", "string", 2), ("g", "struct", 1), ("h", "double", 1)]
    table = spark.table("tessera_jobs.found_records")
    assert table.count() == 4
    assert sorted(r.a for r in table.where("a IS NOT NULL").collect()) == [1.0, 3.0, 100.0]
    assert json_fields.load_json_lines(df.where("value = ''"), "no_records").count() == 0
