import os
from collections import Counter
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from tessera.session import new_folder
from tessera.streaming.sources import row_files

EPOCH = 1_750_000_000  # a whole multiple of 10 seconds
OPTIONS = {"maxFileAge": "3650d"}


def _drop_file(folder, name, lines, at):
    """Write a text file whose modification time is ``at`` seconds after EPOCH."""
    folder = folder.removeprefix("file:")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("".join(line + "\n" for line in lines))
    ns = int((EPOCH + at) * 1e9)
    os.utime(path, ns=(ns, ns))


def _ts(at):
    return datetime.fromtimestamp(EPOCH + at, tz=timezone.utc).replace(tzinfo=None)


FILES = [("f1", ["a b", "a"], 0), ("f2", ["b  c "], 3), ("f3", ["", "   "], 7), ("f4", ["a"], 12)]


def _folders(spark, label):
    return new_folder(spark, label), new_folder(spark, label + "-sink"), new_folder(spark, label + "-ckpt")


def test_running_totals_are_whole_after_every_batch(spark):
    from tessera.streaming.totals import RunningTable

    folder = new_folder(spark, "totals")
    table = RunningTable(spark, folder, "word string, cnt bigint", ["word"])
    assert table.read().count() == 0
    batches = [[("a", 2), (None, 1)], [("a", 1), ("b", 5)], [], [("b", 1)]]
    want = Counter()
    for number, rows in enumerate(batches):
        for _ in range(2):  # a batch that is repeated changes nothing
            table.add(spark.createDataFrame(rows, "word string, cnt bigint"), number)
        want.update(dict(rows))
        assert {r.word: r.cnt for r in table.read().collect()} == dict(want)
    assert len(os.listdir(folder.removeprefix("file:"))) == 2


# Made-up click messages and blacklist.
CLICKS = [(1, 0.5, "1000 1001 amy"), (2, 1.0, "1001 1002 bob"), (3, 6.0, "1002 1001 amy"), (3, 6.0, "1002 1001 amy"),
          (4, 11.0, "x 1003"), (5, 12.0, "1005 1001 cat")]
BLACKLIST = [("bob", True), ("amy", False), ("cat", None)]


def _click_stream(spark, label):
    src, sink, ckpt = _folders(spark, label)
    rows = spark.createDataFrame([(i, _ts(at), line) for i, at, line in CLICKS], "click_id long, arrived_at timestamp, line string")
    rows.repartitionByRange(3, "arrived_at").write.parquet(src)
    stream = row_files(spark, src, "click_id long, arrived_at timestamp, line string", max_files_per_trigger=1,
                       options=OPTIONS)
    return rows, stream, sink, ckpt


def test_update_state_by_key_keeps_and_forgets(spark):
    from tessera.streaming.sinks import batch_writer, read_batches, run_to_end
    from tessera.streaming.state import update_state_by_key

    src, sink, ckpt = _folders(spark, "keyed")
    schema = "k string, v bigint"

    def total(key, chunks, old):
        values = [int(x) for chunk in chunks for x in chunk["v"]]
        if 0 in values:
            return None
        return ((old[0] if old else 0) + sum(values),)

    def run():
        stream = row_files(spark, src, schema, max_files_per_trigger=1, options=OPTIONS)
        states = update_state_by_key(stream, ["k"], total, "total bigint")
        run_to_end(states.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), ckpt)

    spark.createDataFrame([("a", 1), ("b", 2)], schema).coalesce(1).write.mode("append").parquet(src)
    run()
    spark.createDataFrame([("a", 4), ("b", 0)], schema).coalesce(1).write.mode("append").parquet(src)
    run()
    rows = sorted((r.batch_id, r.k, r.total) for r in read_batches(spark, sink, "k string, total bigint").collect())
    assert [(k, t) for _, k, t in rows] == [("a", 1), ("b", 2), ("a", 5)]
