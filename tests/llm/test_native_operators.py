import hashlib
import zlib

from pyspark.sql import functions as F

from tessera.llm import fingerprints, mixing, sharding

# Made-up documents with nulls, an empty text, repeats and extra columns that clash with result names.
ROWS = [(5, "b", "one two three", 1), (9, "a", "", 1), (2, None, None, 1), (7, "a", "one two three", 1)]
ROWS += [(i, "ab"[i % 2], f"Line {i}. And so, more\nwords of document {i} | end\n" * (1 + i % 4), 1) for i in range(20, 60)]
SCHEMA = "doc_id long, source string, text string, size int"


def _docs(spark, rows=ROWS):
    return spark.createDataFrame(rows, SCHEMA).withColumns({"shard": F.lit("x"), "fingerprint": F.lit("y"), "target": F.lit(0)})


def test_shards_grow_into_the_new_one_only(spark):
    got = sharding.assign_shards(_docs(spark), 5).collect()
    texts = {r[0]: (r[2] or "").encode() for r in ROWS}
    assert len(got) == len(ROWS)
    for r in got:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id]))
        assert r.grown_shard in (r.shard, 5)
    for shard in range(5):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(_docs(spark, []), 5).count() == 0


def test_jump_hash_is_balanced_and_consistent(spark):
    keys = spark.range(20000).select("id", *[sharding.jump_shard(F.col("id"), n).alias(f"s{n}") for n in (1, 6, 7)])
    sizes = {r.s7: r["count"] for r in keys.groupBy("s7").count().collect()}
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) < 1.1 * 20000 / 7
    assert keys.where("s1 <> 0 OR (s6 <> s7 AND s7 <> 6)").count() == 0
    assert abs(keys.where("s6 <> s7").count() - 20000 / 7) < 300


def test_versions_are_compared(spark):
    text = "One line, here.\nAnother line, there.\nA third.\n"
    # Made-up versions: unchanged, changed at the end, without a text, and a repeated id.
    rows = [(1, text, text, None), (2, text, text + "More.", text), (3, None, "", ""), (3, "", "a b", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string").withColumn("fingerprint", F.lit(1))
    same, longer, *empty = fingerprints.compare_versions(docs).orderBy("doc_id", "near_edited").collect()
    assert same.fingerprint == same.edited_fingerprint == longer.fingerprint != longer.edited_fingerprint
    assert (same.near_edited, same.near_other, same.first_paragraph) == (1, 0, None)
    assert 0 < longer.near_edited < 1 and (longer.near_other, longer.first_paragraph) == (1, 4)
    assert longer.edited_sha256 == hashlib.sha256((text + "More.").encode()).hexdigest() and longer.n_chars == len(text)
    assert [(r.near_edited, r.near_other, r.n_chars) for r in empty] == [(0, 0, 0), (1, 1, 0)]
    assert empty[0].fingerprint == empty[1].fingerprint == empty[1].edited_fingerprint
    assert fingerprints.compare_versions(docs.limit(0)).count() == 0


def test_fingerprints_locate_edits(spark):
    lines = [f"Paragraph {i} says this." for i in range(40)]
    changed = lines[:25] + ["Something else."] + lines[26:]
    df = spark.createDataFrame([("\n".join(lines), "\n".join(changed))], "a string, b string")
    a, b = (fingerprints.passage_hashes(F.col(c)) for c in "ab")
    found = df.select(
        fingerprints.first_difference(fingerprints.paragraph_hashes(a), fingerprints.paragraph_hashes(b)), fingerprints.likeness(a, b)
    ).first()
    assert found[0] == 26 and 0.9 < found[1] < 1


def _targets(sizes, share, weights, limit):
    """Sharing out by repeated rounds: the definition, in plain Python."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = share * sum(sizes.values()), set()
    while True:
        left = total - sum(limit * sizes[s] for s in capped)
        unit = left / (sum(weight[s] for s in order if s not in capped) or 1)
        over = {s for s in order if s not in capped and unit * weight[s] > limit * sizes[s] + 1e-9}
        if not over:
            return {s: limit * sizes[s] if s in capped else unit * weight[s] for s in order}
        capped |= over


def test_mix_meets_its_targets(spark):
    rows = [(i, [None, "a", "b", "c", "É"][i % 5] if i % 3 else "a", "w " * (i * 7919 % 50), 1) for i in range(1500)]
    got = mixing.mix_sources(_docs(spark, rows)).collect()
    sizes = {}
    for r in rows:
        sizes[r[1]] = sizes.get(r[1], 0) + r[0] * 7919 % 50
    want = _targets(sizes, 1.5, (3, 1, 2), 2)
    source = {r[0]: r[1] for r in rows}
    assert len(got) == len(rows)
    for name, target in want.items():
        mine = [r for r in got if source[r.doc_id] == name]
        assert all(abs(r.target - target) < 1e-6 * target and r.source_size == sizes[name] for r in mine)
        assert abs(sum(r.taken for r in mine) - target) <= 50
    assert all(r.taken == r.copies * r.size <= 2 * r.size for r in got)
    again = mixing.mix_sources(_docs(spark, rows).repartition(5)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))


def test_mix_of_odd_tables(spark):
    assert mixing.mix_sources(_docs(spark, [])).count() == 0
    assert mixing.mix_sources(_docs(spark, ROWS[1:3])).selectExpr("sum(taken)").first()[0] == 0
    docs = _docs(spark)
    taken = mixing.take_copies(docs, mixing.mix_sources(docs))
    assert taken.columns == docs.columns and taken.where("doc_id IN (2, 9)").count() == 0


def test_small_sources_come_near_their_target(spark):
    rows = [(i if i % 11 else None, f"s{i % 12}", "w " * (20 + i * 7919 % 900), 1) for i in range(12 * 14)]
    docs = _docs(spark, rows + rows[1:4])  # some rows twice, some without an id
    got = mixing.mix_sources(docs)
    assert got.count() == len(rows) + 3 and got.where("taken > 2 * size OR taken < 0").count() == 0
    sources = got.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert len(sources) == 12 and all(abs(r.taken - r.target) < 0.02 * r.target for r in sources)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, mixing.mix_sources(docs.repartition(7)).collect()))
