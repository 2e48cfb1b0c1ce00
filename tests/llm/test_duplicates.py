import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import repeats, simhash
from tessera.llm.components import connected_components
from tessera.llm.fm_index import FmIndex

SCHEMA = "doc_id long, text string"


def _texts(seed, count=60):
    """Made-up texts: near copies, shared passages, periodic text, short and empty ones."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    passage = draw.choices(words, k=35)
    texts = []
    for i in range(count):
        own = draw.choices(words, k=draw.randint(0, 120))
        if i % 5 == 1:
            own[10:10] = passage
        if i % 7 == 2 and texts[-1]:
            own = texts[-1].split()
            own[len(own) // 2 : len(own) // 2 + 1] = ["changed"]
        if i % 11 == 3:
            own += ["a", "b", "c"] * 30
        texts.append(draw.choice([" ", "\n", " \t"]).join(own))
    return [*texts, texts[1], texts[1], "", None, "\u00a0 one"]


def _docs(spark, texts):
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).withColumns({c: F.lit("x") for c in ("fingerprint", "spans", "doc")})


@pytest.mark.parametrize("common", [repeats.COMMON, 3])
def test_repeats_match_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    texts = _texts(1)
    got = {r.doc_id: r for r in repeats.remove_repeats(_docs(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        kept = b" ".join(w for at, w in enumerate(words) if at not in gone)
        r = got[i * 3]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    assert repeats.remove_repeats(_docs(spark, texts).limit(0)).count() == 0


def test_common_phrases_do_not_fill_a_shard(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON", 8)
    draw = random.Random(7)
    phrases = [" ".join(f"p{i}x{k}" for k in range(6)) for i in range(10)]
    texts = [" ".join(f"{p} " + " ".join(f"u{draw.getrandbits(40)}" for _ in range(20)) for p in phrases) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc long, text string")
    pieces = repeats.shard_pieces(docs).where("words IS NOT NULL")
    assert pieces.count() > 60 and pieces.groupBy("anchor").count().agg(F.max("count")).first()[0] <= 8


def test_index_finds_first_places():
    draw = np.random.default_rng(3)
    symbols = draw.integers(0, 3, 400)
    starts = np.arange(400 - 5)
    found = FmIndex(symbols, 5).first_places(starts, 5)
    text = symbols.tolist()
    want = [next(j for j in range(i + 1) if text[j : j + 5] == text[i : i + 5]) for i in starts]
    assert found.tolist() == want


def test_simhash_votes():
    import xxhash

    assert simhash.simhash(None) == simhash.simhash(" \n") == 0
    assert simhash.simhash("One  TWO") == xxhash.xxh64_intdigest("one two", 42)
    words = "the Cat sat on the cat sat on É".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).lower().replace("é", "É"), 42) for i in range(7)]
    assert simhash.simhash(" ".join(words)) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3.5)


@pytest.mark.parametrize("dense", [simhash.DENSE, 30])
def test_near_copies_match_brute_force(spark, dense):
    draw = random.Random(5)
    centres = [draw.getrandbits(64) for _ in range(30)]
    prints = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3))) for c in centres for _ in range(20)}
    prints = sorted(prints)
    signed = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    links = simhash.link_fingerprints(spark.createDataFrame(signed, "fingerprint long, head long"), 2, dense)
    got = {r.node: r.component for r in connected_components(links).collect()}
    label = list(range(len(prints)))
    for _ in prints:
        new = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
        if new == label:
            break
        label = new
    assert [got.get(i, i) for i in range(len(prints))] == label


def test_dense_groups_are_cut_again(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TOGETHER", 100)
    near = [(c << 40 | 1 << a | 1 << b, 0) for c in range(3) for a in range(20) for b in range(a)]
    prints = spark.createDataFrame([(p, i) for i, (p, _) in enumerate(near)], "fingerprint long, head long")
    sizes = simhash.group_fingerprints(prints, 2, 64).groupBy("mask", "shared").count().collect()
    assert max(r["count"] for r in sizes) <= 64
    got = connected_components(simhash.link_fingerprints(prints, 2, 64)).collect()
    assert len(got) == len(near) and {r.component for r in got} == {0}


def test_links_found_at_different_depths_form_one_group(spark):
    base = {10, 11, 12, 13}
    bits = [base, base | {20}, base | {21}, {12, 13, 20}, {12, 13, 20, 50}, {10, 11, 21}, {10, 11, 21, 50}]
    prints = [(sum(1 << (63 - b) for b in p), i) for i, p in enumerate(bits)]
    links = simhash.link_fingerprints(spark.createDataFrame(prints, "fingerprint long, head long"), 2)
    assert {r.node: r.component for r in connected_components(links).collect()} == dict.fromkeys(range(7), 0)


def test_linking_keeps_earlier_links():
    draw = np.random.default_rng(6)
    for _ in range(200):
        root, label = np.arange(40), list(range(40))
        for _ in range(4):
            i, j = draw.integers(0, 40, (2, 8))
            root = simhash._connect(root, i, j)
            for a, b in zip(i, j):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
        assert root.tolist() == label


def test_near_duplicates_of_odd_rows(spark):
    got = {r.doc_id: r for r in simhash.near_duplicates(_docs(spark, _texts(2))).collect()}
    assert len(got) == 65 and got[62 * 3].component_id == got[63 * 3].component_id == 62 * 3
    assert got[62 * 3].fingerprint == "0" * 16 and got[60 * 3].component_id == got[61 * 3].component_id <= 3


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = connected_components(edges.unionByName(spark.createDataFrame([(900, 905), (905, 901), (7, 7)], "a long, b long"))).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(201)} | {900: 900, 901: 900, 905: 900}


def test_repeated_rows_and_keys_lose_no_text(spark):
    draw = random.Random(9)
    first, second = (" ".join(draw.choices([f"w{i}" for i in range(400)], k=40)) for _ in range(2))
    rows = [(1, first), (1, first), (2, first + " end"), (3, second), (3, first + " other"), (4, second)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    removed = sorted((r.doc_id, r.n_words, r.n_removed) for r in got)
    assert removed[:3] == [(1, 40, 0), (1, 40, 0), (2, 41, 40)]
    # One of the two texts of document 3 is searched, the other one stays whole.
    assert removed[3:5] in ([(3, 40, 0), (3, 41, 0)], [(3, 40, 0), (3, 41, 40)])
    assert removed[5] == (4, 40, 40 if removed[4] == (3, 41, 0) else 0)
