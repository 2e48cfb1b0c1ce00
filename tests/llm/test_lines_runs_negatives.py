import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives, line_repeats, periodic_runs

BLANK = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _shared_lines():
    """Made-up documents (id, text): shared lines in several spellings, a text whose row is repeated, one id twice."""
    draw = random.Random(4)
    shared = [f"This made-up line number {i} stands in several documents É" for i in range(6)] + ["too short to count"]
    rows = [(None, shared[0]), (None, shared[1] + "\n" + shared[0]), (1, ""), (2, None), (3, "\n\n")]
    for doc in range(10, 50):
        lines = [draw.choice([str, str.upper, lambda x: f"\t{x} \r"])(draw.choice(shared)) for _ in range(draw.randint(0, 5))]
        lines += [f"line of document {doc} alone, long enough to be looked at"] * draw.randint(0, 3)
        rows.append((doc, "\n".join(draw.sample(lines, len(lines)))))
    return [*rows, rows[-1], rows[-2], (rows[-3][0], shared[2] + "\nanother text of the same id")]


@pytest.mark.parametrize("common", [line_repeats.COMMON, 2])
def test_shared_lines_stay_in_the_last_document_only(spark, monkeypatch, common):
    monkeypatch.setattr(line_repeats, "COMMON", common)
    rows = _shared_lines()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    docs = docs.withColumns({c: F.lit("x") for c in ("doc", "body", "hash", "kept", "n_lines")})
    holders = {}

    def key(line):
        return line.strip(BLANK).translate(LOWER)

    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(-1 if doc is None else doc)
    expected = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            found = holders[key(line)]
            if len(key(line)) < 40 or len(found) < 5 or max(found) == (-1 if doc is None else doc):
                kept.append(line)
        expected.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    got = [tuple(r) for r in line_repeats.drop_shared_lines(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert sum(r[2] for r in expected) > 20
    assert line_repeats.drop_shared_lines(docs.limit(0)).count() == 0


def test_keep_bitmaps_hold_runs_of_lines(spark):
    row = spark.sql("SELECT array(0, 3, 4) AS gone, 6 AS n, 'a\nb\nc\nd\ne\nf' AS text, array(0, 1) AS every")
    kept = line_repeats.kept_runs(F.col("gone"), F.col("n"))
    none = line_repeats.kept_runs(F.col("every"), F.lit(2))
    got = row.select(kept.alias("kept"), none.alias("none"), line_repeats.kept_text(F.col("text"), kept).alias("text")).first()
    assert [tuple(r) for r in got.kept] == [(1, 2), (5, 1)] and got.none == [] and got.text == "b\nc\nf"


def _runs(words):
    """Every periodic run by its definition."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            part = words[at : at + length]
            smaller = any(part[q:] == part[:-q] for q in range(1, period))
            if end > at and length >= max(6, 4 * period) and not smaller:
                found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _periodic_texts():
    """Made-up texts with runs of many periods, next to and inside each other, and none."""
    draw = random.Random(7)
    texts = ["", None, "a", "a " * 5, "a " * 6, "a b " * 4, "a b c " * 3, " x x\t" * 9, "ab cd " * 400]
    for _ in range(60):
        words = []
        for _ in range(draw.randint(1, 5)):
            unit = draw.choices("abcdef" if draw.random() < 0.5 else [f"w{i}" for i in range(90)], k=draw.choice([1, 2, 3, 7, 20, 60]))
            words += (unit * 12)[: draw.randint(1, 8 * len(unit))]
        texts.append(draw.choice([" ", "\n", " \t"]).join(words))
    return [*texts, texts[-1], " ".join((["p", "q", "r"] * 4 + ["s"]) * 5)]


@pytest.mark.parametrize("slice_words", [periodic_runs.SLICE, 50])
def test_periodic_runs_match_brute_force(spark, slice_words):
    texts = _periodic_texts()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    if slice_words == periodic_runs.SLICE:
        got = {r.doc_id: r for r in periodic_runs.run_digests(docs.withColumns({"start": F.lit(0), "runs": F.lit("x")})).collect()}
        for i, text in enumerate(texts):
            words = (text or "").encode().split()
            runs = _runs(words)
            gone = {at for start, length, period in runs for at in range(start + period, start + length)}
            best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else (None,) * 3
            listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
            left = b" ".join(w for at, w in enumerate(words) if at not in gone)
            expected = (i, len(runs), *best, 1000 * best[1] // best[2] if runs else None)
            assert tuple(got[i]) == (*expected, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(left).hexdigest())
        assert periodic_runs.run_digests(docs.limit(0)).count() == 0
    for text in texts:
        words = (text or "").encode().split()
        assert next(periodic_runs._search([words, words]))[0] == _runs(words)


def test_scores_are_exact():
    draw = np.random.default_rng(3)
    for size, width in ((5, 1), (300, 64), (1 << 20, 600), (1 << 24, 200)):
        left, right = (draw.integers(-size, size, (9, width), endpoint=True) for _ in range(2))
        exact = left.astype(object) @ right.astype(object).T
        assert (hard_negatives.exact_scores(left, right) == exact).all()


@pytest.mark.parametrize("block", [hard_negatives.BLOCK, 40])
def test_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(4, 6))
    rows = []
    for i in range(150):
        label = int(i % 4 if i % 3 else 1)
        rows.append((i, label, [float(x) for x in centres[draw.integers(4)] + draw.normal(size=6) / 3]))
    rows += [(200 + i, i % 4, rows[5][2]) for i in range(12)]  # ties
    odd = [(300, None, rows[0][2]), (310, 1, None), (320, 1, [1.0, None]), (330, 1, [float("nan")] * 6), (None, 1, rows[0][2])]
    odd += [(340, 1, [float("inf")] * 6), (350, 1, [1e30] * 6), rows[7], (360, 2, []), (370, 9, rows[3][2])]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")
    table = table.withColumns({c: F.lit("x") for c in ("id", "vector", "rank", "score")}).repartition(3)
    own = rows + odd[-2:]
    ids, labels = np.array([r[0] for r in own]), np.array([r[1] for r in own])
    whole = np.array([[int(np.floor(256 * x)) for x in r[2]] or [0] * 6 for r in own])
    expected = []
    for at in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[at]
        order = np.lexsort((ids, -scores))
        near = [i for i in order if labels[i] == labels[at] and i != at][:5]
        for i in near:
            far = [j for j in order if labels[j] != labels[at] and 50 * scores[i] <= 100 * scores[j] <= 95 * scores[i]][:3]
            expected += [tuple(map(int, (ids[at], ids[i], n, ids[j], scores[i], scores[j]))) for n, j in enumerate(far, 1)]
    got = hard_negatives.mine_negatives(table, F.col("id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(expected) and len(expected) > 50
    assert hard_negatives.mine_negatives(table.limit(0), F.col("id") % 10 == 0).count() == 0
