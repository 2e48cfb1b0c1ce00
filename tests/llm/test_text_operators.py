import os
import random

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from tessera.llm import pieces, private_data, quality_model, quality_rules, urls

ODD = [(1, None), (2, ""), (3, " \n\t"), (3, "same"), (4, "x" * 50000), (5, "a b c " * 9000)]


def _docs(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.withColumns({c: F.lit("x") for c in ("ids", "score", "spans", "kept", "quality", "label")})


def test_pieces_restore_any_text_and_score_best():
    codec = pieces.PieceCodec([("▁", -1.0), ("a", -2.0), ("b", -2.5), ("ab", -3.0), ("▁a", -2.8), ("bab", -3.2), None, ("▁▁", -1.5)], [6] * 256)
    pieces_of = {e[0].replace("▁", " "): e[1] for e in codec.vocabulary if e}

    def best(text):
        scores = [0.0]
        for end in range(1, len(text) + 1):
            scores.append(max(scores[i] + pieces_of[text[i:end]] for i in range(end) if text[i:end] in pieces_of))
        return scores[-1]

    draw = random.Random(2)
    for _ in range(300):
        text = "".join(draw.choices(" ab", k=draw.randint(1, 14)))
        ids = codec.encode(text)
        assert codec.decode(ids) == text
        assert abs(sum(codec.vocabulary[i][1] for i in ids) - best(" " + text)) < 1e-9


def test_ids_are_those_of_the_model():
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    codec = pieces.load_codec()
    names = [e[0].replace("▁", " ") for e in codec.vocabulary if e]
    draw = random.Random(8)
    # Made-up texts of pieces in any order, runs of spaces and characters without a piece.
    texts = ["the international", *("a" + " " * n + end for n in range(1, 40) for end in ("", "the", "😀"))]
    texts += ["".join(draw.choices(names, k=5) + draw.choices(" \n\tabeinrst\U0001f600", k=9)) for _ in range(3000)]
    assert [codec.encode(t) for t in texts] == [model.encode(t) for t in texts]


def test_encoded_documents_are_restored(spark):
    # Made-up texts; the third holds the sign that stands for a space in the pieces.
    rows = [*ODD, (6, "Ein  Tag \n im ▁ Mai, 梦 \U0001f600 é "), (7, "the cat")]
    got = pieces.encode_documents(_docs(spark, rows)).collect()
    assert len(got) == len(rows) and all(r.restored and r.n_pieces == len(r.ids) for r in got)
    assert {r.n_pieces for r in got if r.doc_id in (1, 2)} == {0}


# Made-up personal data.
PRIVATE = "Jo jo.doe@mail.example.org 10.0.0.1 300.1.1.1 or 4111 1111 1111 1111 and +1 (555) 010-9999 not 4111 1111 1111 1112"


def test_patterns_and_field():
    spans = private_data.pattern_spans(PRIVATE)
    assert [(k, PRIVATE[s:e]) for k, s, e in spans] == [
        ("email", "jo.doe@mail.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999")]
    model = private_data.shape_model()
    text = "In 1999 he rang (212) 555-0199, then left 12 notes."
    assert [(k, text[s:e]) for k, s, e in private_data.model_spans([text], model)[0]] == [("phone", "(212) 555-0199")]
    a, b = private_data.find_spans(["card 4111-1111-1111-1111 a@b@c.de", None], model)
    assert [k for k, _, _ in a[0]] == ["email", "card"] and set(a[0]) <= set(a[1]) and b == ([], [])


def test_field_decodes_like_brute_force():
    from itertools import product

    from tessera.llm.crf import Crf

    draw = np.random.default_rng(1)
    model = Crf(("x", "y", "z"), {"p": 0, "q": 1}, draw.normal(size=(2, 3)), draw.normal(size=(3, 3)), draw.normal(size=(2, 3)))
    sequences = [[["p"], ["q", "p"], [], ["q"]], [["q"]], [["p"], ["q"]]]
    for sequence, got in zip(sequences, model.decode(sequences)):
        scores = model._scores(sequence)

        def total(path):
            inner = sum(scores[i, k] for i, k in enumerate(path)) + sum(model.pairs[a, b] for a, b in zip(path, path[1:]))
            return inner + model.ends[0, path[0]] + model.ends[1, path[-1]]

        assert got == [model.labels[k] for k in max(product(range(3), repeat=len(sequence)), key=total)]


def test_personal_data_of_odd_rows(spark):
    docs = _docs(spark, [*ODD, (6, PRIVATE), (7, "1" * 30000)])
    got = private_data.find_personal_data(docs)
    assert got.count() == 8 and got.where("spans <> ''").count() == 1
    masked = docs.select("doc_id", private_data.mask_text(F.col("text")).alias("t")).collect()
    assert {r.doc_id: r.t for r in masked}[6].startswith("Jo [email] [ip] 300.1.1.1 or [card] and [phone] not") and masked[0].t is None


def test_line_rules():
    clean = "A plain sentence follows here. " * 2 + "It has many different words in it, as prose usually does.\n"
    text = "".join(f"{i} {clean}" for i in "abcdefgh") + "Home | News | Sport | Contact\nall rights reserved\n"
    r = quality_rules.judge(text)
    assert r["kept"] is (not r["base_failed"]) and "Home" not in r["cleaned"] and "reserved" not in r["cleaned"]
    words = "x y z x y z q x y z".split()
    assert quality_rules.repeated_words([w.encode() for w in words]) == 9
    assert quality_rules.judge("a\n\na\n a\n")["n_dup_lines"] == 1
    assert quality_rules.judge("é# |")["word_chars"] == 3 and quality_rules.judge("é# |")["n_symbols"] == 2
    menu = " ".join(f"word{i} |" for i in range(80))
    assert not quality_rules.judge(menu)["base_failed"] and not quality_rules.judge(menu)["kept"]


def test_line_rules_of_odd_rows(spark):
    got = quality_rules.clean_lines(_docs(spark, ODD)).collect()
    assert len(got) == len(ODD) and not any(r.kept for r in got)


def test_classifier_separates_held_out_documents(spark):
    draw = random.Random(4)
    words = [f"{a}{b}" for a in ("ta", "re", "no", "mi") for b in ("le", "sun", "gar", "do", "pin")]
    rows = [(i, " ".join(draw.choices(words, k=60)) + "." if i % 3 else " | ".join(draw.choices(words, k=60))) for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(900)] + [(None, 1), (3, None)], "doc_id long, quality int")
    got = quality_model.score_quality(_docs(spark, [*rows, *[(i + 1000, t) for i, t in ODD]]), labels).collect()
    assert len(got) == 906 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 900]
    assert len(held) > 100 and sum(r.predicted == (r.doc_id % 3 > 0) for r in held) > 0.98 * len(held)
    none = quality_model.score_quality(_docs(spark, ODD), labels.limit(0)).collect()
    assert {r.score for r in none} == {0.5}


def test_isotonic_steps_rise():
    raw, share = quality_model.isotonic(np.array([1, 2, 3, 4, 4, 5.0]), np.array([0, 1, 0, 1, 0, 1.0]))
    assert (np.diff(raw) > 0).all() and (np.diff(share) >= 0).all()


def test_url_rules_and_templates(spark):
    rows = [(1, "HTTP://News.Example.NET/en/5?x#y"), (2, "http://example.net/de/5"), (3, "https://a.example.com/de/1"),
            (4, "http://x.org/fr"), (5, None), (6, "no url"), (7, "http://example.com"), (7, "x://y?q=://z.net/")]
    rows += [(100 + i, f"http://shop.test/{'ads' if i % 2 else 'news'}/{i}") for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumns({c: F.lit(1) for c in ("host", "template", "html")})
    rules = [*urls.RULES, *((f"shop.test/ads/{i}", "block") for i in range(10, 40))]
    got = {r.page_id: r for r in urls.filter_urls(pages, rules).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in (1, 2, 3, 4, 5, 6)] == [
        ("news.example.net", "/en/5", "example.net/en/", "allow"), ("example.net", "/de/5", "net/", "block"),
        ("a.example.com", "/de/1", "example.com/de/", "block"), ("x.org", "/fr", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow")]
    assert got[101].template == "/ads/*" and got[101].rule is None and got[101].verdict == "block"
    assert got[102].template == "/news/*" and got[102].verdict == "allow"
    assert urls.filter_urls(pages.limit(0)).count() == 0


def test_a_blocked_section_does_not_block_its_siblings(spark):
    paths = [f"few.test/{section}/{i}" for section in ("de", "fr") for i in range(4)]
    paths += [f"many.test/s{section}/{i}" for section in range(30) for i in range(6)]
    pages = spark.createDataFrame([(i, f"http://{p}") for i, p in enumerate(paths)], "page_id long, url string")
    got = urls.filter_urls(pages, [("few.test/de/", "block"), ("many.test/s7/", "block")]).collect()
    assert {(r.host, r.path.split("/")[1]) for r in got if r.verdict == "block"} == {("few.test", "de"), ("many.test", "s7")}


def test_templates_recover_hidden_labels(spark):
    # Made-up hosts: below each user's pages lie one blocked and two clean sections; a third of the pages is labelled.
    draw, rows, blocked = random.Random(5), [], {}
    for host in range(12):
        for i in range(240):
            section = ("casino", "recipes", "travel")[i % 3]
            page = len(rows)
            rows.append((page, f"http://h{host}.test/site/user/{draw.randrange(10**6)}/{section}/{i}"))
            blocked[page] = section == "casino"
    shown = {page for page in blocked if draw.random() < 1 / 3}
    labels = [(p, blocked[p]) for p in shown] + [(p, None) for p in list(shown)[:9]] + [(-1, True), (None, True)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = urls.filter_urls(pages, labels=spark.createDataFrame(labels, "page_id long, blocked boolean")).collect()
    assert len(got) == len(rows)
    assert all((r.verdict == "block") == blocked[r.page_id] for r in got if r.page_id not in shown)
    assert {r.template for r in got} == {f"/site/user/*/{s}/*" for s in ("casino", "recipes", "travel")}


def test_sections_below_varying_segments_are_judged(spark):
    # Made-up host: the section stands behind two or three segments that differ from page to page.
    rows, blocked = [], {}
    for i in range(300):
        section = ("casino", "recipes", "travel")[i % 3]
        path = "/".join(f"{c}{i}" for c in "uvw"[: 2 + i % 2])
        rows.append((i, f"http://deep.test/{path}/{section}/{i}"))
        blocked[i] = section == "casino"
    labels = [(i, blocked[i]) for i in range(0, 300, 4)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = urls.filter_urls(pages, labels=spark.createDataFrame(labels, "page_id long, blocked boolean")).collect()
    assert {r.page_id: r.verdict == "block" for r in got} == blocked
    assert {r.template for r in got} == {f"/*/*/{s}/*" for s in ("casino", "recipes", "travel")}


def test_very_long_paths_end_soon(spark):
    # Made-up trap of a crawler: paths of thousands of segments, alone, twice and many times.
    deep = "/".join(str(i) for i in range(4000))
    rows = [(i, f"http://trap{min(i, 2)}.test/{deep}") for i in range(12)] + [(20, f"http://trap1.test/{deep}"), (21, "x://y//")]
    got = {r.page_id: r.template for r in urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert got[0] == got[1] == got[20] == "/*/*" and got[5] == "/" + deep and got[21] == ""
