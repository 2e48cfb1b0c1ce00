import json
import os
import re
from collections import Counter

import pytest

from tessera.plans import students
from tessera.session import new_folder, read_table, unique_name


def _python_records(values):
    out = []
    for line in values:
        try:
            obj, _ = json.JSONDecoder().raw_decode(line.lstrip())
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        score = obj.get("score")
        name = obj.get("name")
        if name is not None and not isinstance(name, str):
            name = json.dumps(name)
        out.append((name, score if isinstance(score, int) and not isinstance(score, bool) else None))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_score_records_of_whole_table_against_python(spark, folder):
    lines = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "score_json_lines")
    want = Counter(_python_records([r.value for r in lines.collect()]))
    assert Counter(tuple(r) for r in students.score_records(lines).collect()) == want


def test_score_jobs_agree(spark, tables):
    recs = students.score_records(read_table(spark, tables, "score_json_lines"))
    stats = {r.name: (r.n_scores, r.total or 0) for r in students.score_stats(recs).collect()}
    folded = {r.name: (r.n_scores, r.total) for r in students.folded_scores(recs).collect()}
    assert stats == folded
    plus = Counter(tuple(r) for r in students.scores_plus_one(recs).collect())
    assert plus == Counter(tuple(r) for r in students.scores_by_function(recs).collect())
    above = students.scores_above(recs, 80).collect()
    assert all(r.score > 80 for r in above)
    lists = {r.name: r.scores for r in students.score_lists(recs).collect()}
    assert all(v == sorted(v) for v in lists.values())


def test_fold_does_not_depend_on_partitioning(spark, tables):
    recs = students.score_records(read_table(spark, tables, "score_json_lines"))
    a = sorted(map(tuple, students.folded_scores(recs.repartition(1)).collect()), key=repr)
    b = sorted(map(tuple, students.folded_scores(recs.repartition(11)).collect()), key=repr)
    assert a == b


def test_cogroup_lists(spark):
    # Made-up info and score rows.
    info = spark.createDataFrame([("a", 17), ("a", None), ("b", 20)], "name string, age int")
    recs = spark.createDataFrame([("a", 90), ("c", 70), ("c", None), ("a", 60)], "name string, score long")
    got = {r.name: (r.ages, r.scores) for r in students.ages_and_scores(info, recs).collect()}
    assert got == {"a": ([17], [60, 90]), "b": ([20], []), "c": ([], [70])}


def test_enrich_join_and_sql(spark, tables):
    info_lines = read_table(spark, tables, "student_info_lines")
    info = students.info_rows(info_lines)
    recs = students.score_records(read_table(spark, tables, "score_json_lines"))
    path = new_folder(spark, "scores")
    read_table(spark, tables, "score_json_lines").select("value").write.text(path)
    saved = students.filter_enrich_save(spark, path, info, new_folder(spark, "out"), 81)
    direct = students.high_scorers_with_age(recs, info, 81)
    assert Counter(map(tuple, saved.collect())) == Counter(map(tuple, direct.collect()))
    joined = students.join_filtered_via_tables(spark, info, recs, unique_name("i"), unique_name("s"), 80)
    assert Counter(map(tuple, joined.collect())) == Counter(map(tuple, students.high_scorers_with_age(recs, info, 80).collect()))
    minors = students.minors_by_sql(info_lines).collect()
    assert minors and all(r.age < 18 for r in minors)


def test_tables_refill_and_save_modes(spark):
    recs = spark.createDataFrame([("a", 80), ("b", None), ("a", 80)], "name string, score long")
    names = unique_name("j"), unique_name("p"), unique_name("q")
    first = sorted(map(tuple, students.scores_to_tables(spark, recs, *names).collect()), key=repr)
    second = sorted(map(tuple, students.scores_to_tables(spark, recs, *names).collect()), key=repr)
    assert first == second == sorted([("a", "80"), ("a", "80"), ("b", None)], key=repr)
    seq = students.save_mode_sequence(recs, new_folder(spark, "modes")).orderBy("step").collect()
    assert [(r.mode, r.failed, r.n_rows) for r in seq] == [("error", False, 3), ("append", False, 6),
                                                           ("ignore", False, 6), ("overwrite", False, 3),
                                                           ("error", True, 3)]


def _python_info(values):
    # Brute-force twin of the info rule: cut at commas, age only when it is a signed run of ASCII digits.
    out = []
    for line in values:
        if line == "":
            continue
        fields = line.split(",")
        age = fields[1] if len(fields) > 1 else None
        ok = age is not None and re.fullmatch(r"[+-]?[0-9]+", age) and -(2**31) <= int(age) < 2**31
        out.append((fields[0], int(age) if ok else None))
    return out


def test_student_jobs_of_whole_tables_against_python(spark, tables):
    info_lines = read_table(spark, tables, "student_info_lines")
    score_lines = read_table(spark, tables, "score_json_lines")
    info_py = _python_info([r.value for r in info_lines.collect()])
    recs_py = _python_records([r.value for r in score_lines.collect()])
    info = students.info_rows(info_lines)
    recs = students.score_records(score_lines)
    assert Counter(map(tuple, info.collect())) == Counter(info_py)

    want_enrich = Counter((n, a, s) for n, s in recs_py if s is not None and s >= 81 and n is not None
                          for n2, a in info_py if n2 == n)
    assert Counter(map(tuple, students.high_scorers_with_age(recs, info, 81).collect())) == want_enrich

    names = {n for n, _ in info_py} | {n for n, _ in recs_py}
    want_co = {n: (sorted(a for m, a in info_py if m == n and a is not None),
                   sorted(s for m, s in recs_py if m == n and s is not None)) for n in names}
    got_co = {r.name: (r.ages, r.scores) for r in students.ages_and_scores(info, recs).collect()}
    assert got_co == want_co


def test_score_file_reader_equals_line_parser(spark, tables):
    lines = read_table(spark, tables, "score_json_lines")
    path = new_folder(spark, "score-file")
    lines.select("value").write.text(path)
    from_file = Counter(map(tuple, students.read_score_file(spark, path).collect()))
    assert from_file == Counter(map(tuple, students.score_records(lines).collect()))
