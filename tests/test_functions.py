import json


from tessera.functions import click_fields, info_fields, log_code, score_record, space_tokens, strict_integer
from tessera.plans.words import java_space_split


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_space_tokens_follow_java_split(spark):
    lines = ["a  b ", "", "   ", " a", "a\tb c", "x y", "word\r", "Spark SPARK spark", "café café"]
    got = _one(spark, lines, space_tokens("v"))
    assert got == [java_space_split(v) for v in lines]
    assert got[0] == ["a", "", "b"]
    assert got[1] == [""]
    assert got[2] == []
    assert got[3] == ["", "a"]
    assert got[6] == ["word\r"]


def test_java_space_split_matches_rule():
    assert java_space_split("a  b ") == ["a", "", "b"]
    assert java_space_split("") == [""]
    assert java_space_split("  ") == []


def test_log_code_cases(spark):
    lines = [
        '2025 INFO x - {"a":1,"code":"200","b":2}',
        '2025 INFO x - {"uri":"/a","code":"500"}',
        '{"code":"404","uri":"/b"}',
        'x, "code":"302"',
        'x,"code":"","y":1',
        'x,"code":",1',
        'x,"code":"NULL",z',
        'x,"code":" 200",z',
        "plain message, with commas",
        "",
    ]
    assert _one(spark, lines, log_code("v")) == ["200", '500"', None, None, "", None, "NULL", " 200", None, None]


def test_click_fields_and_numbers(spark):
    lines = ["1748822459397 1002 calmheron0", "1  1001 u", "1 2", "1748821259331\t1022\tquietotter",
             "2025-06-02T00:00:00 1003 u", "5 6 u ref=mail", "5 6 u ", ""]
    got = _one(spark, lines, click_fields("v"))
    assert [tuple(r) for r in got] == [
        ("1748822459397", "1002", "calmheron0"), ("1", "", "1001"), ("1", "2", None),
        ("1748821259331\t1022\tquietotter", None, None), ("2025-06-02T00:00:00", "1003", "u"),
        ("5", "6", "u"), ("5", "6", "u"), ("", None, None),
    ]
    nums = _one(spark, ["12", "-3", "+4", " 5", "1.5", "", "99999999999999999999", "7x"], strict_integer("v"))
    assert nums == [12, -3, 4, None, None, None, None, None]


def test_info_fields(spark):
    lines = ["Arlo Kakaka,21", "Bo,eighteen", "Cy,19.5", "Di,", "Ed,20,extra", " Fa , 17", "Gu，18", "Hi,-1"]
    got = [tuple(r) for r in _one(spark, lines, info_fields("v"))]
    assert got == [("Arlo Kakaka", 21), ("Bo", None), ("Cy", None), ("Di", None), ("Ed", 20), (" Fa ", None),
                   ("Gu，18", None), ("Hi", -1)]


def _python_record(line):
    # Brute-force twin of the score rule: first complete object, last duplicate wins, integers only.
    try:
        obj, _ = json.JSONDecoder().raw_decode(line.lstrip())
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    name, score = obj.get("name"), obj.get("score")
    if name is not None and not isinstance(name, str):
        name = json.dumps(name)
    if not isinstance(score, int) or isinstance(score, bool):
        score = None
    return (name, score)


SCORE_LINES = [
    '{"name":"A","score":80}', '{"score":74,"name":"B"}', '{"name":"C","sco', '{"name":"D"}',
    '{"name":"E","score":"78"}', '{"name":"F","score":72.5}', '{"name":"G","score":59,"score":41}',
    '{"name":"H","score":null}', '{"name":"I","score":73,"meta":{"term":"x","retake":true}}',
    '{"name":"J","score":70}{"name":"K","score":90}', '{"name":"\\u5f20\\u4e09","score":66}', "", "garbage",
    '{"score":12}', "[1,2]", '{"name":"N","score":1e2}', '{"name":"O","score":-5}',
]


def test_score_record_matches_python_parser(spark):
    df = spark.createDataFrame([(v,) for v in SCORE_LINES], "v string")
    ok, rec = score_record("v")
    got = [(r[0], (r[1], r[2]) if r[0] else None) for r in df.select(ok, rec["name"], rec["score"]).collect()]
    want = [_python_record(v) for v in SCORE_LINES]
    assert [g[1] if g[0] else None for g in got] == want
    assert want[2] is None and want[6] == ("G", 41) and want[9] == ("J", 70) and want[10] == ("张三", 66)
