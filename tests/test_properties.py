from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.functions import log_code, space_tokens
from tessera.plans.words import java_space_split

# Strings built from the characters the rules care about, plus a few others.
texts = st.text(alphabet=st.sampled_from(list(' ,"code:ab\t\r é1')), max_size=40)


def _python_code(line):
    for piece in line.split(","):
        if piece.startswith('"code":"'):
            return piece[8:-1] if len(piece) > 8 else None
    return None


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=30))
def test_token_and_code_rules_match_python(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "v string")
    got = df.select(space_tokens("v").alias("t"), log_code("v").alias("c")).collect()
    assert [r.t for r in got] == [java_space_split(v) for v in lines]
    assert [r.c for r in got] == [_python_code(v) for v in lines]
