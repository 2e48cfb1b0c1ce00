"""Parsing of the student files: comma-separated info lines and JSON Lines score records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One parse per line: the score is kept as a variant, so only a line that is not one complete JSON object sets
# the corrupt-record field (a type mismatch cannot happen), and the score's JSON type is checked afterwards.
SCORE_PARSE_SCHEMA = "name string, score variant, _corrupt_record string"
SCORE_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_record(value: Column | str) -> tuple[Column, Column]:
    """(is_record, record) for one JSON line.

    ``is_record`` is true when the line starts with one complete JSON object (only the first object on the line
    counts). ``record`` is a struct (name string, score bigint): escapes in the name are decoded, a repeated key
    takes its last value, and a score that is not a JSON integer (quoted, fractional, null, missing) is null
    while the name is kept.
    """
    parsed = F.from_json(_col(value), SCORE_PARSE_SCHEMA, SCORE_PARSE_OPTIONS)
    is_record = parsed.isNotNull() & parsed["_corrupt_record"].isNull()
    return is_record, F.struct(parsed["name"].alias("name"), integer_score(parsed["score"]).alias("score"))


def integer_score(raw: Column) -> Column:
    """The JSON value ``raw`` (a variant) as a bigint when it is a JSON integer, else null."""
    return F.when(F.schema_of_variant(raw) == F.lit("BIGINT"), F.variant_get(raw, "$", "bigint"))


def info_fields(value: Column | str) -> Column:
    """Struct (name, age) of a ``name,age`` line: name as written, age an int or null.

    The line is cut at ASCII commas; the name is the first field untouched, the age the second field when it is
    an optionally signed decimal integer without spaces; further fields are ignored, and no comma gives no age.
    """
    fields = F.split(_col(value), ",")
    age_text = F.get(fields, 1)
    age = F.when(age_text.rlike(r"^[+-]?[0-9]+\z"), age_text.try_cast("int"))
    return F.struct(F.get(fields, 0).alias("name"), age.alias("age"))
