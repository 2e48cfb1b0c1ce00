"""Tokenising and field extraction for text lines.

The token rule is the one of Java's ``String.split(" ")``: split on the single space U+0020, keep empty tokens
produced by leading or repeated spaces, drop trailing empty tokens. An empty line gives one empty token and a
line of only spaces gives none. Nothing else (tabs, carriage returns, no-break spaces, case) is touched.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix that marks the response-code field inside an application log line.
CODE_PREFIX = '"code":"'
# The first comma-separated piece of a line that starts with the prefix; empty when there is none.
_CODE_PIECE = r'(?:^|,)("code":"[^,]*)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(line: Column | str) -> Column:
    """Array of the space-separated tokens of ``line`` (see the module docstring for the exact rule)."""
    s = _col(line)
    trimmed = F.rtrim(s)
    return (
        F.when(s == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def strict_integer(text: Column | str) -> Column:
    """``text`` as a bigint when it is an optionally signed run of ASCII digits, else null (never an error)."""
    s = _col(text)
    return F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("bigint"))


def log_code(line: Column | str) -> Column:
    """Response code of a log line, or null.

    The line is cut at commas; the first piece starting with ``"code":"`` gives the code, which is that piece
    without its first eight characters and without its last character (``"code":"500"}`` gives ``500"``).
    A piece of exactly the eight prefix characters gives no code. No JSON parsing, trimming or case folding.
    """
    piece = F.regexp_extract(_col(line), _CODE_PIECE, 1)
    n = F.length(piece)
    start = len(CODE_PREFIX) + 1
    return F.when(n > F.lit(len(CODE_PREFIX)), piece.substr(F.lit(start), n - F.lit(start)))


def click_fields(line: Column | str) -> Column:
    """Struct (time, ad, user) of a click line ``EPOCH_MS AD_ID USER_NAME``; absent pieces are null."""
    pieces = space_tokens(line)
    return F.struct(
        F.get(pieces, 0).alias("time"),
        F.get(pieces, 1).alias("ad"),
        F.get(pieces, 2).alias("user"),
    )
