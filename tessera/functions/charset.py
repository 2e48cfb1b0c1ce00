"""Decoding of byte lines in legacy charsets such as GBK.

Spark 4's built-in ``decode`` accepts GBK only with ``spark.sql.legacy.javaCharsets`` on, and then raises on
malformed input unless ``spark.sql.legacy.codingErrorAction`` is on too. When a session has both settings, the
JVM decoder is used; otherwise the bytes are decoded by Python's codec in Arrow batches. Both replace bytes that
cannot be decoded with U+FFFD.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def _strip_cr(raw: Column) -> Column:
    # Remove one trailing carriage return byte (left over from a CRLF line end).
    n = F.length(raw)
    return F.when(F.substring(raw, -1, 1) == F.lit(b"\r"), raw.substr(F.lit(1), n - F.lit(1))).otherwise(raw)


def _python_decoder(charset: str):
    @pandas_udf("string")
    def decode(raw: pd.Series) -> pd.Series:
        return raw.map(lambda b: None if b is None else bytes(b).decode(charset, errors="replace"))

    return decode


def decode_lines(spark: SparkSession, raw: Column | str, charset: str = "gbk") -> Column:
    """Text of each byte line in ``charset``, after dropping one trailing ``\\r``; bad bytes become U+FFFD."""
    c = _strip_cr(F.col(raw) if isinstance(raw, str) else raw)
    legacy = spark.conf.get("spark.sql.legacy.javaCharsets", "false") == "true" and spark.conf.get(
        "spark.sql.legacy.codingErrorAction", "false"
    ) == "true"
    if legacy:
        return F.decode(c, charset.upper())
    return _python_decoder(charset)(c)
