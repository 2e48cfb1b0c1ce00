"""Calendar values of timestamps in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_day(time: Column | str) -> Column:
    """The UTC date of a timestamp."""
    seconds = F.unix_seconds(F.col(time) if isinstance(time, str) else time)
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))
