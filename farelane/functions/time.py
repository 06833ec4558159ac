"""Timestamp parsing, calendar parts and clock-minute durations.

All expressions are built-in Spark functions, so they run inside whole-stage
code generation with no Python in the row path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The only text layout the project accepts for trip times.
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

CALENDAR_PARTS = ("year", "month", "day", "hour")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: str | Column) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` text to a timestamp, NULL when it does not fit.

    The shape check rejects padding, a ``T`` separator, fractions and trailing
    text; the parser rejects impossible calendar times such as 2023-02-29.
    Parsing is in the session time zone, which the jobs pin to UTC.
    """
    t = _col(text)
    return F.when(
        t.rlike(TIMESTAMP_SHAPE), F.try_to_timestamp(t, F.lit(TIMESTAMP_PATTERN))
    ).cast("timestamp")


def calendar_part_columns(column: str) -> list[str]:
    return [f"{column}_{part}" for part in CALENDAR_PARTS]


def calendar_parts(ts: str | Column, prefix: str) -> dict[str, Column]:
    """Year, month, day of month and hour of a timestamp as ``<prefix>_<part>``."""
    t = _col(ts)
    return {
        f"{prefix}_year": F.year(t),
        f"{prefix}_month": F.month(t),
        f"{prefix}_day": F.dayofmonth(t),
        f"{prefix}_hour": F.hour(t),
    }


def add_calendar_parts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One projection adding the four calendar parts of every listed column."""
    parts: dict[str, Column] = {}
    for c in columns:
        parts.update(calendar_parts(c, c))
    return df.withColumns(parts)


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Clock minutes from ``start`` to ``end``.

    1440 x day difference plus the difference in minute of day, so seconds are
    ignored (10:00:59 -> 10:01:00 is 1) and the result is negative when ``end``
    precedes ``start``. In UTC this equals the difference of whole epoch
    minutes, which needs no time-zone lookups at all.
    """
    s, e = F.unix_seconds(_col(start)), F.unix_seconds(_col(end))
    return (F.floor(e / 60) - F.floor(s / 60)).cast("int")
