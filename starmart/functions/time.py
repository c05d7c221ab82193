"""Time conversions and calendar parts of epoch-millisecond event times.

All parts are computed in the session time zone, which the jobs pin to UTC
(see ``starmart.session.use_utc``).  Everything here is a built-in Spark
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms_to_timestamp(ts: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, milliseconds kept."""
    return F.timestamp_millis(F.col(ts) if isinstance(ts, str) else ts)


def epoch_ms_to_second(ts: Column | str) -> Column:
    """Epoch milliseconds to a timestamp at whole seconds.

    Integer division drops the milliseconds (never rounds): 1767571283999 is
    2026-01-05 00:01:23.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    # ts - ts % 1000 is 1000 * (ts div 1000), all in exact 64-bit arithmetic.
    return F.timestamp_millis(ts - ts % 1000)


def calendar_parts(t: Column | str) -> dict[str, Column]:
    """Hour, day of month, ISO-8601 week, month and calendar year of a timestamp."""
    t = F.col(t) if isinstance(t, str) else t
    return {
        "hour": F.hour(t).cast("int").alias("hour"),
        "day": F.dayofmonth(t).cast("int").alias("day"),
        "week": F.weekofyear(t).cast("int").alias("week"),
        "month": F.month(t).cast("int").alias("month"),
        "year": F.year(t).cast("int").alias("year"),
    }


# Weekday numbering conventions used by the star tables.
WEEKDAY_CONVENTIONS = ("mon0", "sun0", "sun1")


def weekday(t: Column | str, convention: str) -> Column:
    """Weekday number: ``mon0`` Monday 0..Sunday 6, ``sun0`` Sunday 0..Saturday 6,
    ``sun1`` Sunday 1..Saturday 7."""
    t = F.col(t) if isinstance(t, str) else t
    if convention == "mon0":
        return F.weekday(t).cast("int")
    if convention == "sun0":
        return (F.dayofweek(t) - 1).cast("int")
    if convention == "sun1":
        return F.dayofweek(t).cast("int")
    raise ValueError(f"unknown weekday convention {convention!r}; "
                     f"expected one of {WEEKDAY_CONVENTIONS}")
