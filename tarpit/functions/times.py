"""Time parsing and UTC calendar helpers that do not depend on the session zone.

Sensors write ISO-8601 text with 0, 3 or 6 fraction digits and an optional
``Z`` or ``+hh:mm`` offset; text without an offset is UTC. Anything else
(epoch numbers, empty or free text) is not a time. Days and clock times are
computed from epoch microseconds, so a session configured for another zone
still gets UTC days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with an optional fraction and an optional offset.
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
_HAS_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})$"

MICROS_PER_DAY = 86_400_000_000


def parse_iso(text: Column) -> Column:
    """Timestamp for ISO-8601 text, NULL for anything else."""
    explicit = F.when(text.rlike(_HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIMESTAMP), explicit.try_cast("timestamp"))


def ts_literal(value: str) -> Column:
    """A timestamp literal from ISO text such as '2026-04-27T00:00:00Z'."""
    return parse_iso(F.lit(value))


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_clock(ts: Column) -> Column:
    """'HH:mm:ss' of an instant in UTC."""
    secs = F.pmod(F.floor(F.unix_micros(ts) / F.lit(1_000_000)), F.lit(86_400))
    return F.format_string(
        "%02d:%02d:%02d",
        (secs / 3600).cast("int"),
        ((secs % 3600) / 60).cast("int"),
        (secs % 60).cast("int"),
    )


def iso_week_monday(day: Column) -> Column:
    """Monday of the ISO week holding a date."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def minus_days(ts: Column, days: int) -> Column:
    """An instant shifted back by whole days (exact 24-hour days)."""
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(int(days) * MICROS_PER_DAY))
