"""Timestamp expressions: ISO 8601 text to UTC ``timestamp_ntz``.

The conversion never goes through the session time zone: the local part of the
text is read as ``timestamp_ntz`` and the written offset is subtracted, so the
result is the same UTC wall time whatever the session is set to. Times keep
millisecond precision (extra fraction digits are cut, not rounded).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date-time: date, 'T', hours and minutes, optional seconds with an
# optional fraction, then 'Z', an offset (+hh:mm) or no zone at all.
ISO_DATETIME = (
    r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2})?)(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?\z"
)


def is_iso_datetime(text: Column) -> Column:
    """True when ``text`` is an ISO 8601 date-time naming a real instant."""
    return iso_to_utc(text).isNotNull()


def iso_to_utc(text: Column) -> Column:
    """ISO 8601 text as UTC ``timestamp_ntz`` truncated to milliseconds.

    Text without a zone is taken as UTC. Anything else, including impossible
    calendar dates, gives null. One regular-expression test guards the shape;
    Spark's own timestamp parser reads the instant, and the result is built
    from epoch microseconds so the session time zone never enters.
    """
    zoned = F.when(text.rlike(r"(Z|[+-]\d{2}:\d{2})\z"), text).otherwise(F.concat(text, F.lit("Z")))
    micros = F.unix_micros(zoned.try_cast("timestamp"))
    millis_floor = micros - F.pmod(micros, F.lit(1000))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = F.timestamp_add("MICROSECOND", millis_floor, epoch)
    return F.when(text.rlike(ISO_DATETIME), utc)


def clock(now: _dt.datetime) -> Column:
    """``now`` as a ``timestamp_ntz`` literal, independent of the session zone."""
    return F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")


def updated_at_or_now(text: Column, now: _dt.datetime) -> Column:
    """The lenient update time: null or empty text gives ``now``, ISO text its
    UTC instant, and other text null (an invalid date)."""
    return F.when(text.isNull() | (text == ""), clock(now)).otherwise(
        iso_to_utc(text)
    )
