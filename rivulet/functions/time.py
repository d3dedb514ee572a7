"""Event-time helpers.

Local date-times without a zone are turned into instants at a fixed UTC
offset, independent of the session time zone, and window bounds can be shown
as wall-clock time in a named zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A local date-time as written by the order and greeting producers:
# 'YYYY-MM-DDTHH:MM:SS' with an optional fraction of up to nine digits.
LOCAL_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"


def parse_local_date_time(s: Column) -> Column:
    """Text to TIMESTAMP_NTZ, or null when the text is not a valid local date-time.

    Fractions beyond microseconds are truncated.
    """
    return F.when(s.rlike(LOCAL_DATE_TIME), s.try_cast("timestamp_ntz"))


def is_local_date_time_or_null(s: Column) -> Column:
    """True when the text is null or a valid local date-time."""
    return s.isNull() | parse_local_date_time(s).isNotNull()


def local_to_instant_ms(local: Column, utc_offset_minutes: int = -360) -> Column:
    """Read a TIMESTAMP_NTZ as wall-clock time at a fixed UTC offset.

    Returns a TIMESTAMP truncated to milliseconds. The default offset is UTC-6
    with no daylight saving, the zone the order producers write in.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, local)
    millis = F.floor(micros / F.lit(1000)) - F.lit(utc_offset_minutes * 60 * 1000)
    return F.timestamp_millis(millis)


def instant_to_local(ts: Column, zone: str) -> Column:
    """A TIMESTAMP shown as TIMESTAMP_NTZ wall-clock time in ``zone`` (e.g. America/Chicago), whatever the session's zone."""
    seconds = (F.unix_micros(F.from_utc_timestamp(ts, zone)) / F.lit(1_000_000).cast("decimal(8,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_date(ts: Column) -> Column:
    """The date of a TIMESTAMP in UTC, whatever the session's zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / F.lit(86_400_000)).cast("int"))
