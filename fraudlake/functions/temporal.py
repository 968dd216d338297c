"""Time expressions over naive UTC timestamps (``timestamp_ntz``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_lit(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal from ISO text or a naive datetime."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def micros_since_epoch(c: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(c))


def epoch_seconds(c: Column | str) -> Column:
    """Seconds since 1970-01-01 with microseconds, as decimal(18,6)."""
    micros = micros_since_epoch(c).cast("decimal(20,0)")
    return (micros / F.lit(1_000_000)).cast("decimal(18,6)")


def day_of_week_sunday0(c: Column | str) -> Column:
    """Weekday number with Sunday = 0 and Saturday = 6."""
    return (F.dayofweek(_col(c)) - 1).cast("int")


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from start to end (23:00 to 01:00 is 0)."""
    diff = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(diff / F.lit(_MICROS_PER_DAY)).cast("bigint")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in seconds, with microseconds, as a double."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / 1e6


def floor_to_minutes(c: Column | str, minutes: int) -> Column:
    """The last boundary of a ``minutes`` grid (from midnight) at or before c."""
    step = minutes * 60_000_000
    micros = micros_since_epoch(c)
    floored = micros - F.pmod(micros, F.lit(step))
    return F.timestamp_add("MICROSECOND", floored, F.expr(_EPOCH))


def ceil_to_minutes(c: Column | str, minutes: int) -> Column:
    """The first boundary of a ``minutes`` grid at or after c."""
    step = minutes * 60_000_000
    micros = micros_since_epoch(c)
    rem = F.pmod(micros, F.lit(step))
    ceiled = F.when(rem == 0, micros).otherwise(micros - rem + F.lit(step))
    return F.timestamp_add("MICROSECOND", ceiled, F.expr(_EPOCH))
