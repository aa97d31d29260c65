"""Clock and time-zone column expressions.

Spark timestamps carry no zone, so a zone travels as a number of hours in its
own column. Every helper here is independent of the session time zone: wall
times are ``timestamp_ntz`` values, instants are ``timestamp`` values, and the
conversion between them is micro-second arithmetic against the NTZ epoch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unix seconds of 2000-01-01 00:00:00, the epoch of the loggers' real-time clock.
RTC_EPOCH_S = 946684800
# Offset of the loggers' arrival clock and of series without an offset, hours.
DEFAULT_OFFSET_HOURS = -5.0
# Zone of the weather stations' arrival clock.
PACIFIC_ZONE = "America/Los_Angeles"
# Strict text form of catalog validity bounds.
WALL_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

_MICROS = 1_000_000
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_ntz() -> Column:
    return F.expr(_EPOCH_NTZ)


def _as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def instant_lit(value: dt.datetime) -> Column:
    """An instant literal; naive datetimes are taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(round(value.timestamp() * _MICROS))
    return F.timestamp_micros(F.lit(micros))


def wall_lit(value: dt.datetime) -> Column:
    """A wall-time (``timestamp_ntz``) literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'")


def to_utc(value: dt.datetime) -> dt.datetime:
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def wall_micros(wall: Column) -> Column:
    """Microseconds of a wall time counted from 1970-01-01 00:00 wall time."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), wall)


def wall_to_instant(wall: Column, offset_hours) -> Column:
    """Read a wall time at a fixed UTC offset (hours) as an instant."""
    shift = (_as_column(offset_hours) * F.lit(3600 * _MICROS)).cast("long")
    return F.timestamp_micros(wall_micros(wall) - shift)


def instant_to_wall(ts: Column, offset_hours) -> Column:
    """Render an instant as the wall time at a fixed UTC offset (hours)."""
    shift = (_as_column(offset_hours) * F.lit(3600 * _MICROS)).cast("long")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts) + shift, epoch_ntz())


def utc_wall_to_instant(wall: Column) -> Column:
    return F.timestamp_micros(wall_micros(wall))


def zone_wall_to_instant(wall: Column, zone: str) -> Column:
    """Read a wall time in a named zone as an instant.

    An ambiguous fall-back time resolves to the earlier instant (daylight
    time); a nonexistent spring-forward time moves forward by the gap.
    """
    utc_wall = F.convert_timezone(F.lit(zone), F.lit("UTC"), wall)
    return utc_wall_to_instant(utc_wall)


def parse_wall_text(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' into a wall time; anything else is null."""
    return F.when(text.rlike(WALL_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def format_wall(wall: Column) -> Column:
    return F.date_format(wall, "yyyy-MM-dd HH:mm:ss")


def round_offset(offset_hours: Column, default: float = DEFAULT_OFFSET_HOURS) -> Column:
    """Fill a missing UTC offset and round it half-even to whole hours."""
    return F.bround(F.coalesce(offset_hours, F.lit(float(default))), 0)


def fixed_zone_name(offset_hours: Column) -> Column:
    """'Etc/GMT' zone of a whole-hour offset; the sign is reversed by convention."""
    return F.format_string("Etc/GMT%+d", (-offset_hours).cast("int"))


def decode_logger_clock(rtc_seconds: Column, offset_hours) -> Column:
    """Device real-time clock (seconds since 2000-01-01 wall time at the
    offset) to an instant."""
    shift = (_as_column(offset_hours) * F.lit(3600)).cast("long")
    return F.timestamp_seconds(rtc_seconds + F.lit(RTC_EPOCH_S) - shift)


def encode_logger_clock(ts: Column, offset_hours) -> Column:
    """Inverse of :func:`decode_logger_clock`, for scan bounds on the raw clock."""
    shift = (_as_column(offset_hours) * F.lit(3600)).cast("long")
    return F.unix_seconds(ts) + shift - F.lit(RTC_EPOCH_S)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from one instant to another (difference of epoch seconds)."""
    return F.unix_seconds(later) - F.unix_seconds(earlier)


def drift_correction(offset_s: Column, tolerance_s: int = 300, step_s: int = 300) -> Column:
    """Correction for a clock offset: none within the tolerance, otherwise the
    offset floored (toward minus infinity) to a multiple of the step."""
    floored = offset_s - F.pmod(offset_s, F.lit(step_s).cast("long"))
    return F.when(F.abs(offset_s) > tolerance_s, floored).otherwise(F.lit(0).cast("long")).cast("long")


def hour_floor_wall(wall: Column, plus_hours: int = 0) -> Column:
    """Truncate a wall time to the hour and add whole hours."""
    hours = F.floor(wall_micros(wall) / F.lit(3600 * _MICROS)).cast("long")
    return F.timestamp_add("HOUR", hours + F.lit(plus_hours), epoch_ntz())
