"""Event-time helpers that never depend on the session time zone.

Epoch seconds become a whole-second ``TIMESTAMP``; dates and local wall-clock strings are computed with
integer arithmetic on epoch seconds, and the zone offset comes from ``from_utc_timestamp``, which shifts by
the offset in force at that instant (so the repeated autumn hour gets the right offset).
"""

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DISPLAY_ZONE = "Europe/Rome"

# Largest epoch second that is still a four-digit year (9999-12-31T23:59:59Z).
MAX_EPOCH_SECONDS = 253402300799

_DAY = 86400


def event_time_from_epoch(epoch: Column) -> Column:
    """Epoch seconds (double) to a whole-second timestamp, the fraction dropped toward minus infinity.

    NaN, infinities, negative values and values past year 9999 give null instead of saturating.
    """
    valid = epoch.isNotNull() & ~F.isnan(epoch) & (epoch >= F.lit(0.0)) & (epoch <= F.lit(float(MAX_EPOCH_SECONDS)))
    return F.when(valid, F.timestamp_seconds(F.floor(epoch)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(_DAY)).cast("int"))


def zone_offset_seconds(ts: Column, zone: str = DISPLAY_ZONE) -> Column:
    """Offset of ``zone`` from UTC in force at ``ts``, in seconds."""
    return F.unix_seconds(F.from_utc_timestamp(ts, zone)) - F.unix_seconds(ts)


def local_date(ts: Column, zone: str = DISPLAY_ZONE) -> Column:
    """The calendar date of ``ts`` in ``zone``."""
    local = F.unix_seconds(F.from_utc_timestamp(ts, zone))
    return F.date_from_unix_date(F.floor(local / F.lit(_DAY)).cast("int"))


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def iso_local_string(ts: Column, zone: str = DISPLAY_ZONE) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss.SSS`` in ``zone`` followed by the offset then in force, e.g. ``+01``.

    Milliseconds are always ``000`` because event times are whole seconds; an offset with minutes is
    written ``+0530``.
    """
    secs = F.unix_seconds(ts)
    off = zone_offset_seconds(ts, zone)
    local = secs + off
    day_no = F.floor(local / F.lit(_DAY))
    sod = local - day_no * F.lit(_DAY)
    day = F.date_from_unix_date(day_no.cast("int")).cast("string")
    clock = F.concat_ws(":", _two(F.floor(sod / 3600)), _two(F.floor((sod % 3600) / 60)), _two(sod % 60))
    abs_off = F.abs(off)
    sign = F.when(off < 0, F.lit("-")).otherwise(F.lit("+"))
    minutes = (abs_off % 3600) / 60
    offset = F.concat(
        sign,
        _two(F.floor(abs_off / 3600)),
        F.when(minutes != 0, _two(F.floor(minutes))).otherwise(F.lit("")),
    )
    return F.when(ts.isNotNull(), F.concat(day, F.lit("T"), clock, F.lit(".000"), offset))


def zone_month_bounds(year: int, month: int, zone: str = DISPLAY_ZONE) -> tuple[_dt.datetime, _dt.datetime]:
    """UTC instants ``[start, end)`` of one calendar month in ``zone``, as aware datetimes."""
    tz = ZoneInfo(zone)
    start = _dt.datetime(year, month, 1, tzinfo=tz)
    end = _dt.datetime(year + (month == 12), month % 12 + 1, 1, tzinfo=tz)
    return start.astimezone(_dt.timezone.utc), end.astimezone(_dt.timezone.utc)


def local_hour(ts: Column, zone: str = DISPLAY_ZONE) -> Column:
    """Hour of day (0-23) of ``ts`` in ``zone``."""
    local = F.unix_seconds(F.from_utc_timestamp(ts, zone))
    return F.floor(F.pmod(local, F.lit(_DAY)) / 3600).cast("int")


def local_iso_weekday(ts: Column, zone: str = DISPLAY_ZONE) -> Column:
    """ISO weekday (1 = Monday ... 7 = Sunday) of ``ts`` in ``zone``; 1970-01-01 was a Thursday."""
    local = F.unix_seconds(F.from_utc_timestamp(ts, zone))
    return (F.pmod(F.floor(local / F.lit(_DAY)) + 3, F.lit(7)) + 1).cast("int")
