"""Time expressions: GTFS times of day, local service dates and UTC instants.

Instants are Spark ``TIMESTAMP`` values and the session zone is UTC.  Local
wall-clock values are ``TIMESTAMP_NTZ`` so that wall-clock arithmetic never
passes through an offset by accident.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlens.settings import NETWORK_TZ

# A GTFS time of day: hours of one or more digits (they may pass 23),
# two-digit minutes and seconds.
_GTFS_TIME = r"^(\d+):([0-5]\d):([0-5]\d)$"

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_MINUTE = 60_000_000


def utc_instant(value: datetime | str) -> datetime:
    """Normalise a datetime (naive means UTC) or ISO string to an aware UTC datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def ts_literal(value: datetime | str) -> Column:
    """A ``TIMESTAMP`` literal for a UTC instant, independent of the Python zone."""
    iso = utc_instant(value).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.lit(iso).cast("timestamp")


def _clock_parts(col: Column | str) -> tuple[Column, Column, Column, Column]:
    """Whether a value is a GTFS time of day, and the text of its hours, minutes and seconds.

    The pattern is matched once; its parts are then cut at the colons, which costs far less.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    hours, mins, secs = (F.split_part(text, F.lit(":"), F.lit(part)) for part in (1, 2, 3))
    return text.rlike(_GTFS_TIME), hours, mins, F.substring(secs, 1, 2)


def gtfs_time(col: Column | str) -> Column:
    """Parse a GTFS ``H:MM:SS`` time into a day-time interval.

    Hours may pass 23 (``25:10:00`` is 25 h 10 min after midnight of the
    service day).  Surrounding spaces are ignored; a null, blank or malformed
    value gives null.
    """
    valid, hours, mins, secs = _clock_parts(col)
    interval = F.make_dt_interval(
        F.lit(0), hours.cast("int"), mins.cast("int"), secs.cast("decimal(18,6)"))
    return F.when(valid, interval)


def service_date(ts: Column | str, tz: str = NETWORK_TZ) -> Column:
    """Local calendar date of an instant."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.from_utc_timestamp(col, tz))


def local_hour(ts: Column | str, tz: str = NETWORK_TZ) -> Column:
    """Local hour of day (0-23) of an instant."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(F.from_utc_timestamp(col, tz))


def scheduled_instant(date: Column | str, time_of_day: Column | str,
                      tz: str = NETWORK_TZ) -> Column:
    """UTC instant of a local service date plus a GTFS time of day.

    The interval is added on the local wall clock, then the wall time is
    converted with the network zone.  A wall time in the spring-forward gap
    takes the standard offset; a repeated autumn wall time takes the later
    of its two instants.
    """
    d = F.col(date) if isinstance(date, str) else date
    t = F.col(time_of_day) if isinstance(time_of_day, str) else time_of_day
    wall = d.cast("timestamp_ntz") + t
    first = F.convert_timezone(F.lit(tz), F.lit("UTC"), wall).cast("timestamp")
    later = first + F.expr("INTERVAL 1 HOUR")
    repeated = F.from_utc_timestamp(later, tz).cast("timestamp_ntz") == wall
    return F.when(repeated, later).otherwise(first)


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed whole microseconds from ``earlier`` to ``later``."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.unix_micros(a) - F.unix_micros(b)


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed fractional minutes from ``earlier`` to ``later``."""
    return micros_between(later, earlier) / F.lit(float(_MICROS_PER_MINUTE))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed fractional seconds from ``earlier`` to ``later``."""
    return micros_between(later, earlier) / F.lit(float(_MICROS_PER_SECOND))


def minute_start(ts: Column | str) -> Column:
    """Start of the UTC minute holding an instant."""
    return F.date_trunc("minute", F.col(ts) if isinstance(ts, str) else ts)


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.date_trunc("hour", F.col(ts) if isinstance(ts, str) else ts)


def gtfs_seconds(col: Column | str) -> Column:
    """Seconds after midnight of a GTFS ``H:MM:SS`` time (hours may pass 23);
    null for a null, blank or malformed value."""
    valid, hours, mins, secs = _clock_parts(col)
    return F.when(valid, hours.cast("long") * 3600 + mins.cast("long") * 60 + secs.cast("long"))


def wall_micros(date: Column | str, seconds: Column | str) -> Column:
    """Local wall-clock microseconds (as if UTC) of a date plus seconds."""
    d = F.col(date) if isinstance(date, str) else date
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.unix_date(d).cast("long") * 86_400_000_000 + s * _MICROS_PER_SECOND


def zone_offsets(first: date, last: date, tz: str = NETWORK_TZ) -> list[tuple[int, int]]:
    """Stretches of steady offset in the local days from ``first`` to ``last``.

    Each is its first local wall time and the offset from wall time to instant,
    both in microseconds, by the rules of :func:`scheduled_instant`.
    """
    zone = ZoneInfo(tz)

    def offset(wall: datetime) -> int:
        # The later instant: of a repeated wall time the second, of a skipped one the standard one.
        return round(max(-wall.replace(tzinfo=zone, fold=f).utcoffset().total_seconds() for f in (0, 1))
                     ) * _MICROS_PER_SECOND

    start = wall = datetime(first.year, first.month, first.day)
    found = [(start, offset(start))]
    while wall.date() <= last:
        after = wall + timedelta(days=1)
        if offset(after) != found[-1][1]:       # the zone changes on this day: find the second
            low, high = 0, 86_400
            while high - low > 1:
                middle = (low + high) // 2
                low, high = ((middle, high) if offset(wall + timedelta(seconds=middle)) == found[-1][1]
                             else (low, middle))
            found.append((wall + timedelta(seconds=high), offset(after)))
        wall = after
    return [((w - datetime(1970, 1, 1)) // timedelta(microseconds=1), o) for w, o in found]


def instant_between(date_column: Column | str, seconds: Column | str, first: date, last: date,
                    tz: str = NETWORK_TZ) -> Column:
    """UTC instant of a service date plus seconds after its midnight, for dates in a known span.

    The same as :func:`scheduled_instant`, but the zone's offsets of the span are part of the
    expression, so no row is converted by the zone's rules.  Only times past the span are.
    """
    wall = wall_micros(date_column, seconds)
    (start, offset), *changes = zone_offsets(first, last + timedelta(days=2), tz)
    known = F.lit(offset)
    for at, then in changes:
        known = F.when(wall < at, known).otherwise(then)
    end = (last + timedelta(days=3) - date(1970, 1, 1)) // timedelta(microseconds=1)
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.when((wall >= start) & (wall < end), F.timestamp_micros(wall + known)).otherwise(
        scheduled_instant(date_column, F.make_dt_interval(secs=s), tz))
