"""Column expressions for event times, clocks and calendar labels.

Event times arrive as text holding a Moscow wall clock, e.g. ``2024-09-02 00:01:58+03:00``.
They are parsed to ``TIMESTAMP_NTZ`` keeping the written wall clock: the offset suffix is
validated but never applied, so no session time zone can shift the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS' or with 'T' before the time, then an optional zone suffix such as
# '+03:00', '+0300', '+03' or 'Z'.  Hours 00-23, minutes and seconds 00-59.
WALL_CLOCK_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)"
    r"(?:[+-]\d{2}(?::?\d{2})?|Z)?$"
)

SECONDS_PER_DAY = 86400


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_wall_clock(text: Column | str) -> Column:
    """Wall clock written in ``text`` as TIMESTAMP_NTZ; null when it is not a real date-time."""
    text = _c(text)
    # Once the pattern matched, the fields sit at fixed positions.
    part = [F.substring(text, pos, size).try_cast("int")
            for pos, size in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    return F.when(
        text.rlike(WALL_CLOCK_PATTERN),
        F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], part[5]),
    )


def clock_text(ts: Column | str, with_seconds: bool = True) -> Column:
    """The clock of ``ts`` as ``HH:MM:SS`` (or ``HH:MM``), whatever the session's time zone."""
    ts = _c(ts)
    parts = [F.hour(ts), F.minute(ts), *([F.second(ts)] if with_seconds else [])]
    text = F.concat_ws(":", *[F.lpad(p.cast("string"), 2, "0") for p in parts])
    return F.when(ts.isNotNull(), text)


def seconds_of_day(ts: Column | str) -> Column:
    ts = _c(ts)
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def shift_hours(ts: Column | str, hours: Column | str) -> Column:
    """``ts`` moved by a whole number of hours; the date moves with it."""
    return F.timestamp_add("HOUR", _c(hours), _c(ts))


def local_clock_seconds(ts: Column | str, offset_hours: Column | str) -> Column:
    """Seconds since midnight of the local clock, wrapped into [0, 86400)."""
    return F.pmod(seconds_of_day(ts) + _c(offset_hours) * 3600, F.lit(SECONDS_PER_DAY))


def local_hour(ts: Column | str, offset_hours: Column | str) -> Column:
    """Wall-clock hour plus the offset, modulo 24."""
    return F.pmod(F.hour(_c(ts)) + _c(offset_hours), F.lit(24))


def wrapped_clock_text(ts: Column | str, offset_hours: Column | str,
                       with_seconds: bool = True) -> Column:
    """Local clock as text, wrapping past midnight without moving any date."""
    return clock_text(shift_hours(ts, offset_hours), with_seconds)


def time_of_day(hour: Column | str) -> Column:
    """'morning' [5,12), 'afternoon' [12,17), 'evening' [17,21), otherwise 'night'."""
    h = _c(hour)
    return (F.when((h >= 5) & (h < 12), "morning")
            .when((h >= 12) & (h < 17), "afternoon")
            .when((h >= 17) & (h < 21), "evening")
            .otherwise("night"))


def time_class(hour: Column | str) -> Column:
    """Four-hour class: '4-8', '8-12', '12-16', '16-20', otherwise '20-00' (hours 0-3 too)."""
    h = _c(hour)
    return (F.when((h >= 4) & (h < 8), "4-8")
            .when((h >= 8) & (h < 12), "8-12")
            .when((h >= 12) & (h < 16), "12-16")
            .when((h >= 16) & (h < 20), "16-20")
            .otherwise("20-00"))


def weekday(date: Column | str) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(_c(date))


def is_weekend(date: Column | str) -> Column:
    return (weekday(date) >= 5).cast("int")


def watch_percent(watchtime: Column | str, duration: Column | str, scale: float = 100.0) -> Column:
    """``scale * watchtime / duration``; null when either is null or the duration is 0."""
    return F.try_divide(_c(watchtime).cast("double") * F.lit(scale), _c(duration).cast("double"))


def watch_quartile(percent: Column | str) -> Column:
    """'quart1' [0,25), 'quart2' [25,50), 'quart3' [50,75), 'quart4' [75,100], else null."""
    p = _c(percent)
    return (F.when((p >= 0) & (p < 25), "quart1")
            .when((p >= 25) & (p < 50), "quart2")
            .when((p >= 50) & (p < 75), "quart3")
            .when((p >= 75) & (p <= 100), "quart4"))
