"""Local clock of each event: the Moscow wall clock shifted by the region's hour offset.

The offset table holds one row per canonical region spelling (a few hundred at most:
it lists administrative regions), so it is broadcast.  The lookup is exact: other
spellings, null regions and unlisted regions get offset 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope.functions import timecols as tc


def with_offsets(events: DataFrame, offsets: DataFrame) -> DataFrame:
    """Adds ``offset_hours`` by exact region match, 0 for unknown or null regions."""
    dim = F.broadcast(offsets.select(F.col("region").alias("_offset_region"),
                                     F.col("offset_hours").alias("_offset_hours")))
    joined = events.join(dim, events["region"] == dim["_offset_region"], "left")
    return (joined.withColumn("offset_hours", F.coalesce("_offset_hours", F.lit(0)))
                  .drop("_offset_region", "_offset_hours"))


def localize(events: DataFrame, offsets: DataFrame) -> DataFrame:
    """Adds ``time``, ``offset_hours``, ``adjusted_time`` and ``local_ts``.

    ``adjusted_time`` wraps past midnight without changing any date (23:30 at +2 is
    '01:30:00'); ``local_ts`` is the true shifted timestamp whose date moves.
    """
    out = with_offsets(events, offsets)
    return (out.withColumn("time", tc.clock_text("event_timestamp"))
               .withColumn("adjusted_time",
                           tc.wrapped_clock_text("event_timestamp", "offset_hours"))
               .withColumn("local_ts", tc.shift_hours("event_timestamp", "offset_hours")))


def with_calendar(events: DataFrame) -> DataFrame:
    """Adds local hour, time of day, four-hour class, weekday and weekend flag.

    Needs ``event_timestamp``, ``offset_hours`` and ``date`` (the Moscow wall-clock date,
    which weekday and weekend follow).
    """
    hour = tc.local_hour("event_timestamp", "offset_hours")
    return (events.withColumn("local_hour", hour.cast("int"))
                  .withColumn("time_of_day", tc.time_of_day("local_hour"))
                  .withColumn("time_class", tc.time_class("local_hour"))
                  .withColumn("weekday", tc.weekday("date"))
                  .withColumn("is_weekend", tc.is_weekend("date")))
