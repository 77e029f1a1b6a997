"""The event log and its dimensions: validation, de-duplication and the standard joins.

* ``valid_events``: rows whose ``event_timestamp`` is a real wall-clock date-time, parsed
  to ``TIMESTAMP_NTZ``, one row per ``event_seq`` (repeated deliveries are exact copies).
* ``quarantined_events``: the rows that failed validation, with their raw values.
* ``distinct_videos`` / ``distinct_targets``: one row per key of the catalogue and label
  exports, whose repeated rows are exact copies.
* ``with_videos`` / ``labelled_log``: the left join to the catalogue and the inner join
  to the labels used by most reports.

Joins are plain equi-joins so that Catalyst picks the strategy: a broadcast hash join
while the dimension's estimated size is under ``spark.sql.autoBroadcastJoinThreshold``,
otherwise a sort-merge join whose skewed partitions (very popular videos, the shared
account) adaptive execution splits.  It can do so because the de-duplicated dimension is
spread again before the join: a side that is grouped by the join key could not be split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewscope.functions.timecols import parse_wall_clock

EVENT_COLUMNS = [
    "event_seq", "event_timestamp", "viewer_uid", "video_id", "total_watchtime", "region",
    "ua_device_type", "ua_client_type", "ua_os", "ua_client_name", "ingested_at",
]
VIDEO_COLUMNS = ["title", "category", "duration", "author_id"]
LABEL_COLUMNS = ["sex", "age", "age_class"]


def parse_event_times(raw: DataFrame) -> DataFrame:
    """Raw log plus ``parsed_ts``, the wall clock of ``event_timestamp`` or null."""
    return raw.withColumn("parsed_ts", parse_wall_clock("event_timestamp"))


def valid_events(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid rows, ``event_timestamp`` as TIMESTAMP_NTZ plus the wall-clock ``date``.

    Repeated deliveries share ``event_seq`` and are exact copies, so keeping any one
    of them is exact; the de-duplication shuffles on ``event_seq``, which spreads
    evenly whatever the viewer or video skew.  Rows are dealt first, as removing the few
    copies before that would sort the whole log in large parts, which spills.
    """
    parsed = parse_event_times(raw).where(F.col("parsed_ts").isNotNull())
    cols = [F.col("parsed_ts").alias("event_timestamp") if c == "event_timestamp" else F.col(c)
            for c in EVENT_COLUMNS if c in raw.columns]
    events = parsed.select(*cols)
    if dedupe:
        events = events.repartition("event_seq").dropDuplicates(["event_seq"])
    return events.withColumn("date", F.to_date("event_timestamp"))


def quarantined_events(raw: DataFrame) -> DataFrame:
    """Rows whose ``event_timestamp`` is not a real date-time, exactly as received."""
    return parse_event_times(raw).where(F.col("parsed_ts").isNull()).drop("parsed_ts")


def distinct_videos(videos: DataFrame) -> DataFrame:
    """One catalogue row per ``video_id`` (repeated rows are exact copies)."""
    return videos.dropDuplicates(["video_id"])


def distinct_targets(targets: DataFrame) -> DataFrame:
    """One label row per ``viewer_uid`` (repeated rows are exact copies)."""
    return targets.dropDuplicates(["viewer_uid"])


def with_videos(events: DataFrame, videos: DataFrame,
                columns: list[str] | None = None) -> DataFrame:
    """Left join of the distinct catalogue on ``video_id``; unknown videos give nulls."""
    cols = columns or VIDEO_COLUMNS
    dim = distinct_videos(videos).select("video_id", *cols).hint("rebalance")
    return events.join(dim, "video_id", "left")


def labelled_log(events: DataFrame, targets: DataFrame, videos: DataFrame | None = None,
                 video_columns: list[str] | None = None) -> DataFrame:
    """Events of labelled viewers with their labels, left-joined to the catalogue."""
    out = events.join(distinct_targets(targets).select("viewer_uid", *LABEL_COLUMNS).hint("rebalance"),
                      "viewer_uid", "inner")
    if videos is not None:
        out = with_videos(out, videos, video_columns)
    return out


def unlabelled_events(events: DataFrame, targets: DataFrame) -> DataFrame:
    """Events of viewers with no label row (the viewers to score)."""
    return events.join(targets.select("viewer_uid"), "viewer_uid", "left_anti")


def not_in(col: str, values: list) -> Column:
    """True for null or for a value outside ``values`` (nulls survive a blocklist)."""
    return F.col(col).isNull() | ~F.col(col).isin(values)
