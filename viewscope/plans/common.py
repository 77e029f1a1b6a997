"""Shared inputs of the jobs, and the SQL that states the event rules for DuckDB checks.

Every job starts from the same validated event log: rows whose ``event_timestamp`` is a
real wall-clock date-time, one per ``event_seq``.  The SQL constants below restate that
rule (and the labelled log) in DuckDB's dialect; each job's reference SQL is built on
them and lives beside the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewscope.operators.events import labelled_log, valid_events, with_videos
from viewscope.operators.localize import localize
from viewscope.sources.tables import Inputs


def inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(spark, data_dir)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated, de-duplicated event log."""
    return valid_events(inputs(spark, data_dir).watch_events)


def localized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated events with ``time``, ``offset_hours``, ``adjusted_time`` and ``local_ts``."""
    t = inputs(spark, data_dir)
    return localize(valid_events(t.watch_events), t.region_offsets)


def events_with_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return with_videos(valid_events(t.watch_events), t.videos)


def labelled(spark: SparkSession, data_dir: str, localize_first: bool = False) -> DataFrame:
    """Events of labelled viewers with labels and catalogue fields."""
    t = inputs(spark, data_dir)
    ev = valid_events(t.watch_events)
    if localize_first:
        ev = localize(ev, t.region_offsets)
    return labelled_log(ev, t.viewer_targets, t.videos)


# DuckDB statement of the event rules, shared by the reference SQL of the jobs.
WALL_CLOCK_REGEX = (r"^\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
                    r"([+-]\d{2}(:?\d{2})?|Z)?$")

EVENTS_SQL = f"""
events AS (
  SELECT DISTINCT event_seq,
         CAST(try_strptime(replace(substr(event_timestamp, 1, 19), 'T', ' '),
                           '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS event_timestamp,
         viewer_uid, video_id, total_watchtime, region, ua_device_type, ua_client_type,
         ua_os, ua_client_name, ingested_at
  FROM watch_events
  WHERE regexp_matches(event_timestamp, '{WALL_CLOCK_REGEX}')
    AND try_strptime(replace(substr(event_timestamp, 1, 19), 'T', ' '),
                     '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
dvideos AS (SELECT DISTINCT * FROM videos),
dtargets AS (SELECT DISTINCT * FROM viewer_targets),
ev AS (
  SELECT e.*, CAST(e.event_timestamp AS DATE) AS date,
         coalesce(o.offset_hours, 0) AS offset_hours,
         v.title, v.category, v.duration, v.author_id
  FROM events e
  LEFT JOIN region_offsets o ON e.region = o.region
  LEFT JOIN dvideos v ON e.video_id = v.video_id
),
lab AS (
  SELECT ev.*, t.sex, t.age, t.age_class
  FROM ev JOIN dtargets t ON ev.viewer_uid = t.viewer_uid
)"""


def with_events_sql(body: str) -> str:
    """Prefix a DuckDB query with the shared event CTEs (``events``, ``ev``, ``lab``)."""
    return "WITH " + EVENTS_SQL.strip() + "\n" + body
