"""Batch jobs that load, validate, localise and clean the watch log.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the input tables, and
returns a DataFrame.  Jobs whose product is a staged table write it to a new folder below
the shared checkpoint folder and return a scan of what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.functions import timecols as tc
from viewscope.operators import cleaning
from viewscope.operators.events import (distinct_videos, labelled_log, quarantined_events,
                                        unlabelled_events, valid_events, with_videos)
from viewscope.operators.localize import localize, with_calendar
from viewscope.operators.windows import previous_value
from viewscope.plans.common import inputs, with_events_sql
from viewscope.session import run_folder
from viewscope.sources.staging import stage, write_table

STAGED_LOG_COLUMNS = [
    "event_seq", "event_timestamp", "viewer_uid", "video_id", "total_watchtime", "region",
    "ua_device_type", "ua_client_type", "ua_os", "ua_client_name", "ingested_at", "date",
]


def ingest_watch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw log, quarantine bad times, drop repeated deliveries, stage it.

    Writes two tables in a new job folder: ``quarantine`` (raw rows whose
    ``event_timestamp`` is not a real date-time) and ``log`` (one row per valid
    ``event_seq``, partitioned by wall-clock date).  A rerun writes a new folder with the
    same content; an interrupted run never commits a partial table.
    """
    raw = inputs(spark, data_dir).watch_events
    folder = run_folder(spark, "ingest_watch_log")
    write_table(quarantined_events(raw), f"{folder}/quarantine")
    # Rows of a date come together, in parts of even size, so that each date has few, large files.
    log = valid_events(raw).select(*STAGED_LOG_COLUMNS).hint("rebalance", "date")
    write_table(log, f"{folder}/log", partition_by=["date"])
    return spark.read.parquet(f"{folder}/log").select(*STAGED_LOG_COLUMNS)


INGEST_WATCH_LOG_SQL = with_events_sql("""
SELECT event_seq, event_timestamp, viewer_uid, video_id, total_watchtime, region,
       ua_device_type, ua_client_type, ua_os, ua_client_name, ingested_at,
       CAST(event_timestamp AS DATE) AS date
FROM events""")


def dedupe_video_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalogue row per video, text exactly as exported, staged as a table."""
    videos = distinct_videos(inputs(spark, data_dir).videos)
    return stage(spark, videos.select("video_id", "title", "category", "duration", "author_id"),
                 "dedupe_video_catalog")


DEDUPE_VIDEO_CATALOG_SQL = "SELECT DISTINCT video_id, title, category, duration, author_id FROM videos"

LOCALIZED_COLUMNS = [
    "event_seq", "event_timestamp", "viewer_uid", "video_id", "total_watchtime", "region",
    "ua_device_type", "ua_client_type", "ua_os", "ua_client_name", "time", "offset_hours",
    "adjusted_time", "local_ts",
]


def localize_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with their Moscow clock time and the viewer's local clock, staged."""
    t = inputs(spark, data_dir)
    out = localize(valid_events(t.watch_events), t.region_offsets).select(*LOCALIZED_COLUMNS)
    return stage(spark, out, "localize_event_times")


LOCALIZE_EVENT_TIMES_SQL = with_events_sql("""
SELECT event_seq, event_timestamp, viewer_uid, video_id, total_watchtime, region,
       ua_device_type, ua_client_type, ua_os, ua_client_name,
       strftime(event_timestamp, '%H:%M:%S') AS time, offset_hours,
       strftime(event_timestamp + offset_hours * INTERVAL 1 HOUR, '%H:%M:%S') AS adjusted_time,
       event_timestamp + offset_hours * INTERVAL 1 HOUR AS local_ts
FROM ev""")


def enrich_event_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local hour, time of day, four-hour class, weekday and weekend flag per event."""
    t = inputs(spark, data_dir)
    out = with_calendar(localize(valid_events(t.watch_events), t.region_offsets))
    return out.select("event_seq", "date", "local_hour", "time_of_day", "time_class",
                      "weekday", "is_weekend")


ENRICH_EVENT_CALENDAR_SQL = with_events_sql("""
, h AS (SELECT event_seq, date, CAST((hour(event_timestamp) + offset_hours + 24) % 24 AS INTEGER) AS local_hour
        FROM ev)
SELECT event_seq, date, local_hour,
       CASE WHEN local_hour >= 5 AND local_hour < 12 THEN 'morning'
            WHEN local_hour >= 12 AND local_hour < 17 THEN 'afternoon'
            WHEN local_hour >= 17 AND local_hour < 21 THEN 'evening' ELSE 'night' END AS time_of_day,
       CASE WHEN local_hour >= 4 AND local_hour < 8 THEN '4-8'
            WHEN local_hour >= 8 AND local_hour < 12 THEN '8-12'
            WHEN local_hour >= 12 AND local_hour < 16 THEN '12-16'
            WHEN local_hour >= 16 AND local_hour < 20 THEN '16-20' ELSE '20-00' END AS time_class,
       CAST(isodow(date) - 1 AS INTEGER) AS weekday,
       CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM h""")


def _training_events(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    loc = localize(valid_events(t.watch_events), t.region_offsets)
    return cleaning.training_events(loc, t.videos, t.viewer_targets)


def write_clean_training_events(spark: SparkSession, data_dir: str) -> str:
    """Write the cleaned training log; returns its folder.

    The joined log is staged once because the three steps each take statistics over
    it; the cleaned log is written as a table.
    """
    t = inputs(spark, data_dir)
    joined = stage(spark, _training_events(spark, data_dir), "training_events_joined")
    cleaned = cleaning.clean_training(joined, t.author_blocklist)
    return write_table(cleaned, run_folder(spark, "clean_training_events"))


def clean_training_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, labelled training log: outliers, then mode fill, then the blocklist."""
    return spark.read.parquet(write_clean_training_events(spark, data_dir))


CLEAN_TRAINING_EVENTS_SQL = with_events_sql("""
, j AS (
  SELECT event_seq, event_timestamp, viewer_uid, video_id, total_watchtime, region,
         ua_device_type, ua_client_type, ua_os, ua_client_name, title, category, duration,
         author_id, sex, age, age_class,
         strftime(event_timestamp, '%H:%M:%S') AS time,
         strftime(event_timestamp + offset_hours * INTERVAL 1 HOUR, '%H:%M:%S') AS adjusted_time,
         date
  FROM lab
),
f AS (
  SELECT quantile_cont(total_watchtime, 0.25) AS q1, quantile_cont(total_watchtime, 0.75) AS q3 FROM j
),
k AS (
  SELECT j.* FROM j, f
  WHERE j.total_watchtime >= f.q1 - 1.5 * (f.q3 - f.q1) AND j.total_watchtime <= f.q3 + 1.5 * (f.q3 - f.q1)
),
m_os AS (SELECT ua_os AS v FROM k WHERE ua_os IS NOT NULL GROUP BY ua_os
         ORDER BY count(*) DESC, ua_os LIMIT 1),
m_cn AS (SELECT ua_client_name AS v FROM k WHERE ua_client_name IS NOT NULL GROUP BY ua_client_name
         ORDER BY count(*) DESC, ua_client_name LIMIT 1)
SELECT event_seq, event_timestamp, viewer_uid, video_id, total_watchtime, region,
       ua_device_type, ua_client_type,
       coalesce(ua_os, (SELECT v FROM m_os)) AS ua_os,
       coalesce(ua_client_name, (SELECT v FROM m_cn)) AS ua_client_name,
       title, category, duration, author_id, sex, age, age_class, time, adjusted_time, date
FROM k
WHERE author_id IS NULL OR author_id NOT IN (SELECT author_id FROM author_blocklist)""")


def clean_scoring_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of unlabelled viewers with catalogue fields and dates, staged; none removed."""
    t = inputs(spark, data_dir)
    # Labelled viewers leave before repeated deliveries are removed, so their plays are not sent.
    loc = localize(valid_events(unlabelled_events(t.watch_events, t.viewer_targets)), t.region_offsets)
    return stage(spark, cleaning.scoring_events(loc, t.videos), "clean_scoring_events")


CLEAN_SCORING_EVENTS_SQL = with_events_sql("""
SELECT event_seq, event_timestamp, viewer_uid, video_id, total_watchtime, region,
       ua_device_type, ua_client_type, ua_os, ua_client_name, title, category, duration,
       author_id,
       strftime(event_timestamp, '%H:%M:%S') AS time,
       strftime(event_timestamp + offset_hours * INTERVAL 1 HOUR, '%H:%M:%S') AS adjusted_time,
       date
FROM ev WHERE viewer_uid NOT IN (SELECT viewer_uid FROM viewer_targets)""")


def exclude_blocked_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events without plays of blocklisted channels; plays of unknown channels stay."""
    t = inputs(spark, data_dir)
    ev = with_videos(valid_events(t.watch_events), t.videos, ["author_id"])
    return cleaning.exclude_authors(ev, t.author_blocklist).select(
        "event_seq", "viewer_uid", "video_id", "author_id")


EXCLUDE_BLOCKED_AUTHORS_SQL = with_events_sql("""
SELECT event_seq, viewer_uid, video_id, author_id FROM ev
WHERE author_id IS NULL OR author_id NOT IN (SELECT author_id FROM author_blocklist)""")


def remove_watchtime_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose watch time lies within 1.5 IQR of the quartiles, with the fences."""
    ev = inputs(spark, data_dir)
    out = cleaning.remove_outliers_iqr(valid_events(ev.watch_events), "total_watchtime", 1.5)
    return out.select("event_seq", "viewer_uid", "total_watchtime", "lower", "upper")


REMOVE_WATCHTIME_OUTLIERS_IQR_SQL = with_events_sql("""
, f AS (SELECT quantile_cont(total_watchtime, 0.25) AS q1, quantile_cont(total_watchtime, 0.75) AS q3
        FROM events)
SELECT event_seq, viewer_uid, total_watchtime, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM events, f
WHERE total_watchtime >= q1 - 1.5 * (q3 - q1) AND total_watchtime <= q3 + 1.5 * (q3 - q1)""")


def remove_watchtime_outliers_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose watch time lies within 1.5 sample deviations of the mean."""
    ev = inputs(spark, data_dir)
    out = cleaning.remove_outliers_std(valid_events(ev.watch_events), "total_watchtime", 1.5)
    return out.select("event_seq", "viewer_uid", "total_watchtime", "lower", "upper")


REMOVE_WATCHTIME_OUTLIERS_STD_SQL = with_events_sql("""
, f AS (SELECT avg(total_watchtime) AS m, stddev_samp(total_watchtime) AS s FROM events)
SELECT event_seq, viewer_uid, total_watchtime, m - 1.5 * s AS lower, m + 1.5 * s AS upper
FROM events, f
WHERE total_watchtime >= m - 1.5 * s AND total_watchtime <= m + 1.5 * s""")


def count_watchtime_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, fences, number of values and of values strictly outside the fences."""
    return cleaning.count_outliers(valid_events(inputs(spark, data_dir).watch_events),
                                   "total_watchtime", 1.5)


COUNT_WATCHTIME_OUTLIERS_SQL = with_events_sql("""
, f AS (SELECT quantile_cont(total_watchtime, 0.25) AS q1, quantile_cont(total_watchtime, 0.75) AS q3,
               count(total_watchtime) AS n FROM events)
SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper, n AS n_values,
       (SELECT count(*) FROM events WHERE total_watchtime < q1 - 1.5 * (q3 - q1)
                                       OR total_watchtime > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM f""")


def fill_event_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing OS and client name replaced by each column's most common value."""
    ev = valid_events(inputs(spark, data_dir).watch_events)
    return cleaning.fill_modes(ev, ["ua_os", "ua_client_name"]).select(
        "event_seq", "ua_os", "ua_client_name")


FILL_EVENT_MODES_SQL = with_events_sql("""
, m_os AS (SELECT ua_os AS v FROM events WHERE ua_os IS NOT NULL GROUP BY ua_os
           ORDER BY count(*) DESC, ua_os LIMIT 1),
m_cn AS (SELECT ua_client_name AS v FROM events WHERE ua_client_name IS NOT NULL
         GROUP BY ua_client_name ORDER BY count(*) DESC, ua_client_name LIMIT 1)
SELECT event_seq, coalesce(ua_os, (SELECT v FROM m_os)) AS ua_os,
       coalesce(ua_client_name, (SELECT v FROM m_cn)) AS ua_client_name
FROM events""")


def filter_valid_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled plays of a known video whose watched percent is defined and at most 100."""
    t = inputs(spark, data_dir)
    lab = labelled_log(valid_events(t.watch_events), t.viewer_targets, t.videos, ["duration"])
    pct = lab.withColumn("watch_percent", tc.watch_percent("total_watchtime", "duration"))
    keep = ((F.col("duration") > 0) & F.col("total_watchtime").isNotNull()
            & (F.col("watch_percent") <= 100) & F.col("sex").isNotNull())
    return pct.where(keep).select("event_seq", "viewer_uid", "sex", "watch_percent")


FILTER_VALID_WATCH_SQL = with_events_sql("""
SELECT event_seq, viewer_uid, sex, 100.0 * total_watchtime / duration AS watch_percent
FROM lab
WHERE duration > 0 AND total_watchtime IS NOT NULL AND 100.0 * total_watchtime / duration <= 100
  AND sex IS NOT NULL""")


def event_watch_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per play, the watched percent of the video and its quarter label."""
    t = inputs(spark, data_dir)
    ev = with_videos(valid_events(t.watch_events), t.videos, ["duration"])
    pct = ev.withColumn("watch_percent", tc.watch_percent("total_watchtime", "duration"))
    return pct.select("event_seq", "watch_percent",
                      tc.watch_quartile("watch_percent").alias("quartile"))


EVENT_WATCH_QUARTILES_SQL = with_events_sql("""
, p AS (SELECT event_seq, 100.0 * total_watchtime / nullif(duration, 0) AS watch_percent FROM ev)
SELECT event_seq, watch_percent,
       CASE WHEN watch_percent >= 0 AND watch_percent < 25 THEN 'quart1'
            WHEN watch_percent >= 25 AND watch_percent < 50 THEN 'quart2'
            WHEN watch_percent >= 50 AND watch_percent < 75 THEN 'quart3'
            WHEN watch_percent >= 75 AND watch_percent <= 100 THEN 'quart4' END AS quartile
FROM p""")


def view_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per play, local clock-time seconds since the viewer's previous logged play.

    The previous play is found with a chunked lag, so the shared account's plays are
    spread over many window partitions.
    """
    t = inputs(spark, data_dir)
    loc = localize(valid_events(t.watch_events), t.region_offsets)
    tod = loc.select("event_seq", "viewer_uid",
                     tc.local_clock_seconds("event_timestamp", "offset_hours").alias("tod"))
    prev = previous_value(tod, "viewer_uid", "event_seq", "tod", "prev_tod")
    return prev.select("event_seq", "viewer_uid",
                       (F.col("tod") - F.col("prev_tod")).cast("long").alias("gap_seconds"))


VIEW_GAPS_SQL = with_events_sql("""
, t AS (SELECT event_seq, viewer_uid,
               ((hour(event_timestamp) * 3600 + minute(event_timestamp) * 60 + second(event_timestamp)
                 + offset_hours * 3600) % 86400 + 86400) % 86400 AS tod
        FROM ev)
SELECT event_seq, viewer_uid,
       CAST(tod - lag(tod) OVER (PARTITION BY viewer_uid ORDER BY event_seq) AS BIGINT) AS gap_seconds
FROM t""")
