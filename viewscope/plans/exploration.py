"""Exploratory reports on segments, categories and devices, and the import of CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewscope.functions import timecols as tc
from viewscope.operators import profiling as P
from viewscope.operators.events import distinct_targets, distinct_videos
from viewscope.operators.stats import box_stats
from viewscope.plans.common import events, labelled, with_events_sql
from viewscope.session import run_folder
from viewscope.sources.staging import write_table
from viewscope.sources.tables import read_csv_table

TIME_CLASSES = ["4-8", "8-12", "12-16", "16-20", "20-00"]
DEVICES = ["smartphone", "desktop", "tablet", "tv"]


def category_os_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per video category and operating system, where both are known."""
    known = labelled(spark, data_dir).where("category IS NOT NULL AND ua_os IS NOT NULL")
    return known.groupBy("category", "ua_os").agg(F.count("*").alias("n_events"))


CATEGORY_OS_COUNTS_SQL = with_events_sql("""
SELECT category, ua_os, count(*) AS n_events FROM lab WHERE category IS NOT NULL AND ua_os IS NOT NULL GROUP BY ALL""")


def median_age_per_viewer_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of the median age per viewer who played something."""
    ages = P.median_by(labelled(spark, data_dir), ["viewer_uid"], "age", "median_age")
    return P.equal_width_bins(ages, "median_age", 30).select("bin", "lower", "upper", F.col("n").alias("n_viewers"))


MEDIAN_AGE_PER_VIEWER_HISTOGRAM_SQL = with_events_sql("""
, p AS (SELECT viewer_uid, median(age) AS a FROM lab GROUP BY viewer_uid),
b AS (SELECT min(a) AS lo, max(a) AS hi FROM p)
SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * (hi - lo) / 30 AS lower, lo + i * (hi - lo) / 30 AS upper,
       (SELECT count(*) FROM p WHERE CASE WHEN hi = lo THEN 1 ELSE least(floor((a - lo) * 30 / (hi - lo)) + 1, 30) END = i) AS n_viewers
FROM b, range(1, 31) r(i) WHERE lo IS NOT NULL""")


def median_age_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of viewer age per category, each viewer counting once in each."""
    viewers = labelled(spark, data_dir).where("category IS NOT NULL").select("category", "viewer_uid", "age").distinct()
    return box_stats(viewers, ["category"], "age").select(
        "category", F.col("n").alias("n_viewers"), "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


MEDIAN_AGE_BY_CATEGORY_SQL = with_events_sql("""
, v AS (SELECT DISTINCT category, viewer_uid, age FROM lab WHERE category IS NOT NULL),
q AS (SELECT category, count(*) AS n_viewers, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
             quantile_cont(age, 0.75) AS q3 FROM v GROUP BY category)
SELECT q.*, CAST(min(age) FILTER (age >= q1 - 1.5 * (q3 - q1)) AS DOUBLE) AS whisker_low,
       CAST(max(age) FILTER (age <= q3 + 1.5 * (q3 - q1)) AS DOUBLE) AS whisker_high,
       count(*) FILTER (age < q1 - 1.5 * (q3 - q1) OR age > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN v USING (category) GROUP BY ALL""")


def time_class_share_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of plays in each local four-hour class within each sex and age class."""
    plays = labelled(spark, data_dir, localize_first=True).withColumn("time_class", tc.time_class(tc.local_hour("event_timestamp", "offset_hours")))
    counts = plays.groupBy("sex", "age_class").agg(F.count("*").alias("n"), *[F.count_if(F.col("time_class") == c).alias(c) for c in TIME_CLASSES])
    classes = F.explode(F.array(*[F.struct(F.lit(c).alias("time_class"), F.col(c).alias("n_events")) for c in TIME_CLASSES]))
    return (counts.select("sex", "age_class", "n", classes.alias("c"))
            .select("sex", "age_class", "c.time_class", "c.n_events", (F.col("c.n_events") / F.col("n")).alias("share")))


TIME_CLASS_SHARE_BY_SEGMENT_SQL = with_events_sql("""
, h AS (SELECT sex, age_class, ((hour(event_timestamp) + offset_hours) % 24 + 24) % 24 AS lh FROM lab),
c AS (SELECT sex, age_class, CASE WHEN lh BETWEEN 4 AND 7 THEN '4-8' WHEN lh BETWEEN 8 AND 11 THEN '8-12'
             WHEN lh BETWEEN 12 AND 15 THEN '12-16' WHEN lh BETWEEN 16 AND 19 THEN '16-20' ELSE '20-00' END AS t FROM h)
SELECT sex, age_class, k.t AS time_class, count(*) FILTER (c.t = k.t) AS n_events, count(*) FILTER (c.t = k.t) / count(*) AS share
FROM c, (VALUES ('4-8'), ('8-12'), ('12-16'), ('16-20'), ('20-00')) k(t) GROUP BY ALL""")


def device_mix_per_viewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer, the share of plays on each device type."""
    share = lambda condition: F.avg(condition.cast("double"))
    device = F.col("ua_device_type")
    return events(spark, data_dir).groupBy("viewer_uid").agg(
        F.count("*").alias("n_events"), *[share(F.coalesce(device == d, F.lit(False))).alias(f"{d}_share") for d in DEVICES],
        share(F.coalesce(~device.isin(DEVICES), F.lit(True))).alias("other_share"))


DEVICE_MIX_PER_VIEWER_SQL = with_events_sql("""
SELECT viewer_uid, count(*) AS n_events, count(*) FILTER (ua_device_type = 'smartphone') / count(*) AS smartphone_share,
       count(*) FILTER (ua_device_type = 'desktop') / count(*) AS desktop_share,
       count(*) FILTER (ua_device_type = 'tablet') / count(*) AS tablet_share, count(*) FILTER (ua_device_type = 'tv') / count(*) AS tv_share,
       count(*) FILTER (ua_device_type NOT IN ('smartphone', 'desktop', 'tablet', 'tv') OR ua_device_type IS NULL) / count(*) AS other_share
FROM events GROUP BY viewer_uid""")


def log_completeness_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date and days waited: plays that arrived then, those so far, and their share of the date's plays.

    Both days are Moscow dates; ``ingested_at`` is an instant, three hours behind in UTC.
    """
    arrived = F.expr("date_from_unix_date(int(floor((unix_seconds(ingested_at) + 10800) / 86400)))")
    daily = events(spark, data_dir).groupBy("date", F.datediff(arrived, F.col("date")).alias("delay_days")).agg(F.count("*").alias("n_events"))
    day = Window.partitionBy("date")
    return (daily.withColumn("n_arrived", F.sum("n_events").over(day.orderBy("delay_days")))
            .withColumn("share_arrived", F.col("n_arrived") / F.sum("n_events").over(day)))


LOG_COMPLETENESS_BY_DELAY_SQL = with_events_sql("""
, d AS (SELECT date, CAST(CAST(CAST(ingested_at AS TIMESTAMP) + INTERVAL 3 HOUR AS DATE) - date AS INTEGER) AS delay_days, count(*) AS n_events
        FROM (SELECT CAST(event_timestamp AS DATE) AS date, ingested_at FROM events) GROUP BY ALL)
SELECT date, delay_days, n_events, CAST(sum(n_events) OVER (PARTITION BY date ORDER BY delay_days) AS BIGINT) AS n_arrived,
       sum(n_events) OVER (PARTITION BY date ORDER BY delay_days) / sum(n_events) OVER (PARTITION BY date) AS share_arrived
FROM d""")


def import_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The raw labelled log from CSV exports ``watch_events``, ``videos`` and ``viewer_targets`` in ``folder``.

    Each export is stored as a typed table, then plays of labelled viewers are joined with
    their labels and videos.  Event times stay text, so rows without a real time are kept.
    """
    root = run_folder(spark, "csv_import")
    log, videos, targets = (spark.read.parquet(write_table(read_csv_table(spark, f"{folder}/{name}", name), f"{root}/{name}"))
                            for name in ("watch_events", "videos", "viewer_targets"))
    return (log.dropDuplicates(["event_seq"]).join(distinct_targets(targets), "viewer_uid").join(distinct_videos(videos), "video_id", "left")
            .select(*log.columns, "title", "category", "duration", "author_id", "sex", "age", "age_class"))


# The same rows, from the tables that were exported.
IMPORT_CSV_EXPORTS_SQL = """
SELECT e.*, title, category, duration, author_id, sex, age, age_class
FROM (SELECT DISTINCT * FROM watch_events) e JOIN (SELECT DISTINCT * FROM viewer_targets) t USING (viewer_uid)
LEFT JOIN (SELECT DISTINCT * FROM videos) v USING (video_id)"""
