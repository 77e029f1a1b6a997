"""Audience and profiling reports over the watch log, the catalogue and the labels.

Each job takes ``(spark, data_dir)`` and returns the table behind one exploratory chart
or summary.  The ``*_SQL`` constants state the same result in DuckDB's dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewscope.functions import timecols as tc
from viewscope.operators import profiling as P
from viewscope.operators import stats
from viewscope.operators.events import (distinct_targets, distinct_videos, labelled_log,
                                        valid_events, with_videos)
from viewscope.operators.localize import with_offsets
from viewscope.operators.viewer_features import category_profile
from viewscope.plans.common import inputs, with_events_sql
from viewscope.sources.tables import SCHEMAS, table_path

SEXES = ["female", "male"]
BOX_DIMENSIONS = ["ua_device_type", "ua_os", "ua_client_type", "category", "sex", "age_class",
                  "author_id"]


def _labelled(spark: SparkSession, data_dir: str, offsets: bool = False) -> DataFrame:
    t = inputs(spark, data_dir)
    ev = valid_events(t.watch_events)
    if offsets:
        ev = with_offsets(ev, t.region_offsets)
    return labelled_log(ev, t.viewer_targets, t.videos)


def _box_sql(group_cols: str, source: str, value: str) -> str:
    return f"""
, q AS (SELECT {group_cols}, quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
               quantile_cont({value}, 0.75) AS q3 FROM {source} GROUP BY {group_cols}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT {', '.join('f.' + c.strip() for c in group_cols.split(','))}, f.q1, f.median, f.q3,
       CAST(min(CASE WHEN s.{value} >= f.lo THEN s.{value} END) AS DOUBLE) AS whisker_low,
       CAST(max(CASE WHEN s.{value} <= f.hi THEN s.{value} END) AS DOUBLE) AS whisker_high,
       CAST(count(CASE WHEN s.{value} < f.lo OR s.{value} > f.hi THEN 1 END) AS BIGINT) AS n_outliers,
       CAST(count(s.{value}) AS BIGINT) AS n
FROM {source} s JOIN f ON {' AND '.join(f's.{c.strip()} = f.{c.strip()}' for c in group_cols.split(','))}
GROUP BY ALL"""


def watchtime_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of watch time per value of seven dimensions."""
    lab = _labelled(spark, data_dir)
    long = P.unpivot_dimensions(lab, BOX_DIMENSIONS, ["total_watchtime"])
    out = stats.box_stats(long, ["dimension", "value"], "total_watchtime")
    return out.select("dimension", "value", "q1", "median", "q3", "whisker_low", "whisker_high",
                      "n_outliers", "n")


WATCHTIME_BOX_STATS_SQL = with_events_sql("""
, long AS (
  SELECT d.dimension, d.value, total_watchtime FROM lab,
  LATERAL (VALUES ('ua_device_type', ua_device_type), ('ua_os', ua_os),
                  ('ua_client_type', ua_client_type), ('category', category), ('sex', sex),
                  ('age_class', CAST(age_class AS VARCHAR)), ('author_id', CAST(author_id AS VARCHAR)))
          AS d(dimension, value)
  WHERE d.value IS NOT NULL
)""" + _box_sql("dimension, value", "long", "total_watchtime"))


def mean_watch_fraction_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fraction of the video watched per play, by sex (fractions above 1 kept)."""
    lab = _labelled(spark, data_dir)
    frac = tc.watch_percent("total_watchtime", "duration", scale=1.0)
    return lab.groupBy("sex").agg(F.avg(frac).alias("mean_fraction"), F.count(frac).alias("n"))


MEAN_WATCH_FRACTION_BY_SEX_SQL = with_events_sql("""
SELECT sex, avg(total_watchtime * 1.0 / nullif(duration, 0)) AS mean_fraction,
       count(total_watchtime * 1.0 / nullif(duration, 0)) AS n
FROM lab GROUP BY sex""")


def mean_watchtime_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean watch time per play and number of plays for each sex and age class."""
    t = inputs(spark, data_dir)
    lab = labelled_log(valid_events(t.watch_events), t.viewer_targets)
    return lab.groupBy("sex", "age_class").agg(F.avg("total_watchtime").alias("mean_watchtime"),
                                                F.count(F.lit(1)).alias("n_events"))


MEAN_WATCHTIME_BY_SEGMENT_SQL = with_events_sql("""
SELECT sex, age_class, avg(total_watchtime) AS mean_watchtime, count(*) AS n_events
FROM lab GROUP BY sex, age_class""")


def category_frequency_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per (sex, age class, category) and their mean over the sexes."""
    lab = _labelled(spark, data_dir).where(F.col("category").isNotNull())
    counts = lab.groupBy("sex", "age_class", "category").agg(F.count(F.lit(1)).alias("n_events"))
    w = Window.partitionBy("age_class", "category")
    return counts.withColumn("mean_over_sex", F.avg("n_events").over(w))


CATEGORY_FREQUENCY_BY_SEGMENT_SQL = with_events_sql("""
, c AS (SELECT sex, age_class, category, count(*) AS n_events FROM lab
        WHERE category IS NOT NULL GROUP BY ALL)
SELECT *, avg(n_events) OVER (PARTITION BY age_class, category) AS mean_over_sex FROM c""")


def demographic_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled viewers by age class (rows) and sex (columns); empty cells null."""
    targets = distinct_targets(inputs(spark, data_dir).viewer_targets)
    return P.pivot_counts(targets, "age_class", "sex", SEXES)


DEMOGRAPHIC_PIVOT_SQL = """
WITH t AS (SELECT DISTINCT * FROM viewer_targets)
SELECT age_class, CAST(nullif(count(*) FILTER (WHERE sex = 'female'), 0) AS BIGINT) AS female,
       CAST(nullif(count(*) FILTER (WHERE sex = 'male'), 0) AS BIGINT) AS male
FROM t GROUP BY age_class"""


def distinct_viewer_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers with at least one play by age class and sex; empty cells null."""
    t = inputs(spark, data_dir)
    lab = labelled_log(valid_events(t.watch_events), t.viewer_targets)
    viewers = lab.select("viewer_uid", "sex", "age_class").distinct()
    return P.pivot_counts(viewers, "age_class", "sex", SEXES)


DISTINCT_VIEWER_PIVOT_SQL = with_events_sql("""
SELECT age_class,
       CAST(nullif(count(DISTINCT viewer_uid) FILTER (WHERE sex = 'female'), 0) AS BIGINT) AS female,
       CAST(nullif(count(DISTINCT viewer_uid) FILTER (WHERE sex = 'male'), 0) AS BIGINT) AS male
FROM lab GROUP BY age_class""")


def video_breadth_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of distinct videos per viewer, by age class and sex."""
    t = inputs(spark, data_dir)
    lab = labelled_log(valid_events(t.watch_events), t.viewer_targets)
    per_viewer = lab.groupBy("viewer_uid", "age_class", "sex").agg(
        F.count_distinct("video_id").alias("unique_videos"))
    out = stats.box_stats(per_viewer, ["age_class", "sex"], "unique_videos")
    return out.select("age_class", "sex", "q1", "median", "q3", "whisker_low", "whisker_high",
                      "n_outliers", "n")


VIDEO_BREADTH_BY_SEGMENT_SQL = with_events_sql("""
, pv AS (SELECT viewer_uid, age_class, sex, count(DISTINCT video_id) AS unique_videos
         FROM lab GROUP BY ALL)""" + _box_sql("age_class, sex", "pv", "unique_videos"))


def shared_slots(localized: DataFrame) -> DataFrame:
    """``viewer_uid, date, minute`` slots whose events use more than one device type.

    The slot is the Moscow wall-clock date and the wrapped local clock minute.
    """
    slot = localized.select(
        "viewer_uid", "date", tc.wrapped_clock_text("event_timestamp", "offset_hours", False).alias("minute"),
        "ua_device_type")
    return (slot.groupBy("viewer_uid", "date", "minute")
                .agg(F.count_distinct("ua_device_type").alias("n_devices"))
                .where(F.col("n_devices") > 1))


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers with a local clock minute on two or more device types, and how many."""
    t = inputs(spark, data_dir)
    loc = with_offsets(valid_events(t.watch_events), t.region_offsets)
    return shared_slots(loc).groupBy("viewer_uid").agg(F.count(F.lit(1)).alias("n_shared_slots"))


SHARED_ACCOUNTS_SQL = with_events_sql("""
, s AS (SELECT viewer_uid, date, strftime(event_timestamp + offset_hours * INTERVAL 1 HOUR, '%H:%M') AS minute,
               count(DISTINCT ua_device_type) AS n FROM ev GROUP BY ALL)
SELECT viewer_uid, count(*) AS n_shared_slots FROM s WHERE n > 1 GROUP BY viewer_uid""")


def watchtime_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total watch time per category, ranked (ties by category)."""
    t = inputs(spark, data_dir)
    ev = with_videos(valid_events(t.watch_events), t.videos, ["category"])
    ev = ev.where(F.col("category").isNotNull())
    return P.ranked_totals(ev, "category", "total_watchtime").select(
        "category", F.col("total_total_watchtime").alias("total_watchtime"), F.col("rank").cast("int"))


WATCHTIME_BY_CATEGORY_SQL = with_events_sql("""
, c AS (SELECT category, CAST(sum(total_watchtime) AS BIGINT) AS total_watchtime FROM ev
        WHERE category IS NOT NULL GROUP BY category)
SELECT category, total_watchtime,
       CAST(row_number() OVER (ORDER BY total_watchtime DESC NULLS LAST, category) AS INTEGER) AS rank
FROM c""")


def top_authors_by_watchtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty channels with the most total watch time."""
    t = inputs(spark, data_dir)
    ev = with_videos(valid_events(t.watch_events), t.videos, ["author_id"])
    ev = ev.where(F.col("author_id").isNotNull())
    top = P.top_k_totals(ev, "author_id", "total_watchtime", 20)
    return top.select(F.col("rank").cast("int"), "author_id",
                      F.col("total_total_watchtime").alias("total_watchtime"))


TOP_AUTHORS_BY_WATCHTIME_SQL = with_events_sql("""
, a AS (SELECT author_id, CAST(sum(total_watchtime) AS BIGINT) AS total_watchtime FROM ev
        WHERE author_id IS NOT NULL GROUP BY author_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_watchtime DESC NULLS LAST, author_id) AS INTEGER) AS rank,
             author_id, total_watchtime FROM a)
SELECT * FROM r WHERE rank <= 20""")


def top_authors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten channels with the most watch time within each sex and each age class."""
    lab = _labelled(spark, data_dir).where(F.col("author_id").isNotNull())
    top = P.top_k_by_segment(lab, ["sex", "age_class"], "author_id", "total_watchtime", 10)
    return top.select("segment_type", "segment", F.col("rank").cast("int"), "author_id",
                      F.col("total_total_watchtime").alias("total_watchtime"))


TOP_AUTHORS_BY_SEGMENT_SQL = with_events_sql("""
, s AS (SELECT 'sex' AS segment_type, sex AS segment, author_id, total_watchtime FROM lab
        WHERE author_id IS NOT NULL
        UNION ALL
        SELECT 'age_class', CAST(age_class AS VARCHAR), author_id, total_watchtime FROM lab
        WHERE author_id IS NOT NULL),
a AS (SELECT segment_type, segment, author_id, CAST(sum(total_watchtime) AS BIGINT) AS total_watchtime
      FROM s GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY segment_type, segment
                                         ORDER BY total_watchtime DESC NULLS LAST, author_id) AS INTEGER) AS rank
      FROM a)
SELECT segment_type, segment, rank, author_id, total_watchtime FROM r WHERE rank <= 10""")


def distinct_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every region spelling in the log with plays, viewers and whether its offset is known."""
    t = inputs(spark, data_dir)
    ev = valid_events(t.watch_events)
    per = ev.groupBy("region").agg(F.count(F.lit(1)).alias("n_events"),
                                   F.count_distinct("viewer_uid").alias("n_viewers"))
    known = F.broadcast(t.region_offsets.select("region").distinct().withColumn("_known", F.lit(True)))
    out = per.join(known, "region", "left")
    return out.select("region", "n_events", "n_viewers",
                      F.coalesce("_known", F.lit(False)).alias("known"))


DISTINCT_REGIONS_SQL = with_events_sql("""
SELECT e.region, count(*) AS n_events, count(DISTINCT viewer_uid) AS n_viewers,
       bool_or(o.region IS NOT NULL) AS known
FROM events e LEFT JOIN region_offsets o ON e.region = o.region GROUP BY e.region""")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and missing values of every column of the log, the catalogue and the labels."""
    t = inputs(spark, data_dir)
    parts = [P.null_counts(getattr(t, name), name) for name in ("watch_events", "videos", "viewer_targets")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
    f"count(*) - count({c}) AS n_null FROM {t}"
    for t in ("watch_events", "videos", "viewer_targets") for c in SCHEMAS[t].fieldNames())

OVERVIEW_TABLES = ["watch_events", "videos", "viewer_targets", "region_offsets", "author_blocklist",
                   "stop_words", "title_lexicon"]


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of each input table as stored: columns, positions, types and non-null counts."""
    parts = [P.table_overview(spark.read.parquet(table_path(data_dir, name)), name)
             for name in OVERVIEW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("position").cast("int"), "data_type",
                      "n_rows", F.col("n_columns").cast("int"), "n_non_null")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of watch time (events), video length and viewer age."""
    t = inputs(spark, data_dir)
    parts = [
        stats.describe(valid_events(t.watch_events), [], "total_watchtime")
             .withColumn("column_name", F.lit("total_watchtime")),
        stats.describe(distinct_videos(t.videos), [], "duration").withColumn("column_name", F.lit("duration")),
        stats.describe(distinct_targets(t.viewer_targets), [], "age").withColumn("column_name", F.lit("age")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("column_name", "n", "mean", "std", "min", "q25", "q50", "q75", "max")


def _describe_sql(value: str, source: str, group: str | None = None) -> str:
    g = f"{group}, " if group else ""
    gb = f" GROUP BY {group}" if group else ""
    return (f"SELECT {g}count({value}) AS n, avg({value}) AS mean, stddev_samp({value}) AS std, "
            f"CAST(min({value}) AS DOUBLE) AS min, quantile_cont({value}, 0.25) AS q25, "
            f"quantile_cont({value}, 0.5) AS q50, quantile_cont({value}, 0.75) AS q75, "
            f"CAST(max({value}) AS DOUBLE) AS max FROM {source}{gb}")


DESCRIBE_NUMERIC_SQL = with_events_sql(f"""
SELECT 'total_watchtime' AS column_name, * FROM ({_describe_sql('total_watchtime', 'events')})
UNION ALL SELECT 'duration', * FROM ({_describe_sql('duration', 'dvideos')})
UNION ALL SELECT 'age', * FROM ({_describe_sql('age', 'dtargets')})""")


def describe_watch_percent_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the watched percent of valid plays, by sex."""
    lab = _labelled(spark, data_dir)
    pct = lab.withColumn("watch_percent", tc.watch_percent("total_watchtime", "duration"))
    valid = pct.where((F.col("duration") > 0) & F.col("watch_percent").isNotNull()
                      & (F.col("watch_percent") <= 100))
    return stats.describe(valid, ["sex"], "watch_percent")


DESCRIBE_WATCH_PERCENT_BY_SEX_SQL = with_events_sql("""
, p AS (SELECT sex, 100.0 * total_watchtime / duration AS watch_percent FROM lab
        WHERE duration > 0 AND total_watchtime IS NOT NULL AND 100.0 * total_watchtime / duration <= 100)
""" + _describe_sql("watch_percent", "p", "sex"))


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct non-null values in each column of the raw log."""
    return P.column_cardinality(inputs(spark, data_dir).watch_events)


COLUMN_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct FROM watch_events"
    for c in SCHEMAS["watch_events"].fieldNames())


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate (2% relative deviation) of distinct values per log column."""
    return P.column_cardinality(inputs(spark, data_dir).watch_events, approximate=True, rsd=0.02)


def audience_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers and plays, overall and among labelled viewers, in one pass."""
    t = inputs(spark, data_dir)
    ev = valid_events(t.watch_events)
    labels = distinct_targets(t.viewer_targets).select("viewer_uid").withColumn("_lab", F.lit(True))
    flagged = ev.join(labels, "viewer_uid", "left")
    lab = F.col("_lab").isNotNull()
    return flagged.agg(
        F.count_distinct("viewer_uid").alias("n_viewers"), F.count(F.lit(1)).alias("n_events"),
        F.count_distinct(F.when(lab, F.col("viewer_uid"))).alias("n_labelled_viewers"),
        F.count_if(lab).alias("n_labelled_events"))


AUDIENCE_SIZE_SQL = with_events_sql("""
SELECT (SELECT count(DISTINCT viewer_uid) FROM events) AS n_viewers,
       (SELECT count(*) FROM events) AS n_events,
       (SELECT count(DISTINCT viewer_uid) FROM lab) AS n_labelled_viewers,
       (SELECT count(*) FROM lab) AS n_labelled_events""")


def sex_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled viewers and labelled plays per sex."""
    t = inputs(spark, data_dir)
    targets = distinct_targets(t.viewer_targets)
    viewers = targets.groupBy("sex").agg(F.count(F.lit(1)).alias("n_viewers"))
    plays = labelled_log(valid_events(t.watch_events), t.viewer_targets).groupBy("sex").agg(
        F.count(F.lit(1)).alias("n_events"))
    out = viewers.join(plays, "sex", "left")
    return out.select("sex", "n_viewers", F.coalesce("n_events", F.lit(0)).alias("n_events"))


SEX_DISTRIBUTION_SQL = with_events_sql("""
SELECT t.sex, count(*) AS n_viewers,
       coalesce((SELECT count(*) FROM lab WHERE lab.sex = t.sex), 0) AS n_events
FROM dtargets t GROUP BY t.sex""")


def segment_cross_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays of OS, category, device type and local four-hour class by sex and age class."""
    lab = _labelled(spark, data_dir, offsets=True)
    lab = lab.withColumn("time_class", tc.time_class(tc.local_hour("event_timestamp", "offset_hours")))
    long = P.unpivot_dimensions(lab, ["ua_os", "category", "ua_device_type", "time_class"],
                                ["sex", "age_class"])
    return long.groupBy("dimension", "value", "sex", "age_class").agg(F.count(F.lit(1)).alias("n_events"))


SEGMENT_CROSS_COUNTS_SQL = with_events_sql("""
, h AS (SELECT *, ((hour(event_timestamp) + offset_hours) % 24 + 24) % 24 AS lh FROM lab),
c AS (SELECT *, CASE WHEN lh >= 4 AND lh < 8 THEN '4-8' WHEN lh >= 8 AND lh < 12 THEN '8-12'
                     WHEN lh >= 12 AND lh < 16 THEN '12-16' WHEN lh >= 16 AND lh < 20 THEN '16-20'
                     ELSE '20-00' END AS time_class FROM h),
long AS (SELECT d.dimension, d.value, sex, age_class FROM c,
         LATERAL (VALUES ('ua_os', ua_os), ('category', category), ('ua_device_type', ua_device_type),
                         ('time_class', time_class)) AS d(dimension, value)
         WHERE d.value IS NOT NULL)
SELECT dimension, value, sex, age_class, count(*) AS n_events FROM long GROUP BY ALL""")


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of labelled viewers' ages, empty bins included."""
    targets = distinct_targets(inputs(spark, data_dir).viewer_targets)
    out = P.equal_width_bins(targets, "age", 20)
    return out.select(F.col("bin").cast("int"), "lower", "upper", F.col("n").alias("n_viewers"))


AGE_HISTOGRAM_SQL = """
WITH t AS (SELECT DISTINCT * FROM viewer_targets),
b AS (SELECT CAST(min(age) AS DOUBLE) AS lo, CAST(max(age) AS DOUBLE) AS hi FROM t),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * ((hi - lo) / 20) AS lower, lo + i * ((hi - lo) / 20) AS upper,
             lo, hi FROM b, range(1, 21) r(i))
SELECT bin, lower, upper,
       (SELECT count(*) FROM t WHERE (g.hi = g.lo AND g.bin = 1)
            OR (g.hi > g.lo AND t.age >= g.lower AND (t.age < g.upper OR (g.bin = 20 AND t.age = g.hi)))) AS n_viewers
FROM g"""


def age_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of labelled viewers' ages on 200 points."""
    targets = distinct_targets(inputs(spark, data_dir).viewer_targets)
    out = P.gaussian_density(targets, "age", 200)
    return out.select(F.col("point").cast("int"), "x", "density")


AGE_DENSITY_CURVE_SQL = """
WITH t AS (SELECT DISTINCT * FROM viewer_targets),
s AS (SELECT count(age) AS n, stddev_samp(age) AS sd, min(age) AS lo, max(age) AS hi FROM t),
h AS (SELECT *, sd * pow(n, -0.2) AS bw FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(i AS INTEGER) AS point, (lo - 3 * bw) + (i - 1) * ((hi + 3 * bw - (lo - 3 * bw)) / 199) AS x,
             n, bw FROM h, range(1, 201) r(i))
SELECT point, x, sum(exp(-pow((x - t.age) / bw, 2) / 2)) / (any_value(n) * any_value(bw) * sqrt(2 * pi())) AS density
FROM g, t WHERE t.age IS NOT NULL GROUP BY point, x"""


def hourly_profile_by_age_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per local hour within each age class, their share and mean watch time."""
    t = inputs(spark, data_dir)
    ev = with_offsets(valid_events(t.watch_events), t.region_offsets)
    lab = labelled_log(ev, t.viewer_targets)
    lab = lab.withColumn("local_hour", tc.local_hour("event_timestamp", "offset_hours").cast("int"))
    counts = lab.groupBy("age_class", "local_hour").agg(
        F.count(F.lit(1)).alias("n_events"), F.avg("total_watchtime").alias("mean_watchtime"))
    out = P.share_within(counts, ["age_class"], "n_events")
    return out.select("age_class", "local_hour", "n_events", "share", "mean_watchtime")


HOURLY_PROFILE_BY_AGE_CLASS_SQL = with_events_sql("""
, c AS (SELECT age_class, CAST(((hour(event_timestamp) + offset_hours) % 24 + 24) % 24 AS INTEGER) AS local_hour,
               count(*) AS n_events, avg(total_watchtime) AS mean_watchtime FROM lab GROUP BY ALL)
SELECT age_class, local_hour, n_events, n_events / sum(n_events) OVER (PARTITION BY age_class) AS share,
       mean_watchtime FROM c""")


def daily_active_viewers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers, plays and watch time per Moscow date and region spelling."""
    ev = valid_events(inputs(spark, data_dir).watch_events)
    return ev.groupBy("date", "region").agg(
        F.count_distinct("viewer_uid").alias("n_viewers"), F.count(F.lit(1)).alias("n_events"),
        F.coalesce(F.sum("total_watchtime"), F.lit(0)).cast("long").alias("total_watchtime"))


DAILY_ACTIVE_VIEWERS_BY_REGION_SQL = with_events_sql("""
SELECT CAST(event_timestamp AS DATE) AS date, region, count(DISTINCT viewer_uid) AS n_viewers,
       count(*) AS n_events, CAST(coalesce(sum(total_watchtime), 0) AS BIGINT) AS total_watchtime
FROM events GROUP BY ALL""")


def segment_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sex and age class: audience, plays, watch time, top category, weekends."""
    lab = _labelled(spark, data_dir)
    base = lab.groupBy("sex", "age_class").agg(
        F.count_distinct("viewer_uid").alias("n_viewers"), F.count(F.lit(1)).alias("n_events"),
        F.avg("total_watchtime").alias("mean_watchtime"),
        F.avg(tc.is_weekend("date").cast("double")).alias("weekend_share"))
    top = stats.mode_by(lab, ["sex", "age_class"], "category", "top_category")
    out = base.join(top, ["sex", "age_class"], "left")
    return out.select("sex", "age_class", "n_viewers", "n_events", "mean_watchtime", "top_category",
                      "weekend_share")


SEGMENT_DASHBOARD_SQL = with_events_sql("""
, b AS (SELECT sex, age_class, count(DISTINCT viewer_uid) AS n_viewers, count(*) AS n_events,
               avg(total_watchtime) AS mean_watchtime,
               avg(CASE WHEN isodow(date) >= 6 THEN 1.0 ELSE 0.0 END) AS weekend_share FROM lab GROUP BY ALL),
c AS (SELECT sex, age_class, category, count(*) AS n FROM lab WHERE category IS NOT NULL GROUP BY ALL),
m AS (SELECT sex, age_class, category AS top_category FROM (
        SELECT *, row_number() OVER (PARTITION BY sex, age_class ORDER BY n DESC, category) AS r FROM c)
      WHERE r = 1)
SELECT b.sex, b.age_class, n_viewers, n_events, mean_watchtime, top_category, weekend_share
FROM b LEFT JOIN m ON b.sex = m.sex AND b.age_class = m.age_class""")


def author_audience_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: plays, labelled viewers, female share of plays, mean viewer age, watch time.

    Plays are first reduced to one row per (channel, viewer), so the mean age counts each
    viewer once and the channel-level step reads the reduced table.
    """
    lab = _labelled(spark, data_dir).where(F.col("author_id").isNotNull())
    pairs = lab.groupBy("author_id", "viewer_uid").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("sex") == "female").alias("n_female"),
        F.first("age").alias("age"), F.sum("total_watchtime").alias("w"))
    return pairs.groupBy("author_id").agg(
        F.sum("n").alias("n_events"), F.count(F.lit(1)).alias("n_viewers"),
        (F.sum("n_female") / F.sum("n")).alias("female_share"),
        F.avg("age").alias("mean_viewer_age"), F.sum("w").alias("total_watchtime"))


AUTHOR_AUDIENCE_PROFILE_SQL = with_events_sql("""
, a AS (SELECT author_id, count(*) AS n_events, count(DISTINCT viewer_uid) AS n_viewers,
               avg(CASE WHEN sex = 'female' THEN 1.0 ELSE 0.0 END) AS female_share,
               CAST(sum(total_watchtime) AS BIGINT) AS total_watchtime
        FROM lab WHERE author_id IS NOT NULL GROUP BY author_id),
v AS (SELECT author_id, avg(age) AS mean_viewer_age FROM (
        SELECT DISTINCT author_id, viewer_uid, age FROM lab WHERE author_id IS NOT NULL) GROUP BY author_id)
SELECT a.author_id, n_events, n_viewers, female_share, mean_viewer_age, total_watchtime
FROM a JOIN v ON a.author_id = v.author_id""")


def category_audience_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and segment: distinct viewers and their share of the category's viewers."""
    lab = _labelled(spark, data_dir).where(F.col("category").isNotNull())
    seg = lab.select("category", "viewer_uid", "sex", "age_class").distinct()
    counts = seg.groupBy("category", "sex", "age_class").agg(F.count(F.lit(1)).alias("n_viewers"))
    return P.share_within(counts, ["category"], "n_viewers")


CATEGORY_AUDIENCE_PROFILE_SQL = with_events_sql("""
, c AS (SELECT category, sex, age_class, count(DISTINCT viewer_uid) AS n_viewers FROM lab
        WHERE category IS NOT NULL GROUP BY ALL),
t AS (SELECT category, count(DISTINCT viewer_uid) AS total FROM lab WHERE category IS NOT NULL GROUP BY ALL)
SELECT c.category, sex, age_class, n_viewers, n_viewers * 1.0 / total AS share
FROM c JOIN t ON c.category = t.category""")


def approx_watchtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of watch time per device type.

    ``percentile_approx`` keeps a mergeable quantile sketch per group (relative rank
    error 1/10000), so no group's values are gathered.
    """
    ev = valid_events(inputs(spark, data_dir).watch_events).where(F.col("ua_device_type").isNotNull())
    q = F.percentile_approx("total_watchtime", [0.25, 0.5, 0.75, 0.99], 10000)
    out = ev.groupBy("ua_device_type").agg(F.count("total_watchtime").alias("n"), q.alias("_q"))
    return out.select("ua_device_type", "n", *[F.col("_q")[i].cast("long").alias(name)
                                               for i, name in enumerate(["p25", "p50", "p75", "p99"])])


def approx_viewers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact plays and HyperLogLog-estimated distinct viewers per category."""
    t = inputs(spark, data_dir)
    ev = with_videos(valid_events(t.watch_events), t.videos, ["category"])
    ev = ev.where(F.col("category").isNotNull())
    return ev.groupBy("category").agg(F.count(F.lit(1)).alias("n_events"),
                                      F.approx_count_distinct("viewer_uid", 0.02).alias("n_viewers_estimate"))


def watch_percent_box_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of the watched percent of valid labelled plays, by sex."""
    lab = _labelled(spark, data_dir)
    pct = lab.withColumn("watch_percent", tc.watch_percent("total_watchtime", "duration"))
    valid = pct.where((F.col("duration") > 0) & F.col("watch_percent").isNotNull()
                      & (F.col("watch_percent") <= 100))
    out = stats.box_stats(valid, ["sex"], "watch_percent")
    return out.select("sex", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers", "n")


WATCH_PERCENT_BOX_BY_SEX_SQL = with_events_sql("""
, p AS (SELECT sex, 100.0 * total_watchtime / duration AS watch_percent FROM lab
        WHERE duration > 0 AND total_watchtime IS NOT NULL AND 100.0 * total_watchtime / duration <= 100)
""" + _box_sql("sex", "p", "watch_percent"))


def categories_per_viewer_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of how many categories each labelled viewer plays (an
    unknown category counts as one more), empty bins included."""
    lab = _labelled(spark, data_dir)
    per = category_profile(lab).select("viewer_uid", "categories_per_viewer")
    out = P.equal_width_bins(per, "categories_per_viewer", 20)
    return out.select(F.col("bin").cast("int"), "lower", "upper", F.col("n").alias("n_viewers"))


CATEGORIES_PER_VIEWER_HISTOGRAM_SQL = with_events_sql("""
, pv AS (SELECT viewer_uid, count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS c
         FROM lab GROUP BY viewer_uid),
b AS (SELECT CAST(min(c) AS DOUBLE) AS lo, CAST(max(c) AS DOUBLE) AS hi FROM pv),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * ((hi - lo) / 20) AS lower, lo + i * ((hi - lo) / 20) AS upper,
             lo, hi FROM b, range(1, 21) r(i))
SELECT bin, lower, upper,
       (SELECT count(*) FROM pv WHERE (g.hi = g.lo AND g.bin = 1)
            OR (g.hi > g.lo AND pv.c >= g.lower AND (pv.c < g.upper OR (g.bin = 20 AND pv.c = g.hi)))) AS n_viewers
FROM g""")
