"""Exploratory reports against their reference SQL, CSV exports, and smaller rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.helpers import assert_same
from viewscope.functions.timecols import clock_text
from viewscope.operators.events import with_videos
from viewscope.operators.profiling import equal_width_bins
from viewscope.operators.stats import describe
from viewscope.plans import exploration as X
from viewscope.sources.tables import CSV_OPTIONS, read_csv_table

CASES = [(X.category_os_counts, X.CATEGORY_OS_COUNTS_SQL), (X.median_age_per_viewer_histogram, X.MEDIAN_AGE_PER_VIEWER_HISTOGRAM_SQL),
         (X.median_age_by_category, X.MEDIAN_AGE_BY_CATEGORY_SQL), (X.time_class_share_by_segment, X.TIME_CLASS_SHARE_BY_SEGMENT_SQL),
         (X.device_mix_per_viewer, X.DEVICE_MIX_PER_VIEWER_SQL), (X.log_completeness_by_delay, X.LOG_COMPLETENESS_BY_DELAY_SQL)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_csv_export_comes_back_unchanged(spark, tmp_path):
    """Odd texts made up for the test, behind an index column and in another column order."""
    texts = ['a,"b"\nc', " blank ", "", None, "back\\slash", "тест 🙂", '"', "\r\n", "\\\"", "null"]
    rows = [(i, t, i, "cat", i * 10) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "video_id long, title string, duration long, category string, author_id long").coalesce(1)
    table.select(F.col("video_id").alias("Unnamed: 0"), *table.columns).write.options(**CSV_OPTIONS).csv(f"{tmp_path}/t")
    back = {r["video_id"]: r["title"] for r in read_csv_table(spark, f"{tmp_path}/t", "videos").collect()}
    assert back == dict(enumerate(texts))


def test_clock_text_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        row = spark.range(1).select(clock_text(F.lit("2024-09-29 02:30:05").cast("timestamp_ntz")).alias("t"), clock_text(F.lit(None).cast("timestamp_ntz")).alias("n")).first()
        assert (row["t"], row["n"]) == ("02:30:05", None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_column_of_nulls_keeps_its_summary_row(spark):
    row = describe(spark.createDataFrame([(None,), (None,)], "x long"), [], "x").first()
    assert row["n"] == 0 and row["mean"] is None and row["q50"] is None


def test_join_of_a_popular_video_is_split(spark):
    """One video has nearly all plays; without a broadcast its partition is split between tasks."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        plays = spark.range(0, 200_000, 1, 8).select(F.col("id").alias("event_seq"), F.when(F.col("id") % 50 == 0, F.col("id")).otherwise(7).alias("video_id"))
        videos = spark.range(2000).select(F.col("id").alias("video_id"), *[F.lit("x").alias(c) for c in ("title", "category", "duration", "author_id")])
        joined = with_videos(plays, videos)
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_bins_have_exact_bounds(spark):
    """Ages 5 to 71 in 30 bins: 60 is the 25th upper bound, so it belongs to the next bin."""
    rows = equal_width_bins(spark.createDataFrame([(5.0,), (60.0,), (71.0,)], "v double"), "v", 30).collect()
    assert {r["bin"] for r in rows if r["n"]} == {1, 26, 30}
