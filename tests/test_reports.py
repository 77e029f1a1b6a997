"""Audience and profiling reports against their reference SQL, plus the approximate forms."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from tests.helpers import assert_same, duckdb_frame
from viewscope.plans import reports as R
from viewscope.plans.common import with_events_sql

CASES = [
    (R.watchtime_box_stats, R.WATCHTIME_BOX_STATS_SQL),
    (R.mean_watch_fraction_by_sex, R.MEAN_WATCH_FRACTION_BY_SEX_SQL),
    (R.mean_watchtime_by_segment, R.MEAN_WATCHTIME_BY_SEGMENT_SQL),
    (R.category_frequency_by_segment, R.CATEGORY_FREQUENCY_BY_SEGMENT_SQL),
    (R.demographic_pivot, R.DEMOGRAPHIC_PIVOT_SQL),
    (R.distinct_viewer_pivot, R.DISTINCT_VIEWER_PIVOT_SQL),
    (R.video_breadth_by_segment, R.VIDEO_BREADTH_BY_SEGMENT_SQL),
    (R.shared_accounts, R.SHARED_ACCOUNTS_SQL),
    (R.watchtime_by_category, R.WATCHTIME_BY_CATEGORY_SQL),
    (R.top_authors_by_watchtime, R.TOP_AUTHORS_BY_WATCHTIME_SQL),
    (R.top_authors_by_segment, R.TOP_AUTHORS_BY_SEGMENT_SQL),
    (R.distinct_regions, R.DISTINCT_REGIONS_SQL),
    (R.null_counts, R.NULL_COUNTS_SQL),
    (R.describe_numeric, R.DESCRIBE_NUMERIC_SQL),
    (R.describe_watch_percent_by_sex, R.DESCRIBE_WATCH_PERCENT_BY_SEX_SQL),
    (R.column_cardinality, R.COLUMN_CARDINALITY_SQL),
    (R.audience_size, R.AUDIENCE_SIZE_SQL),
    (R.sex_distribution, R.SEX_DISTRIBUTION_SQL),
    (R.segment_cross_counts, R.SEGMENT_CROSS_COUNTS_SQL),
    (R.age_histogram, R.AGE_HISTOGRAM_SQL),
    (R.age_density_curve, R.AGE_DENSITY_CURVE_SQL),
    (R.hourly_profile_by_age_class, R.HOURLY_PROFILE_BY_AGE_CLASS_SQL),
    (R.daily_active_viewers_by_region, R.DAILY_ACTIVE_VIEWERS_BY_REGION_SQL),
    (R.segment_dashboard, R.SEGMENT_DASHBOARD_SQL),
    (R.author_audience_profile, R.AUTHOR_AUDIENCE_PROFILE_SQL),
    (R.category_audience_profile, R.CATEGORY_AUDIENCE_PROFILE_SQL),
    (R.watch_percent_box_by_sex, R.WATCH_PERCENT_BOX_BY_SEX_SQL),
    (R.categories_per_viewer_histogram, R.CATEGORIES_PER_VIEWER_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_table_overview_describes_stored_tables(spark):
    data_dir = os.path.join(data_root(), "odd")
    rows = {(r.table_name, r.column_name): r for r in R.table_overview(spark, data_dir).collect()}
    ev = rows[("watch_events", "event_timestamp")]
    assert ev.position == 2 and ev.data_type == "string" and ev.n_columns == 11
    assert rows[("watch_events", "ingested_at")].data_type == "timestamp"
    assert rows[("viewer_targets", "age")].data_type == "int"
    n = duckdb_frame("SELECT count(*) AS n, count(ua_os) AS os FROM watch_events", data_dir)
    assert ev.n_rows == n.n[0]
    assert rows[("watch_events", "ua_os")].n_non_null == n.os[0]
    assert {t for t, _ in rows} == set(R.OVERVIEW_TABLES)


def test_approximate_cardinality_within_tolerance(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    est = {r.column_name: r.n_distinct_estimate for r in R.approx_column_cardinality(spark, data_dir).collect()}
    exact = duckdb_frame(R.COLUMN_CARDINALITY_SQL, data_dir)
    for name, n in zip(exact.column_name, exact.n_distinct):
        assert abs(est[name] - n) <= 0.1 * n, name


def test_approximate_viewers_per_category_within_tolerance(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    got = {r.category: r for r in R.approx_viewers_per_category(spark, data_dir).collect()}
    exact = duckdb_frame(with_events_sql(
        "SELECT category, count(*) AS n, count(DISTINCT viewer_uid) AS v FROM ev "
        "WHERE category IS NOT NULL GROUP BY category"), data_dir)
    assert len(got) == len(exact)
    for c, n, v in zip(exact.category, exact.n, exact.v):
        assert got[c].n_events == n
        assert abs(got[c].n_viewers_estimate - v) <= 0.1 * v


def test_approximate_quantiles_within_rank_tolerance(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    got = {r.ua_device_type: r for r in R.approx_watchtime_quantiles(spark, data_dir).collect()}
    values = duckdb_frame(with_events_sql(
        "SELECT ua_device_type, total_watchtime FROM events WHERE total_watchtime IS NOT NULL "
        "AND ua_device_type IS NOT NULL"), data_dir)
    for device, grp in values.groupby("ua_device_type"):
        v = sorted(grp.total_watchtime.tolist())
        n = len(v)
        assert got[device].n == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            x = getattr(got[device], name)
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks, (device, name)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (device, name)
