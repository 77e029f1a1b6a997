"""Load, localisation and cleaning jobs against their reference SQL."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tests.helpers import assert_same
from viewscope.operators.events import valid_events
from viewscope.plans import staging as S
from viewscope.plans.common import inputs
from viewscope.sources.staging import write_table

CASES = [
    (S.ingest_watch_log, S.INGEST_WATCH_LOG_SQL),
    (S.dedupe_video_catalog, S.DEDUPE_VIDEO_CATALOG_SQL),
    (S.localize_event_times, S.LOCALIZE_EVENT_TIMES_SQL),
    (S.enrich_event_calendar, S.ENRICH_EVENT_CALENDAR_SQL),
    (S.clean_training_events, S.CLEAN_TRAINING_EVENTS_SQL),
    (S.clean_scoring_events, S.CLEAN_SCORING_EVENTS_SQL),
    (S.exclude_blocked_authors, S.EXCLUDE_BLOCKED_AUTHORS_SQL),
    (S.remove_watchtime_outliers_iqr, S.REMOVE_WATCHTIME_OUTLIERS_IQR_SQL),
    (S.remove_watchtime_outliers_std, S.REMOVE_WATCHTIME_OUTLIERS_STD_SQL),
    (S.count_watchtime_outliers, S.COUNT_WATCHTIME_OUTLIERS_SQL),
    (S.fill_event_modes, S.FILL_EVENT_MODES_SQL),
    (S.filter_valid_watch, S.FILTER_VALID_WATCH_SQL),
    (S.event_watch_quartiles, S.EVENT_WATCH_QUARTILES_SQL),
    (S.view_gaps, S.VIEW_GAPS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def plan_of(df) -> str:
    """The physical plan, what runs first in its last lines."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_are_removed_only_after_rows_are_dealt(spark, sf001):
    """Removing them in each part of the log as well would sort all of it once more."""
    plan = plan_of(valid_events(inputs(spark, sf001).watch_events))
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")


def test_labelled_viewers_leave_before_plays_are_sent(spark, sf001, monkeypatch):
    monkeypatch.setattr(S, "stage", lambda spark, df, name: df)
    plan = plan_of(S.clean_scoring_events(spark, sf001))
    assert plan.index("LeftAnti") > plan.index("Exchange hashpartitioning(event_seq")


def test_stored_tables_are_packed_well(spark, tmp_path):
    path = write_table(spark.range(10), f"{tmp_path}/numbers")
    file = next(tmp_path.glob("numbers/*.parquet"))
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD" and spark.read.parquet(path).count() == 10
