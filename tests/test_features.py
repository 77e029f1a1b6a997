"""Per-viewer features and title text against reference SQL; feature-table properties."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.helpers import assert_same
from viewscope.operators import viewer_features as VF
from viewscope.plans import features as FT

CASES = [
    (FT.title_terms, FT.TITLE_TERMS_SQL),
    (FT.title_noun_lemmas, FT.TITLE_NOUN_LEMMAS_SQL),
    (FT.viewer_terms, FT.VIEWER_TERMS_SQL),
    (FT.viewer_top_words, FT.VIEWER_TOP_WORDS_SQL),
    (FT.viewer_watch_summary, FT.VIEWER_WATCH_SUMMARY_SQL),
    (FT.viewer_category_profile, FT.VIEWER_CATEGORY_PROFILE_SQL),
    (FT.viewer_avg_views_per_author, FT.VIEWER_AVG_VIEWS_PER_AUTHOR_SQL),
    (FT.viewer_top_authors, FT.VIEWER_TOP_AUTHORS_SQL),
    (FT.viewer_time_between_views, FT.VIEWER_TIME_BETWEEN_VIEWS_SQL),
    (FT.viewer_time_habits, FT.VIEWER_TIME_HABITS_SQL),
    (FT.viewer_first_profile, FT.VIEWER_FIRST_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_job_matches_reference_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_title_terms_fold_case_and_spaces(spark):
    # Made-up catalogue rows for the test.
    videos = spark.createDataFrame(
        [(1, "Новости  и СПОРТ!", "c", 10, 5), (2, None, "c", 10, 5), (3, "", "c", 10, 5),
         (4, "новости и спорт", "c", 10, 5), (5, "Top|10 #Игры 😀‍🔥 ok_go", "c", 1, 1)],
        "video_id bigint, title string, category string, duration bigint, author_id bigint")
    stops = spark.createDataFrame([("и",)], "word string")
    from viewscope.operators.titles import title_terms
    got = {r.video_id: r.terms for r in title_terms(videos, stops).collect()}
    assert got[1] == ["новости", "спорт"] == got[4]
    assert got[2] == [] and got[3] == []
    assert got[5] == ["top", "10", "игры", "ok_go"]


def test_training_feature_table_is_one_filled_row_per_viewer(spark):
    data_dir = os.path.join(data_root(), "odd")
    table = FT.training_feature_table(spark, data_dir)
    assert table.columns == ["viewer_uid", *VF.FEATURE_COLUMNS, "sex", "age_class"]
    n = table.count()
    assert n == table.select("viewer_uid").distinct().count()
    nulls = table.select([F.count_if(F.col(c).isNull()).alias(c) for c in VF.FEATURE_COLUMNS]).first()
    assert all(nulls[c] == 0 for c in VF.FEATURE_COLUMNS)
    cleaned = spark.read.parquet(FT.training_features(spark, data_dir)["clean_events"])
    assert n == cleaned.select("viewer_uid").distinct().count()


def test_scoring_feature_table_uses_training_fill_values(spark):
    data_dir = os.path.join(data_root(), "odd")
    fill = spark.read.parquet(FT.training_features(spark, data_dir)["fill_values"]).first()
    scoring = FT.scoring_feature_table(spark, data_dir)
    nulls = scoring.select([F.count_if(F.col(c).isNull()).alias(c) for c in VF.FEATURE_COLUMNS]).first()
    assert all(nulls[c] == 0 or fill[c] is None for c in VF.FEATURE_COLUMNS)
    viewers = scoring.select("viewer_uid").distinct().count()
    assert viewers == scoring.count() > 0


def test_title_words_are_counted_where_they_are_spread(spark):
    """Between spreading the words of titles and choosing the commonest, no rows are sent (plays are made up)."""
    plays = spark.createDataFrame([(1, 7, 10), (2, 7, 11), (3, 7, 10), (4, 8, 11)], "event_seq long, viewer_uid long, video_id long")
    lemmas = spark.createDataFrame([(10, ["кот", "дом"]), (11, ["дом"])], "video_id long, lemmas array<string>")
    top = VF.top_terms(plays, lemmas, 2)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Generate")]
    assert sorted(map(tuple, top.collect())) == [(7, "дом", "кот"), (8, "дом", "none")]


def test_watch_summary_moves_no_text(spark, sf001, capsys):
    """Regions and client fields would take most of the memory, and the summary has no use for them."""
    FT.viewer_watch_summary(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert "total_watchtime" in plan and "region" not in plan and "ua_os" not in plan
