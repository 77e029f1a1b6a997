"""Per-viewer feature jobs, title text jobs and the training / scoring feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.operators import titles
from viewscope.operators import viewer_features as VF
from viewscope.operators.events import distinct_targets, valid_events, with_videos
from viewscope.operators.localize import localize
from viewscope.plans import artifacts
from viewscope.plans.common import events_with_videos, inputs, with_events_sql
from viewscope.plans.staging import clean_scoring_events, write_clean_training_events
from viewscope.session import run_folder
from viewscope.sources.staging import write_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events with catalogue fields and the local clock."""
    t = inputs(spark, data_dir)
    loc = localize(valid_events(t.watch_events), t.region_offsets)
    return VF.with_time_labels(with_videos(loc, t.videos))


def _lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return titles.noun_lemmas(titles.title_terms(t.videos, t.stop_words), t.title_lexicon)


def title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case title words without stop words, per distinct video."""
    t = inputs(spark, data_dir)
    return titles.title_terms(t.videos, t.stop_words)


def title_noun_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary forms of each title's nouns, in order, per distinct video."""
    return _lemmas(spark, data_dir)


def viewer_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer, the noun lemmas of every played title in play order."""
    ev = valid_events(inputs(spark, data_dir).watch_events)
    return titles.viewer_terms(titles.play_terms(ev, _lemmas(spark, data_dir)))


def viewer_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer, the five commonest title lemmas ('none' where fewer)."""
    log = inputs(spark, data_dir).watch_events
    ev, viewers = valid_events(log), valid_events(log, dedupe=False).select("viewer_uid").distinct()
    top = VF.top_terms(ev, _lemmas(spark, data_dir), 5)
    out = viewers.join(top, "viewer_uid", "left")
    return out.select("viewer_uid", *[F.coalesce(f"top_word_{i}", F.lit("none")).alias(f"top_word_{i}")
                                      for i in range(1, 6)])


def viewer_watch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer: plays, plays of known videos, distinct videos, mean watch and length, ratio."""
    return VF.watch_summary(events_with_videos(spark, data_dir))


VIEWER_WATCH_SUMMARY_SQL = with_events_sql("""
SELECT viewer_uid, count(*) AS n_events, count(video_id) AS total_views,
       count(DISTINCT video_id) AS unique_videos, avg(total_watchtime) AS avg_watchtime,
       avg(duration) AS avg_video_duration, avg(total_watchtime) / nullif(avg(duration), 0) AS rel_watchtime
FROM ev GROUP BY viewer_uid""")


def viewer_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer: favourite category, its share, and how many categories (null counts)."""
    return VF.category_profile(_events(spark, data_dir)).select(
        "viewer_uid", "top_category", "category_concentration", "categories_per_viewer")


VIEWER_CATEGORY_PROFILE_SQL = with_events_sql("""
, c AS (SELECT viewer_uid, category, count(*) AS n FROM ev GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY viewer_uid ORDER BY n DESC, category) AS k
      FROM c WHERE category IS NOT NULL),
t AS (SELECT viewer_uid, category AS top_category, n AS top_n FROM r WHERE k = 1),
s AS (SELECT viewer_uid, sum(n) FILTER (WHERE category IS NOT NULL) AS known,
             count(category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS categories_per_viewer
      FROM c GROUP BY viewer_uid)
SELECT s.viewer_uid, t.top_category, t.top_n * 1.0 / s.known AS category_concentration,
       CAST(s.categories_per_viewer AS BIGINT) AS categories_per_viewer
FROM s LEFT JOIN t ON s.viewer_uid = t.viewer_uid""")


def viewer_avg_views_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer: mean plays per distinct known channel (null when none is known)."""
    ev = _events(spark, data_dir)
    viewers = ev.select("viewer_uid").distinct()
    return viewers.join(VF.avg_views_per_author(ev), "viewer_uid", "left")


VIEWER_AVG_VIEWS_PER_AUTHOR_SQL = with_events_sql("""
, a AS (SELECT viewer_uid, author_id, count(*) AS n FROM ev WHERE author_id IS NOT NULL GROUP BY ALL),
v AS (SELECT DISTINCT viewer_uid FROM ev)
SELECT v.viewer_uid, (SELECT avg(n) FROM a WHERE a.viewer_uid = v.viewer_uid) AS avg_views_per_author FROM v""")


def viewer_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer: the three most played channels, first seen wins ties, null padding."""
    ev = _events(spark, data_dir)
    viewers = ev.select("viewer_uid").distinct()
    return viewers.join(VF.top_authors(ev, 3), "viewer_uid", "left").select(
        "viewer_uid", "top_author_1", "top_author_2", "top_author_3")


VIEWER_TOP_AUTHORS_SQL = with_events_sql("""
, a AS (SELECT viewer_uid, author_id, count(*) AS n, min(event_seq) AS f FROM ev
        WHERE author_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY viewer_uid ORDER BY n DESC, f) AS k FROM a),
v AS (SELECT DISTINCT viewer_uid FROM ev)
SELECT v.viewer_uid,
       max(CASE WHEN k = 1 THEN author_id END) AS top_author_1,
       max(CASE WHEN k = 2 THEN author_id END) AS top_author_2,
       max(CASE WHEN k = 3 THEN author_id END) AS top_author_3
FROM v LEFT JOIN r ON v.viewer_uid = r.viewer_uid GROUP BY v.viewer_uid""")


def viewer_time_between_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer: mean local clock-time gap (play order) and mean elapsed gap (time order)."""
    s = VF.viewer_scalars(_events(spark, data_dir))
    return s.select("viewer_uid", "avg_gap_time_of_day", "avg_gap_elapsed")


VIEWER_TIME_BETWEEN_VIEWS_SQL = with_events_sql("""
, t AS (SELECT viewer_uid, event_seq, event_timestamp,
               ((hour(event_timestamp) * 3600 + minute(event_timestamp) * 60 + second(event_timestamp)
                 + offset_hours * 3600) % 86400 + 86400) % 86400 AS tod FROM ev),
g AS (SELECT viewer_uid,
             tod - lag(tod) OVER (PARTITION BY viewer_uid ORDER BY event_seq) AS d1,
             epoch(event_timestamp) - epoch(lag(event_timestamp) OVER (PARTITION BY viewer_uid
                                                  ORDER BY event_timestamp, event_seq)) AS d2
      FROM t)
SELECT viewer_uid, avg(d1) AS avg_gap_time_of_day, avg(d2) AS avg_gap_elapsed FROM g GROUP BY viewer_uid""")


def viewer_time_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer: commonest local time of day and weekday, and the weekend share."""
    ev = _events(spark, data_dir)
    s = VF.viewer_scalars(ev).select("viewer_uid", "weekend_views_ratio")
    out = VF.time_habits(ev).join(s, "viewer_uid", "inner")
    return out.select("viewer_uid", "most_common_time_of_day",
                      F.col("most_common_weekday").cast("int"), "weekend_views_ratio")


VIEWER_TIME_HABITS_SQL = with_events_sql("""
, t AS (SELECT viewer_uid, CAST(((hour(event_timestamp) + offset_hours) % 24 + 24) % 24 AS INTEGER) AS h,
               CAST(isodow(date) - 1 AS INTEGER) AS wd FROM ev),
l AS (SELECT *, CASE WHEN h >= 5 AND h < 12 THEN 'morning' WHEN h >= 12 AND h < 17 THEN 'afternoon'
                     WHEN h >= 17 AND h < 21 THEN 'evening' ELSE 'night' END AS tod FROM t),
a AS (SELECT viewer_uid, tod, count(*) AS n FROM l GROUP BY ALL),
b AS (SELECT viewer_uid, wd, count(*) AS n FROM l GROUP BY ALL),
ma AS (SELECT viewer_uid, tod FROM (SELECT *, row_number() OVER (PARTITION BY viewer_uid ORDER BY n DESC, tod) k
                                   FROM a) WHERE k = 1),
mb AS (SELECT viewer_uid, wd FROM (SELECT *, row_number() OVER (PARTITION BY viewer_uid ORDER BY n DESC, wd) k
                                  FROM b) WHERE k = 1),
w AS (SELECT viewer_uid, avg(CASE WHEN wd >= 5 THEN 1.0 ELSE 0.0 END) AS weekend_views_ratio FROM l GROUP BY ALL)
SELECT w.viewer_uid, ma.tod AS most_common_time_of_day, mb.wd AS most_common_weekday, weekend_views_ratio
FROM w JOIN ma ON w.viewer_uid = ma.viewer_uid JOIN mb ON w.viewer_uid = mb.viewer_uid""")


def viewer_first_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer: region and client fields of the first logged play, whole row."""
    ev = valid_events(inputs(spark, data_dir).watch_events)
    return VF.first_profile(ev)


VIEWER_FIRST_PROFILE_SQL = with_events_sql("""
SELECT viewer_uid, region, ua_device_type, ua_client_type, ua_os, ua_client_name FROM (
  SELECT *, row_number() OVER (PARTITION BY viewer_uid ORDER BY event_seq) AS k FROM events) WHERE k = 1""")


def _feature_rows(events: DataFrame, lemmas: DataFrame) -> DataFrame:
    return VF.feature_table(events, lemmas)


def build_training_features(spark: SparkSession, data_dir: str) -> dict:
    """Training feature table and fitted fill values, both written as tables."""
    t = inputs(spark, data_dir)
    cleaned_path = write_clean_training_events(spark, data_dir)
    cleaned = spark.read.parquet(cleaned_path)
    raw = _feature_rows(cleaned, _lemmas(spark, data_dir))
    folder = run_folder(spark, "training_feature_table")
    write_table(raw, f"{folder}/unfilled")
    raw = spark.read.parquet(f"{folder}/unfilled")
    write_table(VF.fit_fill_values(raw).coalesce(1), f"{folder}/fill_values")
    fill = spark.read.parquet(f"{folder}/fill_values")
    labels = distinct_targets(t.viewer_targets).select("viewer_uid", "sex", "age_class")
    table = VF.impute(raw, fill).join(labels, "viewer_uid", "inner")
    write_table(table, f"{folder}/features")
    return {"features": f"{folder}/features", "fill_values": f"{folder}/fill_values",
            "clean_events": cleaned_path}


def training_features(spark: SparkSession, data_dir: str) -> dict:
    return artifacts.remembered(spark, data_dir, "training_features",
                                lambda: build_training_features(spark, data_dir))


def training_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled row of 21 features per training viewer, nulls filled with column modes.

    Writes the feature table and the one-row table of fill values reused for scoring.
    """
    built = build_training_features(spark, data_dir)
    artifacts.remember(spark, data_dir, "training_features", built)
    return spark.read.parquet(built["features"]).select(
        "viewer_uid", *VF.FEATURE_COLUMNS, "sex", "age_class")


def scoring_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same 21 features for unlabelled viewers, filled with training's stored values."""
    fill = spark.read.parquet(training_features(spark, data_dir)["fill_values"])
    cleaned = clean_scoring_events(spark, data_dir)
    raw = _feature_rows(cleaned, _lemmas(spark, data_dir))
    folder = run_folder(spark, "scoring_feature_table")
    write_table(VF.impute(raw, fill), folder)
    return spark.read.parquet(folder).select("viewer_uid", *VF.FEATURE_COLUMNS)


_TERMS_CTE = """
, dv AS (SELECT DISTINCT video_id, title FROM videos),
sw AS (SELECT coalesce(list(word), []::VARCHAR[]) AS words FROM stop_words),
tt AS (SELECT video_id,
              list_filter(coalesce(regexp_extract_all(lower(title), '[\\p{L}\\p{N}_]+'), []::VARCHAR[]),
                          lambda x: NOT list_contains(sw.words, x)) AS terms FROM dv, sw),
w AS (SELECT video_id, unnest(terms) AS term, generate_subscripts(terms, 1) AS pos FROM tt),
nw AS (SELECT w.video_id, w.pos, l.lemma FROM w JOIN title_lexicon l ON w.term = l.form AND l.pos = 'NOUN'),
lem AS (SELECT tt.video_id, coalesce(list(nw.lemma ORDER BY nw.pos) FILTER (WHERE nw.lemma IS NOT NULL),
                                     []::VARCHAR[]) AS lemmas
        FROM tt LEFT JOIN nw ON tt.video_id = nw.video_id GROUP BY tt.video_id)"""

TITLE_TERMS_SQL = with_events_sql(_TERMS_CTE + "\nSELECT video_id, terms FROM tt")

TITLE_NOUN_LEMMAS_SQL = with_events_sql(_TERMS_CTE + "\nSELECT video_id, lemmas FROM lem")

VIEWER_TOP_WORDS_SQL = with_events_sql(_TERMS_CTE + """,
p AS (SELECT e.viewer_uid, e.event_seq, nw.pos, nw.lemma FROM events e JOIN nw ON e.video_id = nw.video_id),
c AS (SELECT viewer_uid, lemma, count(*) AS n, min(event_seq * 100000 + pos) AS f FROM p GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY viewer_uid ORDER BY n DESC, f) AS k FROM c),
v AS (SELECT DISTINCT viewer_uid FROM events)
SELECT v.viewer_uid,
       coalesce(max(CASE WHEN k = 1 THEN lemma END), 'none') AS top_word_1,
       coalesce(max(CASE WHEN k = 2 THEN lemma END), 'none') AS top_word_2,
       coalesce(max(CASE WHEN k = 3 THEN lemma END), 'none') AS top_word_3,
       coalesce(max(CASE WHEN k = 4 THEN lemma END), 'none') AS top_word_4,
       coalesce(max(CASE WHEN k = 5 THEN lemma END), 'none') AS top_word_5
FROM v LEFT JOIN r ON v.viewer_uid = r.viewer_uid GROUP BY v.viewer_uid""")

VIEWER_TERMS_SQL = with_events_sql(_TERMS_CTE + """,
p AS (SELECT e.viewer_uid, e.event_seq, nw.pos, nw.lemma FROM events e JOIN nw ON e.video_id = nw.video_id),
v AS (SELECT DISTINCT viewer_uid FROM events)
SELECT v.viewer_uid, coalesce(list(p.lemma ORDER BY p.event_seq, p.pos) FILTER (WHERE p.lemma IS NOT NULL),
                              []::VARCHAR[]) AS terms
FROM v LEFT JOIN p ON v.viewer_uid = p.viewer_uid GROUP BY v.viewer_uid""")
