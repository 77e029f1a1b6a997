"""Per-viewer behavioural features.

The input is an event frame carrying ``event_seq, event_timestamp, viewer_uid, video_id,
total_watchtime, region, ua_*`` plus ``category, duration, author_id`` from the catalogue
and ``adjusted_time`` (the local clock as ``HH:MM:SS``) and ``date`` (Moscow date).

Everything that is a plain aggregate is fused into one ``groupBy(viewer_uid)`` whose
functions all combine map-side, so the shared account costs one partial row per map
task.  Modes and rankings count per (viewer, value) first and choose on the counts.
Mean gaps use the telescoping sum of consecutive differences: the mean of
``x_i - x_(i-1)`` over a viewer's ordered events is ``(x_last - x_first) / (n - 1)``,
which needs no window over the viewer's events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewscope.functions import timecols as tc
from viewscope.operators import stats
from viewscope.operators.windows import first_row_per_key, spread_ranks, top_k_per_key

PROFILE_COLUMNS = ["region", "ua_device_type", "ua_client_type", "ua_os", "ua_client_name"]

CATEGORICAL_FEATURES = [
    "region", "ua_device_type", "ua_os", "ua_client_name", "top_category",
    "most_common_time_of_day", "most_common_weekday", "top_author_1", "top_author_2",
    "top_author_3", "top_word_1", "top_word_2", "top_word_3", "top_word_4", "top_word_5",
]
NUMERIC_FEATURES = [
    "category_concentration", "avg_views_per_author", "avg_time_between_views",
    "weekend_views_ratio", "total_views", "rel_watchtime",
]
FEATURE_COLUMNS = CATEGORICAL_FEATURES + NUMERIC_FEATURES


def _clock_seconds(clock: Column) -> Column:
    return (F.substring(clock, 1, 2).cast("int") * 3600 + F.substring(clock, 4, 2).cast("int") * 60
            + F.substring(clock, 7, 2).cast("int"))


def with_time_labels(events: DataFrame) -> DataFrame:
    """Adds ``local_hour``, ``tod`` (local seconds of day), time of day, weekday, weekend."""
    hour = F.substring("adjusted_time", 1, 2).cast("int")
    return (events.withColumn("local_hour", hour)
                  .withColumn("tod", _clock_seconds(F.col("adjusted_time")))
                  .withColumn("time_of_day", tc.time_of_day(hour))
                  .withColumn("weekday", tc.weekday("date"))
                  .withColumn("is_weekend", tc.is_weekend("date")))


def watch_totals() -> list[Column]:
    """Aggregates of plays, videos, watch time and video length."""
    return [F.count(F.lit(1)).alias("n_events"),
            F.count("video_id").alias("total_views"),
            F.count_distinct("video_id").alias("unique_videos"),
            F.avg("total_watchtime").alias("avg_watchtime"),
            F.avg("duration").alias("avg_video_duration")]


def watch_summary(events: DataFrame) -> DataFrame:
    """Plays, videos and watch time of each viewer; needs no local times, so only numbers are moved."""
    totals = events.groupBy("viewer_uid").agg(*watch_totals())
    return totals.withColumn("rel_watchtime", F.try_divide("avg_watchtime", "avg_video_duration"))


def viewer_scalars(events: DataFrame) -> DataFrame:
    """One fused aggregate per viewer: counts, means, gaps and weekend share."""
    n = F.count(F.lit(1))
    tod_first = F.min_by("tod", "event_seq")
    tod_last = F.max_by("tod", "event_seq")
    span = F.timestamp_diff("SECOND", F.min("event_timestamp"), F.max("event_timestamp")).cast("double")
    return events.groupBy("viewer_uid").agg(
        *watch_totals(),
        F.try_divide((tod_last - tod_first).cast("double"), (n - 1).cast("double")).alias("avg_gap_time_of_day"),
        F.try_divide(span, (n - 1).cast("double")).alias("avg_gap_elapsed"),
        F.avg(F.col("is_weekend").cast("double")).alias("weekend_views_ratio"),
    ).withColumn("rel_watchtime", F.try_divide("avg_watchtime", "avg_video_duration"))


def first_profile(events: DataFrame) -> DataFrame:
    """Region and client fields of each viewer's first logged play (smallest event_seq)."""
    return first_row_per_key(events, "viewer_uid", "event_seq", PROFILE_COLUMNS)


def category_profile(events: DataFrame) -> DataFrame:
    """Favourite category, its share of categorised plays, categories touched (null counts)."""
    counts = events.groupBy("viewer_uid", "category").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("category").isNotNull()
    order = F.struct((-F.col("n")).alias("neg"), F.col("category").alias("c"))
    return counts.groupBy("viewer_uid").agg(
        F.min_by(F.when(known, F.col("category")), F.when(known, order)).alias("top_category"),
        F.try_divide(F.max(F.when(known, F.col("n"))).cast("double"),
                     F.sum(F.when(known, F.col("n"))).cast("double")).alias("category_concentration"),
        (F.count("category") + F.max((~known).cast("int"))).cast("long").alias("categories_per_viewer"),
    )


def author_counts(events: DataFrame) -> DataFrame:
    """Plays and first play per (viewer, known channel)."""
    return (events.where(F.col("author_id").isNotNull())
                  .groupBy("viewer_uid", "author_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("event_seq").alias("first_seq")))


def avg_views_per_author(events: DataFrame) -> DataFrame:
    """Mean plays per distinct known channel (viewers without one are absent)."""
    return author_counts(events).groupBy("viewer_uid").agg(F.avg("n").alias("avg_views_per_author"))


def top_authors(events: DataFrame, k: int = 3) -> DataFrame:
    """``top_author_1..k``: most played channels, first seen wins ties, null padding."""
    counts = author_counts(events)
    ranked = top_k_per_key(counts, "viewer_uid", "author_id", k,
                           [F.col("n").desc(), F.col("first_seq").asc()])
    return spread_ranks(ranked, "viewer_uid", "author_id", k, "top_author_")


def time_habits(events: DataFrame) -> DataFrame:
    """Most common local time of day and weekday (smallest on ties)."""
    tod = stats.mode_by(events, ["viewer_uid"], "time_of_day", "most_common_time_of_day")
    wd = stats.mode_by(events, ["viewer_uid"], "weekday", "most_common_weekday")
    return tod.join(wd, "viewer_uid", "full")


def top_terms(events: DataFrame, lemmas: DataFrame, k: int = 5, fill: str = "none") -> DataFrame:
    """``top_word_1..k``: the commonest title words of each viewer's plays.

    Words are counted per viewer with their first position (event_seq, index in the title), ranked
    by count descending then first position; ``fill`` pads.  Plays of one video are counted before
    they meet the words of its title, and the titles are dealt by viewer before their words are
    spread, so no single words are sent.
    """
    plays = events.groupBy("viewer_uid", "video_id").agg(F.count("*").alias("plays"), F.min("event_seq").alias("event_seq"))
    titles = plays.join(lemmas.where(F.size("lemmas") > 0), "video_id").select("viewer_uid", "plays", "event_seq", "lemmas").repartition("viewer_uid")
    words = titles.select("viewer_uid", "plays", "event_seq", F.posexplode("lemmas").alias("pos", "term"))
    counts = words.groupBy("viewer_uid", "term").agg(
        F.sum("plays").alias("n"), F.min(F.struct("event_seq", "pos")).alias("first"))
    ranked = top_k_per_key(counts, "viewer_uid", "term", k, [F.col("n").desc(), F.col("first").asc()])
    return spread_ranks(ranked, "viewer_uid", "term", k, "top_word_", fill=fill)


def assemble(base: DataFrame, blocks: list[DataFrame]) -> DataFrame:
    """Left-join per-viewer blocks onto ``base`` (one row per viewer in every block)."""
    out = base
    for b in blocks:
        out = out.join(b, "viewer_uid", "left")
    return out


def feature_table(events: DataFrame, lemmas: DataFrame, k_words: int = 5) -> DataFrame:
    """The 21 features per viewer, before imputation.

    ``lemmas`` holds ``video_id, lemmas`` (the words of each title that count).
    """
    ev = with_time_labels(events)
    scalars = viewer_scalars(ev)
    profile = first_profile(ev)
    cats = category_profile(ev)
    habits = time_habits(ev)
    per_author = avg_views_per_author(ev)
    authors = top_authors(ev, 3)
    words = top_terms(events, lemmas, k_words)
    out = assemble(scalars, [profile, cats, habits, per_author, authors, words])
    word_cols = [F.coalesce(F.col(f"top_word_{i}"), F.lit("none")).alias(f"top_word_{i}")
                 for i in range(1, k_words + 1)]
    return out.select(
        "viewer_uid", "region", "ua_device_type", "ua_os", "ua_client_name", "top_category",
        "most_common_time_of_day", F.col("most_common_weekday").cast("string").alias("most_common_weekday"),
        *[F.col(f"top_author_{i}").cast("string").alias(f"top_author_{i}") for i in range(1, 4)],
        *word_cols,
        "category_concentration", "avg_views_per_author",
        F.col("avg_gap_time_of_day").alias("avg_time_between_views"), "weekend_views_ratio",
        F.col("total_views").cast("long").alias("total_views"), "rel_watchtime")


def fit_fill_values(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row with each feature column's most frequent value (smallest on ties)."""
    return stats.column_modes(features, columns or FEATURE_COLUMNS)


def impute(features: DataFrame, fill_values: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace nulls by the stored fill values (a one-row table, read once)."""
    row = fill_values.first()
    values = {c: row[c] for c in (columns or FEATURE_COLUMNS)}
    out = features
    for c, v in values.items():
        if v is not None:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v).cast(features.schema[c].dataType)))
    return out
