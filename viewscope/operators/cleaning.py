"""Cleaning operators: outlier removal, mode filling and channel blocklists.

Thresholds (fences, modes) are global statistics.  Each is computed by one aggregate
job and applied as a literal, so the filter that uses it is pushed into the scan of the
staged table it runs on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope.operators import stats
from viewscope.operators.events import LABEL_COLUMNS, VIDEO_COLUMNS, labelled_log, with_videos


def _within(df: DataFrame, value: str, lower, upper) -> DataFrame:
    if lower is None or upper is None:
        return df.where(F.lit(False)).withColumn("lower", F.lit(None).cast("double")) \
                 .withColumn("upper", F.lit(None).cast("double"))
    out = df.where(F.col(value).isNotNull() & (F.col(value) >= F.lit(lower))
                   & (F.col(value) <= F.lit(upper)))
    return out.withColumn("lower", F.lit(float(lower))).withColumn("upper", F.lit(float(upper)))


def remove_outliers_iqr(df: DataFrame, value: str = "total_watchtime",
                        factor: float = 1.5) -> DataFrame:
    """Rows with ``Q1 - factor*IQR <= value <= Q3 + factor*IQR``; nulls drop.

    Adds the ``lower`` and ``upper`` fences used.
    """
    f = stats.iqr_fences(df, value, factor).first()
    return _within(df, value, f["lower"], f["upper"])


def remove_outliers_std(df: DataFrame, value: str = "total_watchtime",
                        factor: float = 1.5) -> DataFrame:
    """Rows within ``factor`` sample standard deviations of the mean; nulls drop.

    With fewer than two values the deviation is undefined and no row is kept.
    """
    f = stats.std_fences(df, value, factor).first()
    return _within(df, value, f["lower"], f["upper"])


def remove_outliers(df: DataFrame, columns: list[str], method: str = "iqr",
                    factor: float = 1.5) -> DataFrame:
    """Filter each column in turn, every column on the previous survivors."""
    step = {"iqr": remove_outliers_iqr, "std": remove_outliers_std}.get(method)
    if step is None:
        raise ValueError(f"unknown outlier method {method!r}; use 'iqr' or 'std'")
    for c in columns:
        df = step(df, c, factor).drop("lower", "upper")
    return df


def count_outliers(df: DataFrame, value: str = "total_watchtime", factor: float = 1.5) -> DataFrame:
    """One row: ``q1, q3, lower, upper, n_values, n_outliers`` (strictly outside the fences)."""
    hist = stats.value_histogram(df, [], value)
    fences = stats.iqr_fences(df, value, factor)
    f = fences.first()
    lower, upper = f["lower"], f["upper"]
    if lower is None:
        n_out = F.lit(0).cast("long")
        outliers = hist.agg(n_out.alias("n_outliers"))
    else:
        outside = (F.col(value) < F.lit(lower)) | (F.col(value) > F.lit(upper))
        outliers = hist.agg(F.coalesce(F.sum(F.when(outside, F.col("freq"))), F.lit(0))
                            .cast("long").alias("n_outliers"))
    o = outliers.first()
    spark = df.sparkSession
    return spark.createDataFrame(
        [(f["q1"], f["q3"], lower, upper, int(f["n_values"] or 0), int(o["n_outliers"]))],
        "q1 double, q3 double, lower double, upper double, n_values bigint, n_outliers bigint")


def fill_modes(df: DataFrame, columns: list[str], modes: dict | None = None) -> DataFrame:
    """Replace nulls in ``columns`` by each column's most frequent value (smallest on ties).

    ``modes`` may give fill values fitted elsewhere; otherwise they are fitted on ``df``.
    """
    if modes is None:
        row = stats.column_modes(df, columns).first()
        modes = {c: row[c] for c in columns}
    for c in columns:
        if modes.get(c) is not None:
            df = df.withColumn(c, F.coalesce(F.col(c), F.lit(modes[c]).cast(df.schema[c].dataType)))
    return df


def exclude_authors(df: DataFrame, blocklist: DataFrame, key: str = "author_id") -> DataFrame:
    """Drop rows whose channel is blocklisted; rows with an unknown channel stay.

    The blocklist is a short list of channels, so it is broadcast to the anti join.
    """
    return df.join(F.broadcast(blocklist.select(key).distinct()), key, "left_anti")


CLEAN_EVENT_COLUMNS = [
    "event_seq", "event_timestamp", "viewer_uid", "video_id", "total_watchtime", "region",
    "ua_device_type", "ua_client_type", "ua_os", "ua_client_name",
]


def training_events(localized: DataFrame, videos: DataFrame, targets: DataFrame) -> DataFrame:
    """Localised events of labelled viewers joined to labels and the catalogue."""
    joined = labelled_log(localized, targets, videos)
    return joined.select(*CLEAN_EVENT_COLUMNS, *VIDEO_COLUMNS, *LABEL_COLUMNS,
                         "time", "adjusted_time", "date")


def clean_training(joined: DataFrame, blocklist: DataFrame,
                   fill_columns: tuple[str, ...] = ("ua_os", "ua_client_name")) -> DataFrame:
    """Outliers by IQR on watch time, then mode filling, then the channel blocklist.

    The order matters: each step's statistics are taken over the previous survivors.
    """
    kept = remove_outliers_iqr(joined, "total_watchtime").drop("lower", "upper")
    filled = fill_modes(kept, list(fill_columns))
    return exclude_authors(filled, blocklist).select(*joined.columns)


def scoring_events(localized: DataFrame, videos: DataFrame) -> DataFrame:
    """Events of unlabelled viewers with catalogue fields; nothing removed or filled."""
    return with_videos(localized, videos).select(*CLEAN_EVENT_COLUMNS, *VIDEO_COLUMNS, "time", "adjusted_time", "date")
