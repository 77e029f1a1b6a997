"""Exact order statistics, box-plot summaries, descriptive statistics and modes.

Exact percentiles of integral columns (seconds, ages, counts) are computed from a value
histogram: rows are first reduced to ``(group, value) -> count`` with a map-side partial
aggregate, and ``percentile`` then runs on the histogram with the counts as frequencies.
The shuffle is proportional to the number of distinct values, not to the number of rows,
and a group that holds a third of the log costs no more than a small one.

Fractional columns can have about one distinct value per row, so their histogram is
range-partitioned on (group, value); running totals give the ranks of each value, and only
the order statistics the percentiles need are picked out.  No task holds more than one
range partition.  Percentiles interpolate linearly between order statistics
(1, 2, 4, 8, 16, 100 give 2.5 and 14 for the quartiles).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewscope.session import checkpoint_root

QUARTILES = [0.25, 0.5, 0.75]
INTEGRAL = ("long", "integer", "short", "byte")


def is_integral(df: DataFrame, value: str) -> bool:
    return df.schema[value].dataType.typeName() in INTEGRAL


def running_totals(counts: DataFrame, keys: list[str], value: str, columns: list[str], ranges: int | None = None) -> DataFrame:
    """Adds ``<column>_upto`` for each of ``columns``: its sum over the group's rows up to this ``value``.

    ``counts`` has one row per group and value.  Rows are dealt by ranges of (group, value),
    and each range starts from the totals of those before it, so no task holds a whole group.
    """
    checkpoint_root(counts.sparkSession)
    dealt = counts.repartitionByRange(*([ranges] if ranges else []), *keys, value).withColumn("_range", F.spark_partition_id())
    # Range limits come from a sample, so the dealt rows are stored before they are read twice.
    dealt = dealt.checkpoint()
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy(*keys, "_range").agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    before = before.select(*keys, "_range", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    inside = Window.partitionBy(*keys, "_range").orderBy(value)
    summed = dealt.select("*", *[F.sum(c).over(inside).alias(f"{c}_upto") for c in columns]).join(before, [*keys, "_range"])
    return summed.select(*counts.columns, *[(F.col(f"{c}_upto") + F.col(f"_{c}")).alias(f"{c}_upto") for c in columns])


def ranked_percentiles(df: DataFrame, keys: list[str], value: str, qs: list[float], ranges: int | None = None) -> DataFrame:
    """``keys + [n, _p0, _p1, ...]``: exact percentiles by range partitioning (any value type).

    Equal values are counted first, so a value that most rows share costs one row.  ``keys``
    must not be empty.
    """
    counts = value_histogram(df.select(*keys, F.col(value).cast("double").alias("_v")), keys, "_v")
    sizes = counts.groupBy(*keys).agg(F.sum("freq").alias("n"))
    rows = running_totals(counts, keys, "_v", ["freq"], ranges).join(sizes, keys)

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("freq_upto")) & (rank >= F.col("freq_upto") - F.col("freq")), F.col("_v")))

    picked = []
    for i, q in enumerate(qs):
        rank = F.lit(float(q)) * (F.col("n") - 1)
        picked += [at(F.floor(rank)).alias(f"_lo{i}"), at(F.ceil(rank)).alias(f"_hi{i}"), F.max(rank - F.floor(rank)).alias(f"_part{i}")]
    found = rows.groupBy(*keys).agg(F.max("n").alias("n"), *picked)
    return found.select(*keys, "n", *[(F.col(f"_lo{i}") + F.col(f"_part{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"_p{i}")
                                      for i in range(len(qs))])


def value_histogram(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys + [value, freq]``: how often each non-null value occurs per group."""
    return (df.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("freq")))


def _percentiles(value: str, qs: list[float]) -> Column:
    return F.percentile(F.col(value), list(qs), F.col("freq"))


def percentiles(df: DataFrame, keys: list[str], value: str, qs: list[float],
                prefix: str = "q") -> DataFrame:
    """Exact linearly interpolated percentiles of ``value`` per group, with ``n``."""
    if not keys:
        return percentiles(df.withColumn("_all", F.lit(0)), ["_all"], value, qs, prefix).drop("_all")
    if not is_integral(df, value):
        return ranked_percentiles(df, keys, value, qs).select(*keys, "n", *[F.col(f"_p{i}").alias(f"{prefix}{i}") for i in range(len(qs))])
    hist = value_histogram(df, keys, value)
    out = hist.groupBy(*keys).agg(_percentiles(value, qs).alias("_qs"),
                                  F.sum("freq").alias("n"))
    return out.select(*keys, "n", *[F.col("_qs")[i].alias(f"{prefix}{i}") for i in range(len(qs))])


def iqr_fences(df: DataFrame, value: str, factor: float = 1.5) -> DataFrame:
    """One row: ``q1, q3, lower, upper, n_values`` over the whole frame."""
    hist = value_histogram(df, [], value)
    q = hist.agg(_percentiles(value, [0.25, 0.75]).alias("_qs"),
                 F.sum("freq").cast("long").alias("n_values"))
    q1, q3 = F.col("_qs")[0], F.col("_qs")[1]
    return q.select(q1.alias("q1"), q3.alias("q3"),
                    (q1 - F.lit(factor) * (q3 - q1)).alias("lower"),
                    (q3 + F.lit(factor) * (q3 - q1)).alias("upper"),
                    "n_values")


def std_fences(df: DataFrame, value: str, factor: float = 1.5) -> DataFrame:
    """One row: ``mean, std, lower, upper`` with the sample deviation (n - 1)."""
    s = df.agg(F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"),
               F.count(value).alias("n_values"))
    std = F.when(F.col("n_values") >= 2, F.col("std"))
    return s.select("mean", std.alias("std"),
                    (F.col("mean") - F.lit(factor) * std).alias("lower"),
                    (F.col("mean") + F.lit(factor) * std).alias("upper"),
                    "n_values")


def box_stats(df: DataFrame, keys: list[str], value: str, whisker: float = 1.5) -> DataFrame:
    """Box-plot statistics of ``value`` per group.

    ``q1, median, q3``; ``whisker_low``/``whisker_high``, the most extreme values inside
    ``whisker * IQR`` of the quartiles; ``n_outliers`` outside them; ``n`` non-null values.
    A group whose values are all null appears with ``n = 0`` and null statistics.
    """
    if not keys:
        return box_stats(df.withColumn("_all", F.lit(0)), ["_all"], value, whisker).drop("_all")
    if is_integral(df, value):
        hist = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("freq"))
        quart = hist.groupBy(*keys).agg(_percentiles(value, QUARTILES).alias("_qs"))
        quart = quart.select(*keys, F.col("_qs")[0].alias("q1"), F.col("_qs")[1].alias("median"),
                             F.col("_qs")[2].alias("q3"))
    else:
        hist = df.select(*keys, value, F.lit(1).cast("long").alias("freq"))
        groups = df.select(*keys).distinct()
        quart = groups.join(ranked_percentiles(df, keys, value, QUARTILES), keys, "left").select(
            *keys, F.col("_p0").alias("q1"), F.col("_p1").alias("median"), F.col("_p2").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    quart = (quart.withColumn("_lo", F.col("q1") - F.lit(whisker) * iqr)
                  .withColumn("_hi", F.col("q3") + F.lit(whisker) * iqr))
    joined = hist.join(quart, keys, "inner")
    v = F.col(value).cast("double")
    outside = (v < F.col("_lo")) | (v > F.col("_hi"))
    return joined.groupBy(*keys).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
        F.coalesce(F.sum(F.when(outside, F.col("freq"))), F.lit(0)).cast("long").alias("n_outliers"),
        F.coalesce(F.sum(F.when(v.isNotNull(), F.col("freq"))), F.lit(0)).cast("long").alias("n"),
    )


def describe(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``n, mean, std, min, q25, q50, q75, max`` of ``value`` per group (nulls ignored).

    ``std`` is the sample deviation, null for fewer than two values.
    """
    if not keys:
        return describe(df.withColumn("_all", F.lit(0)), ["_all"], value).drop("_all")
    v = F.col(value).cast("double")
    moments = df.groupBy(*keys).agg(
        F.count(value).alias("n"), F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("_std"), F.min(v).alias("min"), F.max(v).alias("max"))
    quant = percentiles(df, keys, value, QUARTILES, prefix="_p").drop("n")
    out = moments.join(quant, keys, "left")
    return out.select(*keys, "n", "mean",
                      F.when(F.col("n") >= 2, F.col("_std")).alias("std"),
                      "min", F.col("_p0").alias("q25"), F.col("_p1").alias("q50"),
                      F.col("_p2").alias("q75"), "max")


def mode_by(df: DataFrame, keys: list[str], value: str, alias: str | None = None) -> DataFrame:
    """Most frequent non-null ``value`` per group, the smallest value on ties.

    Counts per (group, value) first, so the per-group step sees one row per distinct value.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("_n"))
    order = F.struct((-F.col("_n")).alias("n"), F.col(value).alias("v"))
    return counts.groupBy(*keys).agg(F.min_by(F.col(value), order).alias(alias or value))


def column_modes(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row holding the mode of each column (smallest on ties, nulls ignored).

    All columns are counted in one pass over an unpivoted (column, value) frame.
    """
    if not columns:
        raise ValueError("no columns")
    numeric = {f.name for f in df.schema.fields
               if f.dataType.typeName() in ("long", "integer", "double", "float", "short")}

    def entry(c: str) -> Column:
        num = F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")
        return F.struct(F.lit(c).alias("column_name"), num.alias("num"),
                        F.col(c).cast("string").alias("value"))

    long = df.select(F.explode(F.array(*[entry(c) for c in columns])).alias("kv")).select("kv.*")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "num", "value").agg(
        F.count(F.lit(1)).alias("_n"))
    # Numbers tie-break numerically, text by code point.
    order = F.struct((-F.col("_n")).alias("n"), F.col("num"), F.col("value"))
    modes = counts.groupBy("column_name").agg(F.min_by("value", order).alias("mode"))
    wide = modes.groupBy().pivot("column_name", columns).agg(F.first("mode"))
    return wide.select(*[F.col(c).cast(df.schema[c].dataType).alias(c) for c in columns])
