"""Profiling and audience-report operators: the tables behind the exploratory charts.

All of them are aggregates.  Where a report needs a second step (shares within a group,
ranks, the mean over sexes) it runs on the aggregated table, never on the raw log.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewscope.operators.stats import percentiles
from viewscope.operators.windows import top_k_per_key


def unpivot_dimensions(df: DataFrame, dimensions: list[str], keep: list[str],
                       drop_null: bool = True) -> DataFrame:
    """``keep + [dimension, value]`` with one row per input row and dimension.

    Values are turned into text (integers in decimal); null values are left out.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                      for d in dimensions])
    long = df.select(*keep, F.explode(pairs).alias("_kv")).select(*keep, "_kv.dimension", "_kv.value")
    return long.where(F.col("value").isNotNull()) if drop_null else long


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, column_name, n_rows, n_null`` for every column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("n_null"))
                        for i, c in enumerate(df.columns)])
    return one.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("n_rows"),
                      F.explode(entries).alias("_e")).select(
        "table_name", "_e.column_name", "n_rows", "_e.n_null")


def table_overview(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: position, stored type name, rows, columns and non-null count."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.col(f.name)).alias(f"_nn_{i}") for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn_{i}").alias("n_non_null"))
        for i, f in enumerate(fields)])
    return one.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("n_rows"),
                      F.explode(entries).alias("_e")).select(
        "table_name", "_e.column_name", "_e.position", "_e.data_type", "n_rows",
        F.lit(len(fields)).alias("n_columns"), "_e.n_non_null")


def column_cardinality(df: DataFrame, approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """``column_name`` and the number of distinct non-null values of every column.

    Exact counts use ``count_distinct``; the approximate form uses HyperLogLog++ sketches
    (``approx_count_distinct``), which merge map-side and need no shuffle of values.
    """
    if approximate:
        aggs = [F.approx_count_distinct(c, rsd).alias(f"_d{i}") for i, c in enumerate(df.columns)]
        name = "n_distinct_estimate"
    else:
        aggs = [F.count_distinct(c).alias(f"_d{i}") for i, c in enumerate(df.columns)]
        name = "n_distinct"
    one = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("long").alias(name))
                        for i, c in enumerate(df.columns)])
    return one.select(F.explode(entries).alias("_e")).select("_e.column_name", f"_e.{name}")


def pivot_counts(df: DataFrame, row: str, column: str, values: list[str],
                 count_distinct_of: str | None = None) -> DataFrame:
    """Cross table of ``row`` by the listed ``column`` values; empty cells are null."""
    grouped = df.groupBy(row).pivot(column, values)
    if count_distinct_of:
        out = grouped.agg(F.count_distinct(count_distinct_of))
    else:
        out = grouped.agg(F.count(F.lit(1)))
    for v in values:
        out = out.withColumn(v, F.when(F.col(v) > 0, F.col(v).cast("long")))
    return out


def share_within(df: DataFrame, partition: list[str], count: str, alias: str = "share") -> DataFrame:
    """``count`` divided by its total within ``partition`` (on an aggregated table)."""
    w = Window.partitionBy(*partition)
    return df.withColumn(alias, F.col(count) / F.sum(count).over(w))


def ranked_totals(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key, total_<value>, rank``: totals ranked descending, ties by key ascending."""
    totals = df.groupBy(key).agg(F.sum(value).alias(f"total_{value}"))
    w = Window.orderBy(F.col(f"total_{value}").desc_nulls_last(), F.col(key).asc())
    return totals.withColumn("rank", F.row_number().over(w))


def top_k_totals(df: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """The ``k`` keys with the largest totals (``rank, key, total_<value>``).

    Planned as a top-k (``TakeOrderedAndProject``): each partition keeps its best ``k``.
    """
    total = f"total_{value}"
    totals = df.groupBy(key).agg(F.sum(value).alias(total))
    top = totals.orderBy(F.col(total).desc_nulls_last(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(total).desc_nulls_last(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(w)).select("rank", key, total)


def top_k_by_segment(df: DataFrame, segments: list[str], key: str, value: str, k: int) -> DataFrame:
    """Top ``k`` keys by total ``value`` within each segment of each segment column.

    Totals are aggregated once at the finest grain, then rolled up to each segment
    column, so the log is read once for all segment types.
    """
    total = f"total_{value}"
    fine = df.groupBy(*segments, key).agg(F.sum(value).alias(total))
    pairs = F.array(*[F.struct(F.lit(s).alias("segment_type"), F.col(s).cast("string").alias("segment"))
                      for s in segments])
    rolled = (fine.select(F.explode(pairs).alias("_s"), key, total)
                  .select("_s.segment_type", "_s.segment", key, total)
                  .where(F.col("segment").isNotNull())
                  .groupBy("segment_type", "segment", key).agg(F.sum(total).alias(total)))
    rolled = rolled.withColumn("_seg", F.concat_ws("\u0001", "segment_type", "segment"))
    ranked = top_k_per_key(rolled, "_seg", key, k, [F.col(total).desc_nulls_last(), F.col(key).asc()],
                           carry=["segment_type", "segment", total])
    return ranked.select("segment_type", "segment", "rank", key, total)


def equal_width_bins(values: DataFrame, value: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins between the minimum and the maximum.

    Bin ``b`` holds ``lower <= v < upper``; the last bin also takes the maximum; when
    all values are equal they fall in bin 1.  Every bin is present, empty ones with 0.
    Values are first reduced to a histogram, so only distinct values are binned.
    """
    hist = values.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("freq"))
    bounds = hist.agg(F.min(value).cast("double").alias("lo"),
                      F.max(value).cast("double").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return hist.sparkSession.createDataFrame([], "bin int, lower double, upper double, n bigint")
    width = (hi - lo) / bins

    def lower_of(b: Column) -> Column:
        return F.lit(lo) + (b - 1) * F.lit(width)

    def upper_of(b: Column) -> Column:
        return F.lit(lo) + b * F.lit(width)

    v = F.col(value).cast("double")
    if hi == lo:
        b = F.lit(1)
    else:
        guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1,
                                   F.lit(1)), F.lit(bins))
        # Bounds are fractions: compare multiples, as the bounds themselves may be rounded.
        place, span = (v - F.lit(lo)) * bins, F.lit(hi - lo)
        b = (F.when(place < (guess - 1) * span, guess - 1)
              .when((guess < bins) & (place >= guess * span), guess + 1)
              .otherwise(guess))
    counts = hist.select(b.alias("bin"), "freq").groupBy("bin").agg(F.sum("freq").alias("n"))
    grid = hist.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = grid.select("bin", lower_of(F.col("bin")).alias("lower"), upper_of(F.col("bin")).alias("upper"))
    out = grid.join(counts, "bin", "left")
    return out.select("bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def gaussian_density(values: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an equally spaced grid, Scott's bandwidth.

    ``h = s * n^(-1/5)`` with the sample deviation ``s``; the grid runs from
    ``min - 3h`` to ``max + 3h``.  Each distinct value adds its share to every
    grid point, summed before the shuffle; no rows when ``n < 2`` or ``s = 0``.
    """
    spark = values.sparkSession
    empty = spark.createDataFrame([], "point int, x double, density double")
    present = values.where(F.col(value).isNotNull())
    summary = present.agg(F.count(F.lit(1)).alias("n"),
                          F.stddev_samp(F.col(value).cast("double")).alias("s"),
                          F.min(value).cast("double").alias("lo"),
                          F.max(value).cast("double").alias("hi")).first()
    n, s = summary["n"], summary["s"]
    if n < 2 or s is None or s == 0:
        return empty
    hist = present.groupBy(value).agg(F.count(F.lit(1)).alias("freq"))
    h = s * n ** -0.2
    start = summary["lo"] - 3 * h
    step = (summary["hi"] + 3 * h - start) / (points - 1)
    x = F.lit(start) + (F.col("point") - 1) * F.lit(step)
    norm = n * h * math.sqrt(2 * math.pi)
    spread = hist.select(F.col(value).cast("double").alias("a"), "freq", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    kernel = F.col("freq") * F.exp(-F.pow((x - F.col("a")) / F.lit(h), 2) / 2)
    return spread.groupBy("point").agg((F.sum(kernel) / F.lit(norm)).alias("density")).select("point", x.alias("x"), "density")


def median_by(df: DataFrame, keys: list[str], value: str, alias: str = "median") -> DataFrame:
    """Exact median of ``value`` per group, from the value histogram."""
    return percentiles(df, keys, value, [0.5], prefix="_m").select(*keys, F.col("_m0").alias(alias))
