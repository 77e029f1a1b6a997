"""Exact percentiles: the histogram path and the range-partitioned path."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from viewscope.operators import stats


def test_quartiles_hand_worked(spark):
    ints = spark.createDataFrame([(v,) for v in [1, 2, 4, 8, 16, 100, None]], "v long")
    dbl = ints.select(F.col("v").cast("double").alias("v"))
    for df in (ints, dbl):
        row = stats.percentiles(df, [], "v", [0.25, 0.75]).first()
        assert (row.q0, row.q1, row.n) == (2.5, 14.0, 6)
    f = stats.iqr_fences(ints, "v").first()
    assert (f.lower, f.upper) == (-14.75, 31.25)


def test_ranked_percentiles_across_many_ranges(spark):
    rng = np.random.default_rng(3)
    rows = [(int(g), float(x)) for g, x in zip(rng.integers(0, 3, 700), rng.normal(size=700).round(2))]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r for r in stats.ranked_percentiles(df, ["g"], "v", [0.1, 0.5, 0.99], ranges=7).collect()}
    for g in range(3):
        vals = np.array([v for k, v in rows if k == g])
        want = np.percentile(vals, [10, 50, 99])
        assert all(math.isclose(getattr(got[g], f"_p{i}"), want[i], abs_tol=1e-9) for i in range(3))


def test_box_stats_fractional_matches_integral(spark):
    vals = [1, 2, 2, 3, 5, 8, 13, 21, 34, 400]
    ints = spark.createDataFrame([("a", v) for v in vals], "k string, v long")
    dbl = ints.select("k", F.col("v").cast("double").alias("v"))
    a = stats.box_stats(ints, ["k"], "v").first().asDict()
    b = stats.box_stats(dbl, ["k"], "v").first().asDict()
    assert a == b and a["n_outliers"] == 1 and a["whisker_high"] == 34
