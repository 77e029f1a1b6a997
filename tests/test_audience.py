"""Audience jobs against reference SQL and small cases worked out by hand."""

from __future__ import annotations

import os
import random

import pytest
from viewscope.operators.profiling import gaussian_density
from viewscope.operators.stats import percentiles
from viewscope.operators.titles import title_terms


def test_percentiles_of_a_value_that_most_rows_share(spark):
    rows = [("g", 0.0)] * 5000 + [("g", i + 0.5) for i in range(1000)] + [("h", 1.5), ("h", None), ("i", None)]
    got = {r["k"]: r for r in percentiles(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", [0.5, 0.9]).collect()}
    assert got["g"]["n"] == 6000 and got["g"]["q0"] == 0.0 and got["g"]["q1"] == pytest.approx(399.6)
    assert got["h"]["q0"] == got["h"]["q1"] == 1.5 and "i" not in got


def test_density_of_two_values_has_unit_area(spark):
    rows = gaussian_density(spark.createDataFrame([(1.0,), (2.0,), (None,)], "v double"), "v").orderBy("x").collect()
    step = rows[1]["x"] - rows[0]["x"]
    assert len(rows) == 200 and sum(r["density"] for r in rows) * step == pytest.approx(1, abs=0.01)


def test_titles_keep_word_order_and_repeats_without_stop_words(spark):
    videos = spark.createDataFrame([(1, "The cat and the CAT"), (2, "the"), (3, None), (4, "")], "video_id long, title string")
    stops = spark.createDataFrame([("the",), ("the",), ("and",), (None,)], "word string")
    assert {r["video_id"]: r["terms"] for r in title_terms(videos, stops).collect()} == {1: ["cat", "cat"], 2: [], 3: [], 4: []}
