"""Metrics, splits and class weights."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.helpers import assert_same
from viewscope.operators import metrics as M
from viewscope.operators import splits
from viewscope.plans import evaluation as EV

CASES = [
    (EV.accuracy_metric, EV.ACCURACY_METRIC_SQL),
    (EV.weighted_f1_metric, EV.WEIGHTED_F1_METRIC_SQL),
    (EV.combined_score, EV.COMBINED_SCORE_SQL),
    (EV.metrics_by_min_history, EV.METRICS_BY_MIN_HISTORY_SQL),
    (EV.weighted_log_loss, EV.WEIGHTED_LOG_LOSS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_metric_job_matches_reference_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_weighted_f1_hand_worked(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (2, 1)], "y int, p int")
    assert math.isclose(M.weighted_f1(df, "y", "p").first().weighted_f1, 11 / 24)
    assert math.isclose(M.accuracy(df, "y", "p").first().accuracy, 0.5)


def test_class_weights_hand_worked(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "c int")
    got = {r.c: r.weight for r in M.class_weights(df, "c").collect()}
    assert math.isclose(got[0], 2 / 3) and math.isclose(got[1], 2.0)


def test_split_quotas_are_exact_and_stable(spark):
    df = spark.range(1, 2001).select(F.col("id").alias("viewer_uid"),
                                     F.pmod("id", F.lit(3)).cast("string").alias("c"))
    a = splits.stratified_split(df, "viewer_uid", "c", 0.2, 42)
    b = splits.stratified_split(df.repartition(7), "viewer_uid", "c", 0.2, 42)
    counts = {r.c: r.n for r in a.where("split = 'test'").groupBy("c").agg(F.count("*").alias("n")).collect()}
    sizes = {r.c: r["count"] for r in df.groupBy("c").count().collect()}
    assert all(counts[c] == math.floor(0.2 * sizes[c] + 0.5) for c in sizes)
    assert a.count() == 2000
    assert a.join(b, ["viewer_uid", "c", "split"]).count() == 2000
    h = splits.holdout_split(df, "viewer_uid", 0.8, 42)
    assert h.where("split = 'train'").count() == 1600


def test_stratified_holdout_split_laws(spark):
    data_dir = os.path.join(data_root(), "odd")
    sp = EV.stratified_holdout_split(spark, data_dir)
    assert sp.count() == sp.select("label_name", "viewer_uid").distinct().count()
    per = sp.groupBy("label_name", "class_value").agg(
        F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect()
    for r in per:
        assert r.t == math.floor(0.2 * r.n + 0.5)
    w = EV.class_weights(spark, data_dir).collect()
    n = sum(r.n_viewers for r in w)
    for r in w:
        assert math.isclose(r.weight, n / (len(w) * r.n_viewers))
