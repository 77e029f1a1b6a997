"""Splits, class weights and metric jobs.

The metric jobs score a fixed, label-derived stand-in prediction rule over the label
table, so the metric operators can be checked against exact SQL; the model jobs use
the same operators on real predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.operators import metrics as M
from viewscope.operators import splits
from viewscope.operators.events import distinct_targets, valid_events
from viewscope.plans import artifacts
from viewscope.plans.common import inputs, with_events_sql
from viewscope.plans.features import training_features
from viewscope.session import run_folder
from viewscope.sources.staging import write_table

AGE_CLASS_WEIGHTS = [6.42, 0.75, 0.68, 0.95]
HISTORY_THRESHOLDS = list(range(0, 100, 10))


def _stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.stand_in_predictions(distinct_targets(inputs(spark, data_dir).viewer_targets))


def _both_labels(scored: DataFrame) -> DataFrame:
    """Long form: ``label_name, y, p`` for sex and age class."""
    pairs = F.array(
        F.struct(F.lit("sex").alias("label_name"), F.col("sex").alias("y"), F.col("pred_sex").alias("p")),
        F.struct(F.lit("age_class").alias("label_name"), F.col("age_class").cast("string").alias("y"),
                 F.col("pred_age_class").cast("string").alias("p")))
    return scored.select("*", F.explode(pairs).alias("_l")).select("*", "_l.label_name", "_l.y", "_l.p")


def accuracy_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers and accuracy for predicted sex and predicted age class."""
    return M.accuracy(_both_labels(_stand_in(spark, data_dir)), "y", "p", ["label_name"])


_STAND_IN_SQL = """
WITH t AS (SELECT DISTINCT * FROM viewer_targets),
s AS (SELECT *, CASE WHEN viewer_uid % 7 = 0 THEN CASE WHEN sex = 'female' THEN 'male' ELSE 'female' END
                     ELSE sex END AS pred_sex,
             CASE WHEN viewer_uid % 5 = 0 THEN CAST(viewer_uid % 4 AS INTEGER) ELSE age_class END AS pred_age_class
      FROM t),
l AS (SELECT viewer_uid, 'sex' AS label_name, sex AS y, pred_sex AS p FROM s
      UNION ALL SELECT viewer_uid, 'age_class', CAST(age_class AS VARCHAR), CAST(pred_age_class AS VARCHAR) FROM s),
c AS (SELECT label_name, y AS cls, count(*) AS support,
             (SELECT count(*) FROM l l2 WHERE l2.label_name = l.label_name AND l2.p = l.y) AS predicted,
             count(*) FILTER (WHERE y = p) AS tp
      FROM l GROUP BY label_name, y),
f AS (SELECT label_name, sum(support * coalesce(2.0 * tp / nullif(support + predicted, 0), 0)) / sum(support)
             AS weighted_f1 FROM c GROUP BY label_name)"""

ACCURACY_METRIC_SQL = _STAND_IN_SQL + """
SELECT label_name, count(*) AS n, avg(CASE WHEN y = p THEN 1.0 ELSE 0.0 END) AS accuracy FROM l GROUP BY label_name"""


def weighted_f1_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 for predicted sex and predicted age class."""
    return M.weighted_f1(_both_labels(_stand_in(spark, data_dir)), "y", "p", ["label_name"])


WEIGHTED_F1_METRIC_SQL = _STAND_IN_SQL + "\nSELECT label_name, weighted_f1 FROM f"


def combine_scores(sex_accuracy: float | None, age_f1: float | None, spark: SparkSession) -> DataFrame:
    score = None if sex_accuracy is None or age_f1 is None else 0.7 * age_f1 + 0.3 * sex_accuracy
    return spark.createDataFrame([(sex_accuracy, age_f1, score)],
                                 "sex_accuracy double, age_weighted_f1 double, combined_score double")


def combined_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """0.7 x age-class weighted F1 + 0.3 x sex accuracy, one row."""
    scored = _stand_in(spark, data_dir)
    acc = M.accuracy(scored, "sex", "pred_sex").withColumn("_k", F.lit(0))
    f1 = M.weighted_f1(scored, "age_class", "pred_age_class").withColumn("_k", F.lit(0))
    out = acc.join(f1, "_k", "inner")
    return out.select(F.col("accuracy").alias("sex_accuracy"), F.col("weighted_f1").alias("age_weighted_f1"),
                      (F.lit(0.7) * F.col("weighted_f1") + F.lit(0.3) * F.col("accuracy")).alias("combined_score"))


COMBINED_SCORE_SQL = _STAND_IN_SQL + """
SELECT a.acc AS sex_accuracy, f.weighted_f1 AS age_weighted_f1, 0.7 * f.weighted_f1 + 0.3 * a.acc AS combined_score
FROM (SELECT avg(CASE WHEN y = p THEN 1.0 ELSE 0.0 END) AS acc FROM l WHERE label_name = 'sex') a,
     f WHERE f.label_name = 'age_class'"""


def metrics_by_min_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex accuracy and age weighted F1 over viewers with at least t plays of known videos.

    Each viewer is replicated once per threshold it passes (at most ten), then all
    thresholds are scored in one grouped aggregate; empty thresholds are kept.
    """
    t = inputs(spark, data_dir)
    views = valid_events(t.watch_events).groupBy("viewer_uid").agg(F.count("video_id").alias("total_views"))
    scored = _stand_in(spark, data_dir).join(views, "viewer_uid", "inner")
    top = HISTORY_THRESHOLDS[-1]
    step = HISTORY_THRESHOLDS[1] - HISTORY_THRESHOLDS[0]
    upto = F.least(F.lit(top), (F.floor(F.col("total_views") / step) * step).cast("int"))
    passed = scored.withColumn("threshold", F.explode(F.sequence(F.lit(0), upto, F.lit(step))))
    acc = M.accuracy(passed, "sex", "pred_sex", ["threshold"])
    f1 = M.weighted_f1(passed, "age_class", "pred_age_class", ["threshold"])
    grid = spark.createDataFrame([(x,) for x in HISTORY_THRESHOLDS], "threshold int")
    out = grid.join(acc, "threshold", "left").join(f1, "threshold", "left")
    return out.select("threshold", F.coalesce("n", F.lit(0)).cast("long").alias("n_viewers"),
                      F.col("accuracy").alias("sex_accuracy"), F.col("weighted_f1").alias("age_weighted_f1"))


METRICS_BY_MIN_HISTORY_SQL = with_events_sql("""
, s AS (SELECT *, CASE WHEN viewer_uid % 7 = 0 THEN CASE WHEN sex = 'female' THEN 'male' ELSE 'female' END
                       ELSE sex END AS pred_sex,
               CASE WHEN viewer_uid % 5 = 0 THEN CAST(viewer_uid % 4 AS INTEGER) ELSE age_class END AS pred_age_class
        FROM dtargets),
tv AS (SELECT viewer_uid, count(video_id) AS total_views FROM events GROUP BY viewer_uid),
sv AS (SELECT s.*, tv.total_views FROM s JOIN tv ON s.viewer_uid = tv.viewer_uid),
g AS (SELECT CAST(i AS INTEGER) AS threshold FROM range(0, 100, 10) r(i)),
q AS (SELECT g.threshold, sv.* FROM g JOIN sv ON sv.total_views >= g.threshold),
acc AS (SELECT threshold, count(*) AS n, avg(CASE WHEN pred_sex = sex THEN 1.0 ELSE 0.0 END) AS a
        FROM q GROUP BY threshold),
c AS (SELECT threshold, age_class, count(*) AS support,
             (SELECT count(*) FROM q q2 WHERE q2.threshold = q.threshold AND q2.pred_age_class = q.age_class)
               AS predicted,
             count(*) FILTER (WHERE age_class = pred_age_class) AS tp
      FROM q GROUP BY threshold, age_class),
f AS (SELECT threshold, sum(support * coalesce(2.0 * tp / nullif(support + predicted, 0), 0)) / sum(support) AS f1
      FROM c GROUP BY threshold)
SELECT g.threshold, CAST(coalesce(acc.n, 0) AS BIGINT) AS n_viewers, acc.a AS sex_accuracy, f.f1 AS age_weighted_f1
FROM g LEFT JOIN acc ON g.threshold = acc.threshold LEFT JOIN f ON g.threshold = f.threshold""")


def weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted cross-entropy of the stand-in age-class probabilities."""
    return M.weighted_log_loss(_stand_in(spark, data_dir), "age_class", "probability", AGE_CLASS_WEIGHTS)


WEIGHTED_LOG_LOSS_SQL = """
WITH t AS (SELECT DISTINCT * FROM viewer_targets),
s AS (SELECT age_class, CASE WHEN viewer_uid % 5 = 0 THEN viewer_uid % 4 ELSE age_class END AS pred,
             [6.42, 0.75, 0.68, 0.95][age_class + 1] AS w FROM t)
SELECT count(*) AS n, sum(w * -ln(CASE WHEN pred = age_class THEN 0.7 ELSE 0.1 END)) / sum(w) AS loss FROM s"""


def split_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label_name, viewer_uid, class_value, split`` over the training feature table."""
    feats = spark.read.parquet(training_features(spark, data_dir)["features"])
    viewers = feats.select("viewer_uid", "sex", "age_class")
    parts = []
    for name in ("sex", "age_class"):
        v = viewers.select("viewer_uid", F.col(name).cast("string").alias("class_value"))
        parts.append(splits.stratified_split(v, "viewer_uid", "class_value", 0.2, 42)
                     .withColumn("label_name", F.lit(name)))
    out = parts[0].unionByName(parts[1])
    return out.select("label_name", "viewer_uid", "class_value", "split")


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """20% of each sex and of each age class held out, exactly, reproducibly."""
    def build():
        return write_table(split_assignments(spark, data_dir), run_folder(spark, "stratified_holdout_split"))
    return spark.read.parquet(artifacts.remembered(spark, data_dir, "splits", build))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weight per age class among the training viewers of the age split."""
    sp = stratified_holdout_split(spark, data_dir)
    train = sp.where((F.col("label_name") == "age_class") & (F.col("split") == "train"))
    w = M.class_weights(train.select(F.col("class_value").cast("int").alias("age_class")), "age_class")
    return w.select("age_class", "n_viewers", "weight")
