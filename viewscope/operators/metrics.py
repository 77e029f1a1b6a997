"""Classification metrics as aggregates over any frame of labels and predictions.

Metrics are computed from confusion counts (one row per label, prediction and group),
so the per-row work is a single map-side-combined count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(df: DataFrame, label: str, prediction: str, by: list[str] | None = None) -> DataFrame:
    """``by + [n, accuracy]``: rows and the share with ``prediction == label``."""
    by = by or []
    hit = (F.col(label) == F.col(prediction)).cast("double")
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def weighted_f1(df: DataFrame, label: str, prediction: str, by: list[str] | None = None) -> DataFrame:
    """``by + [weighted_f1]``: per-class F1 weighted by true support.

    F1 of class c is ``2 tp / (support + predicted)``, which equals ``2PR / (P + R)`` and
    is 0 when the class is never predicted correctly.
    """
    by = by or []
    conf = df.groupBy(*by, F.col(label).cast("string").alias("_y"),
                      F.col(prediction).cast("string").alias("_p")).agg(F.count(F.lit(1)).alias("_c"))
    pairs = F.array(F.struct(F.col("_y").alias("cls"), F.lit("true").alias("side")),
                    F.struct(F.col("_p").alias("cls"), F.lit("pred").alias("side")))
    sides = conf.select(*by, "_y", "_p", "_c", F.explode(pairs).alias("_s"))
    per_class = sides.groupBy(*by, F.col("_s.cls").alias("cls")).agg(
        F.sum(F.when(F.col("_s.side") == "true", F.col("_c")).otherwise(0)).alias("support"),
        F.sum(F.when(F.col("_s.side") == "pred", F.col("_c")).otherwise(0)).alias("predicted"),
        F.sum(F.when((F.col("_s.side") == "true") & (F.col("_y") == F.col("_p")), F.col("_c"))
              .otherwise(0)).alias("tp"))
    f1 = F.try_divide(2.0 * F.col("tp"), (F.col("support") + F.col("predicted")).cast("double"))
    scored = per_class.where(F.col("support") > 0).withColumn("f1", F.coalesce(f1, F.lit(0.0)))
    return scored.groupBy(*by).agg(
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"))


def weighted_log_loss(df: DataFrame, label: str, probability: str, weights: list[float]) -> DataFrame:
    """One row: ``n`` and ``sum(w[y] * -ln p[y]) / sum(w[y])`` with ``p`` an array column."""
    w = F.get(F.array(*[F.lit(float(x)) for x in weights]), F.col(label))
    p = F.get(F.col(probability), F.col(label))
    return df.agg(F.count(F.lit(1)).alias("n"),
                  (F.sum(w * -F.ln(p)) / F.sum(w)).alias("loss"))


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """``label, n_viewers, weight``: balanced weights ``n / (k * n_c)``."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_viewers"))
    totals = counts.agg(F.sum("n_viewers").alias("n"), F.count(F.lit(1)).alias("k")).first()
    n, k = totals["n"], totals["k"]
    return counts.withColumn("weight", F.lit(float(n or 0)) / (F.lit(float(k or 1)) * F.col("n_viewers")))


def stand_in_predictions(targets: DataFrame) -> DataFrame:
    """A fixed, label-derived prediction rule used to check the metric operators.

    Sex is swapped for every seventh viewer id; the age class becomes ``id % 4`` for
    every fifth id.  Probabilities put 0.7 on the predicted class and 0.1 elsewhere.
    """
    uid = F.col("viewer_uid")
    swapped = F.when(F.col("sex") == "female", "male").when(F.col("sex") == "male", "female")
    pred_sex = F.when(F.pmod(uid, F.lit(7)) == 0, swapped).otherwise(F.col("sex"))
    pred_age = F.when(F.pmod(uid, F.lit(5)) == 0, F.pmod(uid, F.lit(4)).cast("int")).otherwise(F.col("age_class"))
    out = targets.withColumn("pred_sex", pred_sex).withColumn("pred_age_class", pred_age)
    prob = F.transform(F.sequence(F.lit(0), F.lit(3)),
                       lambda c: F.when(c == F.col("pred_age_class"), F.lit(0.7)).otherwise(F.lit(0.1)))
    return out.withColumn("probability", prob)

