"""Exact, reproducible train/test splits.

Membership depends only on a seeded hash of the key, so reruns and repartitioning give
the same split.  Exact quotas need a rank within each class; a single window per class
would send a whole class to one task, so keys are ranked within (class, hash bucket)
windows, where the bucket is the top bits of the hash, and each bucket's offset is the
running count of the buckets before it (a window over at most ``2^bits`` rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 12


def seeded_hash(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(key))


def rank_in_class(df: DataFrame, classes: list[str], key: str, seed: int,
                  bits: int = HASH_BUCKET_BITS) -> DataFrame:
    """Adds ``_rank`` (1-based, by seeded hash then key) and ``_n`` (class size)."""
    h = seeded_hash(key, seed)
    bucket = F.shiftrightunsigned(h, 64 - bits)
    hashed = df.withColumn("_h", h).withColumn("_b", bucket)
    sizes = hashed.groupBy(*classes, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    wc = Window.partitionBy(*classes).orderBy("_b")
    sizes = (sizes.withColumn("_off", F.sum("_bn").over(wc.rowsBetween(Window.unboundedPreceding, -1)))
                  .withColumn("_n", F.sum("_bn").over(Window.partitionBy(*classes)))
                  .select(*classes, "_b", F.coalesce("_off", F.lit(0)).alias("_off"), "_n"))
    wb = Window.partitionBy(*classes, "_b").orderBy("_h", key)
    ranked = hashed.withColumn("_rn", F.row_number().over(wb))
    out = ranked.join(sizes, [*classes, "_b"], "inner")
    return out.withColumn("_rank", F.col("_off") + F.col("_rn")).drop("_h", "_b", "_rn", "_off")


def _quota(share: float) -> Column:
    """``floor(share * n + 0.5)`` for the class size ``_n``."""
    return F.floor(F.col("_n") * F.lit(share) + F.lit(0.5))


def stratified_split(df: DataFrame, key: str, label: str, test_size: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Adds ``split``: exactly ``floor(test_size * n_c + 0.5)`` keys of each class are 'test'."""
    ranked = rank_in_class(df, [label], key, seed)
    split = F.when(F.col("_rank") <= _quota(test_size), "test").otherwise("train")
    return ranked.withColumn("split", split).drop("_rank", "_n")


def holdout_split(df: DataFrame, key: str, train_fraction: float = 0.8, seed: int = 42,
                  names: tuple[str, str] = ("train", "validation")) -> DataFrame:
    """Adds ``split``: exactly ``floor(train_fraction * n + 0.5)`` keys are ``names[0]``."""
    ranked = rank_in_class(df.withColumn("_all", F.lit(0)), ["_all"], key, seed)
    split = F.when(F.col("_rank") <= _quota(train_fraction), names[0]).otherwise(names[1])
    return ranked.withColumn("split", split).drop("_rank", "_n", "_all")


def kfold(df: DataFrame, key: str, label: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold`` in ``0..folds-1``: ranks within each class dealt round-robin, so
    every fold holds a near-equal share of every class (stratified folds)."""
    ranked = rank_in_class(df, [label], key, seed + 1)
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(folds)).cast("int")).drop("_rank", "_n")
