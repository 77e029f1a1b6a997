"""Token totals by source, language and tokenizer version, kept up to date by deltas.

Inserted, deleted and revised documents become signed rows that are summed into one small
delta per batch.  Totals are sums of deltas, so no document is counted again.  A batch counts
once however often it is delivered or retried: each attempt appends its delta under a name of
its own, then a commit record; the first recorded attempt of a batch is the one that counts,
and files of an attempt that was lost half-way have no record.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.llm.byte_bpe import encode
from viewscope.llm.shared import read_table
from viewscope.session import run_folder

GROUP = ["source", "lang", "tokenizer"]


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed rows that lead from the documents ``before`` to those ``after``.

    Both have ``source, lang, tokenizer, n_tokens``: pass only the documents that a batch
    inserts (``after``), deletes (``before``) or revises (both).  Null counts are zero.
    """
    signed = [df.select(*GROUP, F.lit(sign).alias("n_documents"), (sign * F.coalesce("n_tokens", F.lit(0))).alias("n_tokens"))
              for df, sign in ((before, -1), (after, 1)) if df is not None]
    return signed[0] if len(signed) == 1 else signed[0].union(signed[1])


def commits(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{path}/commits")
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return None
        raise


def commit_batch(signed: DataFrame, path: str, batch_id: str) -> None:
    """Add a batch of signed rows to the totals below ``path``, unless it is there already."""
    spark = signed.sparkSession
    known = commits(spark, path)
    if known is not None and known.where(F.col("batch_id") == batch_id).limit(1).count():
        return
    attempt = uuid.uuid4().hex
    (signed.groupBy(*GROUP).agg(F.sum("n_documents").cast("long").alias("n_documents"), F.sum("n_tokens").cast("long").alias("n_tokens"))
     .withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{path}/deltas"))
    (spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("committed_at"))
     .write.mode("append").parquet(f"{path}/commits"))


def totals(spark: SparkSession, path: str) -> DataFrame:
    """``source, lang, tokenizer, n_documents, n_tokens`` over all committed batches.

    Groups whose documents are all deleted are left out; before the first commit there are none.
    """
    known = commits(spark, path)
    if known is None:
        return spark.createDataFrame([], "source string, lang string, tokenizer string, n_documents long, n_tokens long")
    counted = known.groupBy("batch_id").agg(F.min_by("attempt", F.struct("committed_at", "attempt")).alias("attempt"))
    return (spark.read.parquet(f"{path}/deltas").join(counted, "attempt", "left_semi").groupBy(*GROUP)
            .agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")).where("n_documents != 0"))


def corpus_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals after loading every document as one batch."""
    counted = encode(read_table(spark, data_dir, "documents").select("source", "lang", "text"))
    path = run_folder(spark, "token-totals")
    commit_batch(changes(None, counted.withColumn("tokenizer", F.lit("byte_bpe_50k"))), path, "documents")
    return totals(spark, path)
