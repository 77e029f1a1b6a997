"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, in the columns
it was given; the last one adds their token ids.  ``run`` writes every stage's result to the
shared checkpoint folder and reads it back, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.llm import byte_bpe, decontamination, line_dedup, quality_rules, simhash
from viewscope.llm.shared import read_table, stage_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects, null and empty texts among them."""
    return quality_rules.keep_good_documents(docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove the boilerplate lines of each source; ``n_chars`` follows the shorter text."""
    cleaned = line_dedup.drop_boilerplate(docs)
    return (cleaned.withColumn("n_chars", F.when(F.col("n_removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages."""
    found = decontamination.find_passages(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.judge(found).where("NOT contaminated").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the packed token ids of every text and their number."""
    return byte_bpe.encode(docs).drop("token_starts")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
