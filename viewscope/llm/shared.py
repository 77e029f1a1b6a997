"""Helpers the corpus operators share: staged tables, Arrow mapping of texts, components."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewscope.session import run_folder


# Rows whose texts and results a task holds as Python values at a time.
SLICE_ROWS = 500


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage, so later passes and lost executors read files instead of
    recomputing, and gives joins a measured size.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def map_text(docs: DataFrame, text_column: str, fields: list[T.StructField],
             start: Callable[[], Callable[[list], list[pa.Array]]]) -> DataFrame:
    """Add the columns ``fields``, computed from the texts of each Arrow batch.

    ``start`` runs once per task and returns the function that turns a list of texts
    (None for null) into one Arrow array per field.  A column of ``docs`` that has the name
    of a new field is replaced.
    """
    kept = docs.drop(*[f.name for f in fields if f.name.lower() != text_column.lower()])
    schema = T.StructType(kept.schema.fields + fields)
    names = schema.names

    def run(batches):
        compute = start()
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(first, SLICE_ROWS)
                texts = rows.column(rows.schema.get_field_index(text_column)).to_pylist()
                yield pa.RecordBatch.from_arrays(rows.columns + compute(texts), names=names)

    return kept.mapInArrow(run, schema)


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every node of an undirected edge list with the smallest node it can reach.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014): each step links neighbours to the smallest one, until
    every component is a star.  Minima are combined before each shuffle, and the joins read
    them through an exchange of their own, so adaptive execution can split the rows of a hub.
    Returns ``node, component`` for nodes with an edge to another node; null ends are ignored.
    """
    def settled(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    a, b = F.col(left), F.col(right)
    stars = stage_table(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .distinct(), "edges")
    before = settled(stars)
    while before[0]:
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")).hint("rebalance")
        large = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        large = stage_table(large, "large-star")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest.hint("rebalance"), "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest).distinct())
        stars = stage_table(small, "small-star")
        after = settled(stars)
        if after == before:
            break
        before = after
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(stars.select("b", "b").distinct()))
