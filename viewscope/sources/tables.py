"""Declared schemas and readers for the input tables.

Every table is read with its declared schema, so a change in the export is caught at
read time instead of being silently re-inferred.  Readers are lazy: column pruning and
filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WATCH_EVENTS = T.StructType([
    T.StructField("event_seq", T.LongType()),
    T.StructField("event_timestamp", T.StringType()),
    T.StructField("viewer_uid", T.LongType()),
    T.StructField("video_id", T.LongType()),
    T.StructField("total_watchtime", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("ua_device_type", T.StringType()),
    T.StructField("ua_client_type", T.StringType()),
    T.StructField("ua_os", T.StringType()),
    T.StructField("ua_client_name", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

VIDEOS = T.StructType([
    T.StructField("video_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("duration", T.LongType()),
    T.StructField("author_id", T.LongType()),
])

VIEWER_TARGETS = T.StructType([
    T.StructField("viewer_uid", T.LongType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("age_class", T.IntegerType()),
])

REGION_OFFSETS = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("offset_hours", T.IntegerType()),
])

AUTHOR_BLOCKLIST = T.StructType([T.StructField("author_id", T.LongType())])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

TITLE_LEXICON = T.StructType([
    T.StructField("form", T.StringType()),
    T.StructField("lemma", T.StringType()),
    T.StructField("pos", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "watch_events": WATCH_EVENTS,
    "videos": VIDEOS,
    "viewer_targets": VIEWER_TARGETS,
    "region_offsets": REGION_OFFSETS,
    "author_blocklist": AUTHOR_BLOCKLIST,
    "stop_words": STOP_WORDS,
    "title_lexicon": TITLE_LEXICON,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table (Parquet) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


# How exports are written and read: quotes inside values are doubled, values may span lines and
# keep their outer blanks, and empty text ("") differs from null (nothing).
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv_table(spark: SparkSession, path: str, name: str | None = None,
                   schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV export by the column names of its header, in whatever order they stand.

    With a known table name (or an explicit schema) the declared columns are cast to their
    types and others, such as an unnamed index column, are left out; otherwise types are
    inferred and an index column is dropped.
    """
    declared = schema or (SCHEMAS.get(name) if name else None)
    # The parser hands on a missing value as this character, which no text has; by default it
    # would be an empty text, and "" would become null too.
    df = spark.read.options(**CSV_OPTIONS).option("nullValue", "\0").option("inferSchema", declared is None).csv(path)
    if declared is None:
        return df.drop("_c0", "Unnamed: 0")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared])


class Inputs:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
