"""Writers for staged tables, CSV exports and reloads.

A staged table is written once as Parquet and read back, which cuts the lineage of the
plan that produced it: later stages, task retries and lost executors restart from the
table, not from the raw log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewscope.session import run_folder


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None, options: dict[str, str] | None = None) -> str:
    """Write ``df`` to ``path`` as Parquet (default) or CSV with a header row.

    The folder must be new; writes go through Spark's commit protocol, so a failed
    attempt leaves no partial table behind under ``path``.
    """
    writer = df.write.mode("errorifexists").options(**options or {})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.option("compression", "zstd").parquet(path)  # smaller than by Spark's default
    elif fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return path


def read_back(spark: SparkSession, path: str, like: DataFrame | None = None,
              fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`write_table`, keeping the writer's schema."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    reader = spark.read.option("header", True).option("escape", '"')
    if like is not None:
        reader = reader.schema(like.schema)
    return reader.csv(path)


def stage(spark: SparkSession, df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a new staged table in the job folder and return a scan of it."""
    path = write_table(df, run_folder(spark, name), fmt)
    return read_back(spark, path, like=df, fmt=fmt)


def write_predictions(df: DataFrame, path: str) -> str:
    """Submission CSV with header ``viewer_uid, age, sex, age_class``."""
    return write_table(df.select("viewer_uid", "age", "sex", "age_class"), path, fmt="csv")
