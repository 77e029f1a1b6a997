"""Where fitted artefacts of a data folder live.

Training jobs write fill values, splits, models and vocabularies as tables below the shared
checkpoint folder, then record their locations (and small results such as the search grid) in
a registry: JSON rows written with Spark, so it works on any file system the cluster uses.
Scoring jobs read the newest usable entry; when there is none yet they run the training job.

Entries are keyed by the names, sizes and change times of the input files, so changed input
gets new artefacts.  An entry is written only after its artefacts are complete, so an
interrupted training run leaves nothing that later jobs would trust.
"""

from __future__ import annotations

import hashlib
import json
import time
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.session import checkpoint_root
from viewscope.sources.tables import SCHEMAS


def fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Digest of the names, sizes and change times of the input files; their content is not read."""
    files = [spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(f"{data_dir}/{name}.parquet")
             .select("path", "length", "modificationTime") for name in sorted(SCHEMAS)]
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return hashlib.sha1(str(tuple(reduce(DataFrame.union, files).agg(F.count("*"), F.sum(each)).first())).encode()).hexdigest()[:16]


def _entry_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{checkpoint_root(spark)}/viewscope/registry/{fingerprint(spark, data_dir)}/{name.replace(':', '-')}"


def _newest_first(spark: SparkSession, path: str) -> list:
    try:
        rows = spark.read.schema("registered_at double, value string").json(path).collect()
    except AnalysisException:
        return []
    return [json.loads(r["value"]) for r in sorted(rows, key=lambda r: r["registered_at"], reverse=True)]


def _paths(value) -> list[str]:
    if isinstance(value, str):
        return [value] if "/" in value else []
    if isinstance(value, dict):
        value = list(value.values())
    return [p for v in value for p in _paths(v)] if isinstance(value, list) else []


def _usable(spark: SparkSession, value) -> bool:
    """True when every table the entry points to can still be read."""
    try:
        return all(spark.read.parquet(path).schema is not None for path in _paths(value))
    except AnalysisException:
        return False


def remembered(spark: SparkSession, data_dir: str, name: str, build: Callable[[], object]):
    """The newest artefact ``name`` fitted on ``data_dir``, built and registered on first use.

    ``build`` returns a JSON-serialisable value (paths, parameters, small results).
    """
    path = _entry_path(spark, data_dir, name)
    value = next((v for v in _newest_first(spark, path) if _usable(spark, v)), None)
    if value is None:
        value = build()
        _register(spark, path, value)
    return value


def remember(spark: SparkSession, data_dir: str, name: str, value: object) -> None:
    """Register ``value`` as the current artefact ``name`` of ``data_dir``."""
    _register(spark, _entry_path(spark, data_dir, name), value)


def _register(spark: SparkSession, path: str, value: object) -> None:
    row = [(time.time(), json.dumps(value))]
    spark.createDataFrame(row, "registered_at double, value string").coalesce(1).write.mode("append").json(path)
