"""Spark session settings and the shared working folder.

Jobs that stage tables, save models or keep streaming progress write below the folder
the cluster names in ``spark.checkpoint.dir``.  Only when that setting is absent and
Spark runs in local mode does the library pick a private folder of its own; on a
cluster an unset checkpoint folder is an error, because a machine-local folder would
not be visible to other executors and would not survive their loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock (event times are wall clocks without a
# zone), adaptive execution for partition coalescing and skewed joins, Arrow for pandas
# exchange.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "viewscope", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if master.startswith("local"):
        conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset in local mode, a private folder is created and registered as the
    checkpoint folder so that ``DataFrame.checkpoint`` works as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; name a shared folder (HDFS, object store) "
            "for staged tables, models and streaming progress")
    root = tempfile.mkdtemp(prefix="viewscope-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's output below the shared checkpoint folder."""
    app = spark.sparkContext.applicationId
    return f"{checkpoint_root(spark)}/viewscope/{app}/{name}-{uuid.uuid4().hex[:12]}"
