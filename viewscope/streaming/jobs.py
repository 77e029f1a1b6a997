"""Structured Streaming versions of the ingest, shared-account and daily-activity jobs.

Each job reads the watch log as a file stream, in arrival order, and keeps its progress in a
checkpoint below a state folder.  The folder depends on the job and the source only, so a new
application resumes where the last one stopped.

* Ingest: each micro-batch appends its valid rows to a log partitioned by date, except those
  whose ``event_seq`` is there already.  Copies share a date, so only the dates of the batch are
  compared, and no time limit is needed: a file may arrive however late.  A batch that is
  replayed after a stop finds its rows and adds nothing.  Invalid rows go to a Parquet file
  sink, the quarantine.
* Shared accounts: each micro-batch appends its distinct (viewer, slot, device) rows to
  a slot table.  The result counts distinct devices per slot over that table, so a
  batch replayed after a restart, a repeated delivery or a late row changes nothing.
* Daily activity: after staging a batch as above, the days of its viewers are counted again
  from the log, and the changed rows are appended with the batch id; the result keeps the
  latest row per viewer and day, an upsert whose replays write the same values.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.functions import timecols as tc
from viewscope.operators.events import EVENT_COLUMNS, quarantined_events, valid_events
from viewscope.operators.localize import with_offsets
from viewscope.plans.common import with_events_sql
from viewscope.plans.reports import SHARED_ACCOUNTS_SQL
from viewscope.plans.staging import INGEST_WATCH_LOG_SQL
from viewscope.session import checkpoint_root
from viewscope.sources.tables import WATCH_EVENTS, read_table



def state_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where ``job`` keeps its progress on ``data_dir``, the same for every application."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/viewscope/streams/{job}-{digest}"


def watch_log_stream(spark: SparkSession, source_dir: str, tables: str = "watch_events*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw log in ``source_dir`` as a stream: single files, or folders of part files."""
    reader = spark.readStream.schema(WATCH_EVENTS).option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir}/{tables}")


def staged_dates(spark: SparkSession, log: str, dates: list) -> DataFrame | None:
    """The rows of the staged log on ``dates``; None while there is no log."""
    try:
        return spark.read.parquet(log).where(F.col("date").isin(dates))
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def append_new_events(batch: DataFrame, log: str) -> list:
    """Add the valid rows of ``batch`` that are not in the log yet; returns the batch's dates."""
    events = valid_events(batch)
    dates = [r["date"] for r in events.select("date").distinct().collect()]
    known = staged_dates(batch.sparkSession, log, dates)
    if known is not None:
        events = events.join(known.select("date", "event_seq"), ["date", "event_seq"], "left_anti")
    events.select(*EVENT_COLUMNS, "date").repartition("date", F.col("event_seq") % 8).write.mode("append").partitionBy("date").parquet(log)
    return dates


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_ingest(spark: SparkSession, source_dir: str, state: str, available_now: bool = True,
               max_files_per_trigger: int | None = None, max_batches: int | None = None) -> dict:
    """Run (or resume) the streaming ingest into ``state``; returns the table folders.

    ``max_batches`` stops after that many micro-batches (a controlled stop); without it the
    stream runs until all available files are processed.
    """
    stream = watch_log_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)

    def stage(batch: DataFrame, batch_id: int) -> None:
        append_new_events(batch, f"{state}/log")

    writers = {"log": stream.writeStream.foreachBatch(stage),
               "quarantine": quarantined_events(stream).writeStream.format("parquet").option("path", f"{state}/quarantine")}
    queries = []
    for name, writer in writers.items():
        writer = writer.option("checkpointLocation", f"{state}/_checkpoints/{name}")
        if max_batches is None:
            queries.append((writer.trigger(availableNow=True) if available_now else writer).start())
        else:
            q = writer.trigger(processingTime="0 seconds").start()
            while q.isActive and (q.lastProgress is None or q.lastProgress["batchId"] + 1 < max_batches):
                q.awaitTermination(0.5)
            q.stop()
    for q in queries:
        _run(q)
    return {"log": f"{state}/log", "quarantine": f"{state}/quarantine"}


def stream_ingest_watch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming ingest of the watch log with validation, quarantine and de-duplication."""
    out = run_ingest(spark, data_dir, state_folder(spark, "ingest", data_dir))
    return spark.read.parquet(out["log"]).select(*EVENT_COLUMNS, "date")


def _slot_rows(batch: DataFrame, offsets: DataFrame) -> DataFrame:
    ev = valid_events(batch, dedupe=False)
    loc = with_offsets(ev, offsets)
    slot = tc.wrapped_clock_text("event_timestamp", "offset_hours", with_seconds=False)
    return loc.where(F.col("ua_device_type").isNotNull()).select(
        "viewer_uid", "date", slot.alias("minute"), "ua_device_type").distinct()


def run_shared_accounts(spark: SparkSession, source_dir: str, offsets: DataFrame, state: str,
                        max_files_per_trigger: int | None = None) -> str:
    """Run (or resume) the slot collector; returns the slot table folder."""
    slots = f"{state}/slots"

    def collect(batch: DataFrame, batch_id: int) -> None:
        _slot_rows(batch, offsets).withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(slots)

    stream = watch_log_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    q = (stream.writeStream.foreachBatch(collect).option("checkpointLocation", f"{state}/_checkpoints/slots")
               .trigger(availableNow=True).start())
    _run(q)
    return slots


def shared_accounts_from_slots(slots: DataFrame) -> DataFrame:
    per_slot = slots.groupBy("viewer_uid", "date", "minute").agg(F.count_distinct("ua_device_type").alias("n"))
    return per_slot.where(F.col("n") > 1).groupBy("viewer_uid").agg(F.count(F.lit(1)).alias("n_shared_slots"))


def stream_shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared accounts maintained from the arriving log."""
    offsets = read_table(spark, data_dir, "region_offsets")
    slots = run_shared_accounts(spark, data_dir, offsets, state_folder(spark, "shared", data_dir))
    return shared_accounts_from_slots(spark.read.parquet(slots))


def run_daily_activity(spark: SparkSession, source_dir: str, state: str,
                       max_files_per_trigger: int | None = None) -> str:
    """Run (or resume) the count of plays per viewer and day; returns the folder of changed rows."""
    log, updates = f"{state}/log", f"{state}/updates"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        dates = append_new_events(batch, log)
        days = staged_dates(batch.sparkSession, log, dates)
        if days is not None:
            touched = valid_events(batch, dedupe=False).select("viewer_uid", "date").distinct()
            (days.join(touched, ["viewer_uid", "date"], "left_semi").groupBy("viewer_uid", "date")
             .agg(F.count("*").alias("n_events"), F.coalesce(F.sum("total_watchtime"), F.lit(0)).cast("long").alias("total_watchtime"))
             .withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(updates))

    stream = watch_log_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    q = (stream.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{state}/_checkpoints/daily")
               .trigger(availableNow=True).start())
    _run(q)
    return updates


def latest_daily_rows(updates: DataFrame) -> DataFrame:
    row = F.struct("n_events", "total_watchtime")
    latest = updates.groupBy("viewer_uid", "date").agg(F.max_by(row, "batch_id").alias("r"))
    return latest.select("viewer_uid", "date", "r.n_events", "r.total_watchtime")


def stream_viewer_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and watch time per viewer and day, maintained from the arriving log."""
    updates = run_daily_activity(spark, data_dir, state_folder(spark, "daily", data_dir))
    return latest_daily_rows(spark.read.parquet(updates))


# The streams end at the batch results: the same reference SQL states them.
STREAM_INGEST_WATCH_LOG_SQL = INGEST_WATCH_LOG_SQL
STREAM_SHARED_ACCOUNTS_SQL = SHARED_ACCOUNTS_SQL
STREAM_VIEWER_DAILY_ACTIVITY_SQL = with_events_sql("""
SELECT viewer_uid, CAST(event_timestamp AS DATE) AS date, count(*) AS n_events,
       CAST(coalesce(sum(total_watchtime), 0) AS BIGINT) AS total_watchtime
FROM events GROUP BY ALL""")
