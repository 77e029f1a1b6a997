"""Streaming jobs reach the batch results, also when stopped and resumed midway."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.helpers import rows_of
from viewscope.functions.timecols import parse_wall_clock
from viewscope.plans import reports, staging
from viewscope.sources.tables import read_table
from viewscope.streaming import jobs as SJ


def _same(a, b, cols):
    x = sorted(rows_of(a.select(*cols).toPandas(), cols), key=str)
    y = sorted(rows_of(b.select(*cols).toPandas(), cols), key=str)
    assert x == y


def _arrival_files(data_dir: str, parts: int) -> str:
    """The log split into files in arrival order (ingested_at, event_seq), for replay."""
    out = tempfile.mkdtemp(prefix="stream-src-")
    table = pq.read_table(os.path.join(data_dir, "watch_events.parquet"))
    table = table.sort_by([("ingested_at", "ascending"), ("event_seq", "ascending")])
    size = -(-table.num_rows // parts)
    for p in range(parts):
        path = os.path.join(out, f"watch_events_{p:03d}.parquet")
        pq.write_table(table.slice(p * size, size), path)
        os.utime(path, (1_700_000_000 + p, 1_700_000_000 + p))
    return out


def test_stream_ingest_equals_batch_ingest(spark):
    data_dir = os.path.join(data_root(), "odd")
    got = SJ.stream_ingest_watch_log(spark, data_dir)
    want = staging.ingest_watch_log(spark, data_dir)
    _same(got, want, want.columns)


def test_stream_ingest_survives_stop_and_restart(spark):
    data_dir = os.path.join(data_root(), "odd")
    src = _arrival_files(data_dir, 5)
    state = tempfile.mkdtemp(prefix="stream-state-")
    SJ.run_ingest(spark, src, state, max_files_per_trigger=1, max_batches=2)
    out = SJ.run_ingest(spark, src, state, max_files_per_trigger=1)
    got = spark.read.parquet(out["log"])
    want = staging.ingest_watch_log(spark, data_dir)
    _same(got, want, want.columns)
    raw = read_table(spark, data_dir, "watch_events")
    bad = raw.where(parse_wall_clock("event_timestamp").isNull()).count()
    assert spark.read.parquet(out["quarantine"]).count() == bad


def test_stream_shared_accounts_equals_batch(spark):
    data_dir = os.path.join(data_root(), "odd")
    _same(SJ.stream_shared_accounts(spark, data_dir), reports.shared_accounts(spark, data_dir),
          ["viewer_uid", "n_shared_slots"])


def test_stream_daily_activity_in_batches_equals_batch(spark):
    data_dir = os.path.join(data_root(), "odd")
    src = _arrival_files(data_dir, 4)
    state = tempfile.mkdtemp(prefix="stream-state-")
    updates = SJ.run_daily_activity(spark, src, state, max_files_per_trigger=1)
    got = SJ.latest_daily_rows(spark.read.parquet(updates))
    ev = staging.ingest_watch_log(spark, data_dir)
    want = ev.groupBy("viewer_uid", "date").agg(
        F.count("*").alias("n_events"), F.coalesce(F.sum("total_watchtime"), F.lit(0)).alias("total_watchtime"))
    _same(got, want, ["viewer_uid", "date", "n_events", "total_watchtime"])


def test_late_file_is_kept_and_new_application_resumes(spark):
    """The earliest file comes last, in a folder of part files, when other rows were staged before."""
    data_dir = os.path.join(data_root(), "odd")
    files = sorted(os.listdir(src := _arrival_files(data_dir, 4)))
    later = tempfile.mkdtemp(prefix="stream-late-")
    os.makedirs(table := os.path.join(later, "watch_events.parquet"))
    state = tempfile.mkdtemp(prefix="stream-state-")
    for name in files[1:] + files[:1]:
        shutil.copy(os.path.join(src, name), os.path.join(table, f"part-{name}"))
        SJ.run_ingest(spark, later, f"{state}/ingest")
        SJ.run_daily_activity(spark, later, f"{state}/daily")
    want = staging.ingest_watch_log(spark, data_dir)
    _same(spark.read.parquet(f"{state}/ingest/log"), want, want.columns)
    daily = SJ.latest_daily_rows(spark.read.parquet(f"{state}/daily/updates"))
    assert daily.agg(F.sum("n_events")).first()[0] == want.count()
    assert SJ.state_folder(spark, "ingest", later) == SJ.state_folder(spark.newSession(), "ingest", later + "/")
