"""Streams equal their batch jobs, whatever the batch sizes, and resume from checkpoints."""

import os

import pytest

from capacity_engine.plans import jobs
from capacity_engine.streaming import fetch_audit, landings
from compare import as_multiset, spark_rows
from streams import replay_folder


def _same(a, b):
    return as_multiset(spark_rows(a.select(*b.columns))) == as_multiset(spark_rows(b))


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_timesheet_streams_equal_batch_and_resume(spark, odd, scratch):
    src = f"{scratch}/in"
    replay_folder(spark, odd, "timesheets", "fetched_at", 5, src, first=2)
    landings.estimates_stream(spark, src, f"{scratch}/est", max_files_per_trigger=1)
    replay_folder(spark, odd, "timesheets", "fetched_at", 5, src)
    estimates = landings.estimates_stream(spark, src, f"{scratch}/est", max_files_per_trigger=1)
    assert _same(estimates, jobs.user_task_estimates(spark, odd))
    entries = landings.timesheets_upsert_stream(spark, src, f"{scratch}/ups", max_files_per_trigger=2)
    assert _same(entries, jobs.scan_time_entries(spark, odd))


def test_plan_stream_equals_batch(spark, odd, scratch):
    src = f"{scratch}/in"
    replay_folder(spark, odd, "project_tasks", "fetched_at", 3, src)
    replay_folder(spark, odd, "task_status", "fetched_at", 3, src)
    for t in ("timesheets", "project_report"):
        os.symlink(f"{odd}/{t}.parquet", f"{src}/{t}.parquet")
    got = landings.capacity_plan_stream(spark, src, out_dir=f"{scratch}/out", max_files_per_trigger=1)
    assert _same(got, jobs.capacity_plan(spark, odd))


def test_fetch_audit_stream_equals_batch(spark, odd, scratch):
    src = replay_folder(spark, odd, "fetch_log", "fetched_at", 4, f"{scratch}/in")
    got = fetch_audit.fetch_audit_stream(spark, src, f"{scratch}/out", max_files_per_trigger=1)
    want = fetch_audit.fetch_audit_counts(spark.read.parquet(f"{odd}/fetch_log.parquet"))
    assert _same(got, want)


def test_streams_compacting_every_two_batches_stay_exact(spark, odd, scratch, monkeypatch):
    monkeypatch.setattr(landings, "COMPACT_EVERY", 2)
    src = replay_folder(spark, odd, "timesheets", "fetched_at", 7, f"{scratch}/in")
    estimates = landings.estimates_stream(spark, src, f"{scratch}/est", max_files_per_trigger=1)
    assert _same(estimates, jobs.user_task_estimates(spark, odd))
    folders = os.listdir(f"{scratch}/est/timesheets/_landings")
    assert sum(f.startswith("ingest=compact-") for f in folders) == 3


def test_plan_stream_resumes_from_checkpoint(spark, odd, scratch):
    src = f"{scratch}/in"
    replay_folder(spark, odd, "project_tasks", "fetched_at", 4, src, first=2)
    replay_folder(spark, odd, "task_status", "fetched_at", 4, src, first=1)
    for t in ("timesheets", "project_report"):
        os.symlink(f"{odd}/{t}.parquet", f"{src}/{t}.parquet")
    landings.capacity_plan_stream(spark, src, out_dir=f"{scratch}/out", max_files_per_trigger=1)
    replay_folder(spark, odd, "project_tasks", "fetched_at", 4, src)
    replay_folder(spark, odd, "task_status", "fetched_at", 4, src)
    got = landings.capacity_plan_stream(spark, src, out_dir=f"{scratch}/out", max_files_per_trigger=1)
    assert _same(got, jobs.capacity_plan(spark, odd))


def test_estimates_stream_follows_an_owner_dropped_by_a_later_landing(spark, scratch):
    # Invented landings: e1 owns sheet s1, whose entries are filed under e2's request;
    # e1's later landing no longer lists s1, so those hours lose their owner.
    import datetime as dt

    from landing import T0, entry, write_landing

    first = [
        {"timesheet_key": "s1", "request_key": "e1", "fetched_at": T0, "user_name": "ann",
         "week_start": "2024-01-01", "sheet_status": "Approved", "time_entries": []},
        {"timesheet_key": "s2", "request_key": "e2", "fetched_at": T0, "user_name": "bo",
         "week_start": "2024-01-01", "sheet_status": "Approved",
         "time_entries": [entry("s1", "Design", "A", "2024-01-02", "K", 3.0),
                          entry("s2", "Copy", "A", "2024-01-02", "K", 1.0)]},
    ]
    later = [{"timesheet_key": "s9", "request_key": "e1", "fetched_at": T0 + dt.timedelta(days=1),
              "user_name": "ann", "week_start": "2024-01-08", "sheet_status": "Approved", "time_entries": []}]
    a = write_landing(spark, f"{scratch}/a", timesheets=first)
    b = write_landing(spark, f"{scratch}/b", timesheets=later)
    src = f"{scratch}/in/timesheets.parquet"
    os.makedirs(src)
    for i, folder in enumerate((a, b)):
        part = [f for f in os.listdir(f"{folder}/timesheets.parquet") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/timesheets.parquet/{part}", f"{src}/part-{i:03d}.parquet")
    got = landings.estimates_stream(spark, f"{scratch}/in", f"{scratch}/out", max_files_per_trigger=1)
    assert {(r.user_name, r.task_name): r.estimate for r in got.collect()} == {("bo", "Copy"): 1.0}
