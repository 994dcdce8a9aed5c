"""Ingest upserts and published tables: reruns, restarts, replacement of one period."""

import datetime as dt
import pathlib

from pyspark.sql.types import StructType

from capacity_engine.params import PlanParams
from capacity_engine.plans import ingest, jobs, publish
from capacity_engine.sources.landed import read_landed
from capacity_engine.sources.schemas import LANDED_SCHEMAS
from capacity_engine.sources.tables import RunTables
from compare import as_multiset, spark_rows
from landing import T0, entry, write_landing


def _same(a, b):
    return as_multiset(spark_rows(a)) == as_multiset(spark_rows(b.select(*a.columns)))


def test_ingests_equal_scans_and_reruns_add_nothing(spark, data_root, scratch):
    odd = f"{data_root}/odd"
    pairs = [(ingest.ingest_timesheets, jobs.scan_time_entries),
             (ingest.ingest_project_tasks, jobs.scan_project_tasks),
             (ingest.ingest_task_status, jobs.scan_task_status),
             (ingest.ingest_employees, jobs.scan_employees)]
    for i, (ingest_job, scan_job) in enumerate(pairs):
        out = f"{scratch}/t{i}"
        first = ingest_job(spark, odd, out)
        assert _same(first, scan_job(spark, odd))
        assert _same(ingest_job(spark, odd, out), scan_job(spark, odd))


def test_report_ingest_quarantines_unusable_records(spark, data_root, scratch):
    odd = f"{data_root}/odd"
    projects = ingest.ingest_project_report(spark, odd, scratch)
    scan = jobs.scan_project_report(spark, odd)
    usable = scan.where("project_number is not null and first_task_start_date is not null")
    assert _same(projects, usable)


def _sheet(key, request, fetched, user, entries):
    return {"timesheet_key": key, "request_key": request, "fetched_at": fetched, "user_name": user,
            "week_start": "2024-01-01", "sheet_status": "Approved", "time_entries": entries}


def test_later_landing_replaces_and_restart_completes(spark, scratch):
    # Invented landings: e1 lands twice, the second time with no entries at all.
    later = T0 + dt.timedelta(days=1)
    first_part = [_sheet("s1", "e1", T0, "ann", [entry("s1", "Design", "A", "2024-01-02", "K", 2.0)]),
                  _sheet("s2", "e2", T0, "bo", [entry("s2", "Copy", "A", "2024-01-02", "K", 1.0)])]
    rest = [_sheet("s1", "e1", later, "ann", [])]
    part = write_landing(spark, f"{scratch}/part", timesheets=first_part)
    full = write_landing(spark, f"{scratch}/full", timesheets=first_part + rest)
    out = f"{scratch}/store"
    ingest.ingest_timesheets(spark, part, out)          # a run that stopped part-way
    entries = ingest.ingest_timesheets(spark, full, out)  # the full run afterwards
    assert sorted(r.timesheet_key for r in entries.collect()) == ["s2"]
    one_run = ingest.ingest_timesheets(spark, full, f"{scratch}/single")
    assert _same(entries, one_run)
    older = write_landing(spark, f"{scratch}/older", timesheets=first_part[:1])
    assert _same(ingest.ingest_timesheets(spark, older, out), one_run)


def test_snapshot_replaces_only_its_period(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    nov = PlanParams(as_of=dt.datetime(2026, 11, 9))
    oct_ = PlanParams(as_of=dt.datetime(2026, 10, 20))
    publish.write_period_snapshot(spark, d, nov, scratch)
    b = publish.write_period_snapshot(spark, d, oct_, scratch)
    empty = write_landing(spark, f"{scratch}/empty")
    again = publish.write_period_snapshot(spark, empty, nov, scratch)
    assert again.count() == 0
    late, early = (publish.period_snapshot(RunTables(spark, scratch), f"{part} November 2026", b.drop("period_label").schema)
                   for part in ("Late", "Early"))
    assert late.count() == 0
    assert _same(early, b)


def test_run_returns_the_plan_and_reruns_are_stable(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    plan = jobs.capacity_plan(spark, d)
    first = publish.run_capacity_plan(spark, d, out_dir=scratch)
    assert _same(first, plan)
    second = publish.run_capacity_plan(spark, d, out_dir=scratch)
    assert _same(second, plan)
    counts = jobs.stage_row_counts(spark, d)
    assert _same(RunTables(spark, scratch).current("STAGE_COUNTS", counts.schema), counts)
    assert _same(publish.period_snapshot(RunTables(spark, scratch), "Late November 2026", plan.schema).drop("period_label"), plan)
    variables = {r.variable: r.value for r in
                 RunTables(spark, scratch).current("VARIABLES", StructType.fromDDL("variable string, value string")).collect()}
    assert variables == {"Start": "2026-11-15 00:00:00", "End": "2026-11-30 00:00:00", "Period Hours": None}
    counts = publish.publish_report_tables(spark, d, out_dir=scratch).collect()
    assert {r.table_name: r.n_rows for r in counts}["DATA"] == plan.count()


def test_backfill_dates_equal_single_runs(spark, data_root):
    d = f"{data_root}/sf0.001"
    rows = publish.period_backfill(spark, d, dt.date(2026, 5, 1), dt.date(2026, 6, 1))
    assert {r.period_label for r in rows.select("period_label").distinct().collect()} <= {
        "Late May 2026", "Early June 2026", "Late June 2026"}
    for day in (dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 15), dt.datetime(2026, 6, 1)):
        one = rows.where(rows.as_of == day).drop("as_of", "period_label")
        assert _same(one, jobs.capacity_plan(spark, d, PlanParams(as_of=day)))


def test_landed_schema_is_declared(spark, data_root):
    df = read_landed(spark, f"{data_root}/sf0.001", "timesheets")
    assert df.schema == LANDED_SCHEMAS["timesheets"]


def test_partly_stored_landings_are_completed(spark, data_root, scratch):
    odd = f"{data_root}/odd"
    for job, table in [(ingest.ingest_timesheets, "timesheets"), (ingest.ingest_project_tasks, "project_tasks"),
                       (ingest.ingest_task_status, "task_status"), (ingest.ingest_employees, "employees"),
                       (ingest.ingest_project_report, "project_report")]:
        rows = read_landed(spark, odd, table)
        half = f"{scratch}/half-{table}"
        rows.where("pmod(hash(*), 2) = 0").write.parquet(f"{half}/{table}.parquet")
        out, whole = f"{scratch}/out-{table}", f"{scratch}/whole-{table}"
        job(spark, half, out)
        assert _same(job(spark, odd, whole), job(spark, odd, out))
        for name in (p.name for p in pathlib.Path(whole).iterdir() if not p.name.startswith("_")):
            stored = [spark.read.option("recursiveFileLookup", True).parquet(f"{folder}/{name}") for folder in (whole, out)]
            assert _same(*stored)


def test_jobs_store_what_they_return(spark, data_root, scratch):
    odd = f"{data_root}/odd"
    for job, rows, tables in [(publish.effort_estimates, jobs.effort_estimates, ["client_estimates", "user_task_estimates"]),
                              (publish.payload_rejects, jobs.payload_rejects, ["payload_rejects"]),
                              (publish.resume_landing, jobs.resume_landing, ["pending_requests"])]:
        assert _same(job(spark, odd, out_dir=scratch), rows(spark, odd))
        for table in tables:
            want = getattr(jobs, table, rows)(spark, odd)
            assert _same(RunTables(spark, scratch).current(table, want.schema), want)
