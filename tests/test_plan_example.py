"""The worked planning example, run end to end from a hand-built landing."""

import datetime as dt

import pytest

from capacity_engine.functions import ntz_literal
from capacity_engine.operators import estimates
from capacity_engine.params import PlanParams
from capacity_engine.plans import jobs
from capacity_engine.sources.landed import read_landed
from landing import T0, entry, write_landing

AS_OF = dt.datetime(2024, 3, 10)
PARAMS = PlanParams(as_of=AS_OF)
LATER = T0 + dt.timedelta(hours=1)


def _task(key, name, start, users, request="100"):
    return {"task_key": key, "request_key": request, "fetched_at": T0, "project_number": request,
            "task_name": name, "plan_start": start, "plan_complete": None, "act_start": None,
            "task_users": [{"task_key": key, "user_name": u} for u in users] or None}


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    # All names, keys and hours below are invented for the test.
    sheet1 = [
        entry("sheet1", "Design", "A", "2024-01-02", "K", 2.0),
        entry("sheet1", "Design", "A", "2024-01-02", "K", 1.0),
        entry("sheet1", "Design", "A", "2024-01-03", "K", 5.0),
        entry("sheet1", "Design", "B", "2024-01-04", "K", 10.0),
        entry("sheet1", "Design", "B", "2024-01-05", None, 99.0),
        entry("sheet9", "Copy", "A", "2024-01-02", "K", 8.0),
    ]
    sheet2 = [entry("sheet2", "Copy", "A", "2024-01-02", "K", None)]
    timesheets = [
        # An older landing of e1 that the later one supersedes.
        {"timesheet_key": "sheet1", "request_key": "e1", "fetched_at": T0, "user_name": "ann",
         "week_start": "2024-01-01", "sheet_status": "Draft",
         "time_entries": [entry("sheet1", "Design", "A", "2024-01-02", "K", 40.0)]},
        {"timesheet_key": "sheet1", "request_key": "e1", "fetched_at": LATER, "user_name": "ann",
         "week_start": "2024-01-01", "sheet_status": "Approved", "time_entries": sheet1},
        {"timesheet_key": "sheet2", "request_key": "e2", "fetched_at": T0, "user_name": "bo",
         "week_start": "2024-01-01", "sheet_status": "Approved", "time_entries": sheet2},
        {"timesheet_key": "sheet3", "request_key": "e3", "fetched_at": T0, "user_name": "cy",
         "week_start": "2024-01-01", "sheet_status": "Approved", "time_entries": []},
    ]
    report = [
        {"report_pos": 0, "page_key": "0", "fetched_at": T0, "project_number": "100",
         "first_task_start_date": "2024-01-01T00:00:00"},
        {"report_pos": 1, "page_key": "0", "fetched_at": T0, "project_number": "200",
         "first_task_start_date": "2023-03-11T00:00:00-05:00"},
        {"report_pos": 2, "page_key": "0", "fetched_at": T0, "project_number": "300",
         "first_task_start_date": "2024-02-01"},
        {"report_pos": 3, "page_key": "0", "fetched_at": T0, "project_number": "400.0",
         "first_task_start_date": "2024-02-15 00:00:00"},
        {"report_pos": 4, "page_key": "0", "fetched_at": T0, "project_number": None,
         "first_task_start_date": "2024-02-15"},
        {"report_pos": 5, "page_key": "0", "fetched_at": T0, "project_number": "600",
         "first_task_start_date": "TBD"},
    ]
    tasks = [
        _task("task1", "Design", "2024-03-18T09:00:00", ["ann", "bo"]),
        _task("task2", "Client review", "2024-04-02T09:00:00", ["ann"]),
        _task("task3", "Copy", "2024-03-20T09:00:00Z", []),
        _task("task5", "Design", "2024-04-05T09:00:00", ["ann"], request="200"),
        _task("task4", "Copy", "2024-03-31T00:00:00", ["bo"], request="400"),
    ]
    status = [{"task_key": "task1", "request_key": "100", "fetched_at": T0,
               "act_complete": "2024-03-19T17:00:00+01:00"}]
    return write_landing(spark, folder, timesheets=timesheets, project_report=report,
                         project_tasks=tasks, task_status=status)


def test_daily_totals_drop_null_keys_and_sum_nulls_to_zero(spark, landing):
    rows = {(r.user_name, r.task_name, r.client_name, r.work_date): r.actual_hours
            for r in jobs.daily_task_hours(spark, landing).collect()}
    assert rows == {
        ("ann", "Design", "A", "2024-01-02T00:00:00"): 3.0,
        ("ann", "Design", "A", "2024-01-03T00:00:00"): 5.0,
        ("ann", "Design", "B", "2024-01-04T00:00:00"): 10.0,
        ("bo", "Copy", "A", "2024-01-02T00:00:00"): 0.0,
    }


def test_estimates_weigh_clients_equally(spark, landing):
    client = {(r.user_name, r.task_name, r.client_name): r.estimate
              for r in jobs.effort_estimates(spark, landing).collect()}
    assert client == {("ann", "Design", "A"): 4.0, ("ann", "Design", "B"): 10.0, ("bo", "Copy", "A"): 0.0}
    user = {(r.user_name, r.task_name): r.estimate for r in jobs.user_task_estimates(spark, landing).collect()}
    assert user == {("ann", "Design"): 7.0, ("bo", "Copy"): 0.0}


def test_entries_without_owner_keep_a_null_name(spark, landing):
    named = jobs.name_time_entries(spark, landing).collect()
    assert len(named) == 7
    assert {r.user_name for r in named if r.time_sheet_key == "sheet9"} == {None}


def test_capacity_plan_rows(spark, landing):
    rows = sorted(
        ((r.project_number, r.task_key, r.task_name, r.user_name, r.estimate)
         for r in jobs.capacity_plan(spark, landing, PARAMS).collect()),
        key=str)
    assert rows == sorted([
        ("100", "task1", "Design", "ann", 7.0),
        ("100", "task1", "Design", "bo", None),
        ("100", "task3", "Copy", None, None),
        ("300", None, None, None, None),
        ("400", "task4", "Copy", "bo", 0.0),
    ], key=str)


def test_plan_keeps_wall_clock_times(spark, landing):
    plan = {(r.task_key, r.user_name): r for r in jobs.capacity_plan(spark, landing, PARAMS).collect()}
    assert plan[("task1", "ann")].act_complete == dt.datetime(2024, 3, 19, 17)
    assert plan[("task3", None)].plan_start == dt.datetime(2024, 3, 20, 9)


def test_unassigned_rules(spark, landing):
    literal = {r.project_number for r in jobs.unassigned_projects(spark, landing, PARAMS).collect()}
    intended = {r.project_number for r in jobs.unassigned_projects_intended(spark, landing, PARAMS).collect()}
    assert literal == {"400"}
    assert intended == {"100"}


def test_recent_projects_exclude_the_cutoff_and_unparseable_starts(spark, landing):
    got = {(r.report_pos, r.project_number) for r in jobs.recent_projects(spark, landing, PARAMS).collect()}
    assert got == {(0, "100"), (2, "300"), (3, "400")}


def test_interactive_plan_fetches_only_first_n(spark, landing):
    params = PlanParams(as_of=AS_OF, n_projects=1)
    rows = jobs.interactive_capacity_plan_rows(spark, landing, params).collect()
    by_project = {}
    for r in rows:
        by_project.setdefault(r.project_number, []).append(r.task_key)
    assert sorted(by_project["100"], key=str) == ["task1", "task1", "task3"]
    assert by_project["300"] == [None] and by_project["400"] == [None]


def test_payload_rejects_flag_sheets_without_entries(spark, landing):
    rejects = {(r.reject_reason, r.record_key) for r in jobs.payload_rejects(spark, landing).collect()}
    assert ("no_entries", "sheet3") in rejects
    assert ("no_project_number", "4") in rejects


def test_estimate_drift_shows_the_relanded_history(spark, landing):
    # The later landing of e1 replaced 40 hours with the worked example's entries.
    drift = {(r.user_name, r.task_name): (r.previous_estimate, r.current_estimate)
             for r in jobs.estimate_drift(spark, landing, before=LATER).collect()}
    assert drift == {("ann", "Design"): (40.0, 7.0)}


def test_estimate_drift_follows_entries_to_the_owners_of_relanded_sheets(spark, scratch):
    # Made-up sheets: e1's sheet has an entry in e2's sheet, which is landed again under another name. e3 has no part in it.
    def sheet(key, request, user, fetched, *entries):
        return {"timesheet_key": key, "request_key": request, "user_name": user, "fetched_at": fetched,
                "week_start": "2024-01-01", "sheet_status": "Approved", "time_entries": list(entries)}

    later = T0 + dt.timedelta(days=1)
    folder = write_landing(spark, f"{scratch}/relanded", timesheets=[
        sheet("s1", "e1", "ann", T0, entry("s1", "Design", "C", "2024-01-02", "X", 4.0), entry("s2", "Copy", "C", "2024-01-02", "X", 3.0)),
        sheet("s2", "e2", "bo", T0), sheet("s2", "e2", "Bo", later),
        sheet("s3", "e3", "eve", T0, entry("s3", "Design", "C", "2024-01-02", "X", 5.0)),
    ])
    drift = {(r.user_name, r.task_name): (r.previous_estimate, r.current_estimate)
             for r in jobs.estimate_drift(spark, folder, before=later).collect()}
    assert drift == {("bo", "Copy"): (3.0, None), ("Bo", "Copy"): (None, 3.0)}
    concerned = estimates.people_landed_since(read_landed(spark, folder, "timesheets"), ntz_literal(later))
    assert {name for name, in concerned.collect()} == {"bo", "Bo"}
