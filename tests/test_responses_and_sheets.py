"""The run from raw API responses, and the planner's sheets."""

import csv
import datetime as dt
import json
import pathlib
import random

from capacity_engine.params import PlanParams
from capacity_engine.plans import publish, sheets
from capacity_engine.sources.schemas import LANDED_SCHEMAS
from capacity_engine.sources.tables import RunTables
from compare import as_multiset, spark_rows
from landing import T0, entry, write_landing

PARAMS = PlanParams(as_of=dt.datetime(2024, 3, 10), task_fields="priority string, perc_comp double")
LATER = T0 + dt.timedelta(days=7)
# An awkward text made up for the test.
AWKWARD = ' "Design", phase 2;\r\nprint\n  Ünïcode \\" '


def task(key, request, name, users):
    return {"task_key": key, "request_key": request, "fetched_at": T0, "task_name": name, "plan_start": "2024-03-18",
            "task_users": [{"task_key": key, "user_name": u} for u in users]}


def landing(spark, folder, responses=()):
    """Made-up landings: ann designs for 4 hours a day; projects 1, 2 and 3 have a task each."""
    sheet = {"timesheet_key": "s1", "request_key": "e1", "fetched_at": T0, "user_name": "ann",
             "time_entries": [entry("s1", "Design", "A", "2024-01-02", "K", 4.0)]}
    report = [{"report_pos": k, "page_key": "0", "fetched_at": T0, "project_number": str(k), "first_task_start_date": "2024-01-01"}
              for k in (1, 2, 3)]
    tasks = [task("t1", "1", "Design", ["ann"]), task("t2", "2", "Design", ["ann"]), task("t3", "3", AWKWARD, ["bo ", ""])]
    status = [{"task_key": "t2", "request_key": "2", "fetched_at": T0, "act_complete": "2024-03-01T10:00:00.25"}]
    return write_landing(spark, folder, timesheets=[sheet], project_report=report, project_tasks=tasks, task_status=status,
                         api_responses=list(responses))


def response(number, endpoint, key, collection, records, status=200):
    return {"response_id": number, "endpoint": endpoint, "request_key": key, "fetched_at": LATER, "status_code": status,
            "body": json.dumps({"data": {collection: records}})}


def test_responses_replace_what_was_fetched_again(spark, scratch):
    # Made-up follow-up: project 1 has a new task, 2 came back empty, 3 failed, 4 is new, and ann logged more.
    entries = [{"timeSheetKey": "s1", "actualHours": 8, "workDate": "2024-02-02", "taskName": "Design", "clientName": "A",
                **{k: "x" for k in ("projectFullName", "projectNumber", "taskID", "serviceCode", "serviceDescription", "campaignName", "taskKey")}}]
    responses = [
        response(1, "project", "1", "tasks", [
            {"taskKey": "t9", "taskName": "Design", "planStart": "2024-04-02T09:00:00Z", "priority": "High", "percComp": 12.5,
             "taskUser": [{"taskKey": "t9", "userName": "ann"}]}]),
        response(2, "project", "2", "tasks", []),
        response(3, "project", "3", "tasks", [], status=503),
        response(4, "report", "0", "report", [{"project_Number": n, "first_Task_Start_Date": "2024-02-01"} for n in (1, "2.0", "3", "4")]),
        response(5, "time", "e1", "timesheet", [{"TimeSheetKey": "s1", "UserName": "ann", "TimeEntries": entries}]),
        response(6, "tasks", "1", "task", [{"taskKey": "t9", "actComplete": "2024-04-03"}]),
    ]
    done = dt.datetime(2024, 4, 3)
    expected = [("1", "t9", done, "ann", 8.0, "High", 12.5), ("2", "t2", dt.datetime(2024, 3, 1, 10, 0, 0, 250000), "ann", 8.0, None, None),
                ("3", "t3", None, "", None, None, None), ("3", "t3", None, "bo ", None, None, None), ("4", None, None, None, None, None, None)]
    tables = RunTables(spark, f"{scratch}/out")
    for run in range(3):
        random.Random(run).shuffle(responses)
        folder = landing(spark, f"{scratch}/in{run}", responses)
        rows = publish.run_from_responses(spark, folder, PARAMS, tables.root)
        got = rows.select("project_number", "task_key", "act_complete", "user_name", "estimate", "priority", "perc_comp").collect()
        assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
        landed = RunTables(spark, f"{tables.root}/landed")
        counts = {t: landed.all_runs(t, LANDED_SCHEMAS[t]).count() for t in ("project_tasks", "project_report", "timesheets", "task_status")}
        assert counts == {"project_tasks": 1, "project_report": 4, "timesheets": 1, "task_status": 1}
    assert as_multiset(spark_rows(tables.current("DATA", rows.schema))) == as_multiset(spark_rows(rows))
    assert {r.project_number for r in tables.current("UNASSIGNED", rows.select("project_number").schema).collect()} == {"1"}


def test_sheets_keep_texts_and_other_periods(spark, scratch):
    folder = landing(spark, f"{scratch}/in")
    plan = publish.run_capacity_plan(spark, folder, PARAMS)
    data = sheets.export_planner_sheets(spark, folder, PARAMS, f"{scratch}/out")
    as_cells = plan.replace("", None)
    assert as_multiset(spark_rows(data)) == as_multiset(spark_rows(as_cells))
    assert AWKWARD in {r.task_name for r in data.collect()}

    sheets.export_planner_sheets(spark, folder, PARAMS.with_as_of(dt.datetime(2024, 3, 20)), f"{scratch}/out")
    planners = {p.name: sorted(q.name for q in next(p.iterdir()).iterdir()) for p in pathlib.Path(f"{scratch}/out").glob("planner*")}
    assert planners == {name: ["DATA", "UNASSIGNED", "VARIABLES"] for name in ("planner", "planner Late March 2024", "planner Early April 2024")}
    # Another reader of comma-separated text finds the same cells.
    for planner in ("planner", "planner Late March 2024"):
        cells = []
        for part in pathlib.Path(f"{scratch}/out/{planner}").glob("run=*/DATA/*.csv"):
            with part.open(newline="", encoding="utf-8") as lines:
                header, *rows = csv.reader(lines)
            assert header == plan.columns
            cells += [row[2] for row in rows]
        assert AWKWARD in cells
