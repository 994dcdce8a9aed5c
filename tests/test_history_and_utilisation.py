"""Versions of planned tasks and the use of staff time, on small landings made up for the test."""

import datetime as dt
import json

from capacity_engine.params import PlanParams
from capacity_engine.plans import jobs, publish, staffing
from landing import T0, entry, write_landing

DAYS = [T0 + dt.timedelta(days=k) for k in range(5)]


def task(at, key, start, *users, request="7.0"):
    return {"task_key": key, "request_key": request, "fetched_at": at, "task_name": "Copy", "plan_start": start,
            "task_users": [{"task_key": key, "user_name": u} for u in users] or None}


def test_versions_have_the_time_they_were_current(spark, scratch):
    # Task a keeps its plan, loses it and gets it back; b comes and goes; the last landing is a raw response.
    first = "2024-05-01T09:00:00"
    tasks = [task(DAYS[0], "a", first, "bo", None, "ann"), task(DAYS[0], "a", first, "bo", None, "ann"),
             task(DAYS[1], "a", first + "Z", "ann", "bo"), task(DAYS[1], "b", None),
             task(DAYS[2], "a", "2024-06-01", "ann", "bo"), task(DAYS[2], "c", None, request="8")]
    body = json.dumps({"data": {"tasks": [{"taskKey": "a", "taskName": "Copy", "planStart": first, "taskUser": [{"userName": "ann"}, {"userName": "bo"}]}]}})
    response = {"response_id": 1, "endpoint": "project", "request_key": "7.0", "fetched_at": DAYS[4], "status_code": 200, "body": body}
    folder = write_landing(spark, f"{scratch}/in", project_tasks=tasks, api_responses=[response])
    for _ in range(2):
        rows = publish.task_history(spark, folder, f"{scratch}/out").collect()
        assert sorted((r.project_number, r.task_key, r.plan_start and r.plan_start.month, r.assignees, r.valid_from, r.valid_to)
                      for r in rows if r.task_key == "a") == [
            ("7", "a", 5, "ann; bo", DAYS[0], DAYS[2]), ("7", "a", 5, "ann; bo", DAYS[4], None), ("7", "a", 6, "ann; bo", DAYS[2], DAYS[4])]
        assert sorted((r.request_key, r.task_key, r.assignees, r.valid_from, r.valid_to) for r in rows if r.task_key != "a") == [
            ("7.0", "b", None, DAYS[1], DAYS[2]), ("8", "c", None, DAYS[2], None)]


def test_utilisation_counts_client_work_of_past_days(spark, scratch):
    def day(who, number, scheduled, absent=None):
        return {"calendar_id": number, "employee_key": who, "user_name": who, "day": dt.datetime(2024, 3, number),
                "scheduled_hours": scheduled, "absent_hours": absent}

    entries = [entry("s1", "Design", client, f"2024-03-{number:02}", None, hours)
               for client, number, hours in [("A", 14, 3.0), ("INTERNAL", 1, 2.0), (None, 2, 1.0), ("A", 15, 5.0), ("A", 20, 7.0)]]
    sheet = {"timesheet_key": "s1", "request_key": "e1", "fetched_at": T0, "user_name": "ann", "time_entries": entries}
    calendar = [day("ann", 1, 8.0), day("ann", 14, 8.0, 6.0), day("ann", 15, None), day("ann", 20, 8.0), day("bo", 16, 4.0)]
    folder = write_landing(spark, f"{scratch}/in", timesheets=[sheet], staff_calendar=calendar)
    rows = staffing.staff_utilisation(spark, folder, PlanParams(as_of=dt.datetime(2024, 3, 20, 12))).collect()
    early, late = dt.date(2024, 3, 1), dt.date(2024, 3, 15)
    assert sorted(map(tuple, rows), key=str) == [
        ("ann", early, 10.0, 6.0, 2.0, 0.4), ("ann", late, 0.0, 5.0, 0.0, None), ("bo", late, 4.0, 0.0, 0.0, 0.0)]


def test_text_behind_an_object_is_no_json(spark, scratch):
    bodies = ['{"error": "E"}', ' {"error": "E"}\n', '{"error": "E"} trailing', '{"error": "E"}, {}', "[1]", " ", "<html>"]
    log = [{"request_id": k, "endpoint": "time", "request_key": "1", "fetched_at": T0, "body": b} for k, b in enumerate(bodies)]
    rows = jobs.error_body_messages(spark, write_landing(spark, f"{scratch}/in", fetch_log=log)).collect()
    assert [(r.body_kind, r.error) for r in sorted(rows, key=lambda r: r.request_id)] == [
        ("json", "E"), ("json", "E"), ("text", None), ("text", None), ("text", None), ("empty", None), ("html", None)]
