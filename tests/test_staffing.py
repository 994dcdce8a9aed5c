"""Staffing jobs on a small landing made up for the test, with results worked out by hand."""

import datetime as dt

import pytest

from capacity_engine.plans import staffing
from landing import T0, entry, write_landing

D = dt.datetime


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    def sheet(key, who, week, *entries):
        return dict(timesheet_key=key, request_key=who, fetched_at=T0, user_name=who, week_start=week, time_entries=list(entries))

    def task(key, name, start, complete, *users):
        return dict(task_key=key, request_key="100", fetched_at=T0, project_number="100", task_name=name, plan_start=start,
                    plan_complete=complete, task_users=[dict(task_key=key, user_name=u) for u in users])

    def day(who, at, scheduled, absent=None):
        return dict(calendar_id=1, employee_key=who, user_name=who, day=at, scheduled_hours=scheduled, absent_hours=absent)

    return write_landing(
        spark, str(tmp_path_factory.mktemp("staffing")),
        timesheets=[sheet("s1", "ann", "2026-03-02", entry("s1", "Design", "C", "2026-03-02", "x", 4.0, taskKey="t1")),
                    sheet("s2", "ann", "2026-03-09", entry("s2", "Design", "C", "2026-03-09", "x", 2.0, taskKey="t1")),
                    sheet("s3", "ann", "2026-03-30"), sheet("s4", "ann", "2026-03-30"), sheet("s6", "ann", "soon"),
                    sheet("s5", "bob", "2026-03-02", entry("s5", "Design", "C", "2026-03-02", "x", 8.0, taskKey="t9"))],
        project_report=[dict(report_pos=0, page_key="0", fetched_at=T0, project_number="100", first_task_start_date="2026-10-01T00:00:00"),
                        dict(report_pos=1, page_key="0", fetched_at=T0, project_number="200", first_task_start_date="2026-10-01T00:00:00")],
        project_tasks=[task("t1", "Design", "2026-10-01T09:00:00", "2026-10-05T18:00:00", "ann", "bob", "ann"),
                       task("t2", "Design", "2026-11-30T23:00:00", "2026-12-05T18:00:00"),
                       task("t3", "Print", "2026-12-01T00:00:00", "2026-11-08T18:00:00", "cy"),
                       task("t4", "Print", "2026-11-15T00:00:00", None)],
        task_status=[dict(task_key="t1", request_key="100", fetched_at=T0, act_complete="2026-10-07T01:00:00")],
        staff_calendar=[day("ann", D(2026, 11, 15), 8.0, 3.0), day("ann", D(2026, 11, 30), 1.0), day("ann", D(2026, 12, 1), 8.0),
                        day("bob", D(2026, 11, 16), 7.5), day("bob", D(2026, 11, 14), 8.0)])


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_hours_include_the_last_day_and_unknown_names(spark, folder):
    assert rows(staffing.assignee_period_hours(spark, folder)) == [("ann", 6.0), ("bob", 7.5), ("cy", None)]


def test_forecast_by_half_month(spark, folder):
    assert rows(staffing.capacity_forecast(spark, folder)) == [
        (dt.date(2026, 11, 15), "Late November 2026", 2, 2, 0.0, 13.5),
        (dt.date(2026, 12, 1), "Early December 2026", 1, 0, 0.0, 8.0)]


def test_review_counts_assignees_once(spark, folder):
    # Ann's days of 4 and 2 hours give 3, Bob's day gives 8; his own hours went to another task.
    assert rows(staffing.finished_task_review(spark, folder)) == [("100", "t1", 2, 11.0, 6.0)]


def test_missing_weeks(spark, folder):
    assert rows(staffing.missing_timesheet_weeks(spark, folder)) == [("ann", dt.date(2026, 3, 16), 2)]


def test_progress(spark, folder):
    assert rows(staffing.project_progress(spark, folder)) == [("100", 4, 1, 1, 0.0, 14.0), ("200", 0, 0, 0, 0.0, 0.0)]


def test_candidates_need_free_hours(spark, folder):
    # Bob has logged more, but has 7.5 hours free for a task of 8.
    assert rows(staffing.staffing_candidates(spark, folder)) == [
        ("100", "t2", "Design", 1, "ann", 3.0, 6.0, 6.0), ("100", "t4", "Print", None, None, None, None, None)]
