"""Plan changes on a small landing made up for the test."""

import datetime as dt

from capacity_engine.plans import jobs
from landing import T0, write_landing


def test_each_project_is_compared_with_its_own_landing_before(spark, scratch):
    def task(key, project, fetched_at, *users):
        return dict(task_key=key, request_key=project, fetched_at=fetched_at, project_number=project, task_name="Design",
                    task_users=[dict(task_key=key, user_name=u) for u in users])

    second, third = T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=9)
    folder = write_landing(
        spark, f"{scratch}/in",
        project_report=[dict(report_pos=k, page_key="0", fetched_at=T0, project_number=p, first_task_start_date="2026-10-01T00:00:00")
                        for k, p in enumerate(["1", "2", "3"])],
        project_tasks=[task("a", "1", T0, "ann"), task("b", "1", T0), task("a", "1", second, "ann"), task("c", "1", second, "bob"),
                       task("x", "2", third, "ann"), task("y", "3", T0), task("y", "3", second)],
        task_status=[dict(task_key="y", request_key="3", fetched_at=T0),
                     dict(task_key="y", request_key="3", fetched_at=second, act_complete="2026-10-02T00:00:00")])
    got = sorted((r.change, r.project_number, r.task_key, r.user_name or "", r.act_complete is not None)
                 for r in jobs.plan_changes(spark, folder).collect())
    assert got == [("added", "1", "c", "bob", False), ("added", "3", "y", "", True),
                   ("removed", "1", "b", "", False), ("removed", "3", "y", "", False)]
