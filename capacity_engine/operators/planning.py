"""Planning: recent projects, their tasks, assignees, estimates and the plan.

All project joins are keyed by the normalised project number the tasks were
*requested* for, plus the exact task key, so task keys never match across
projects. Joins that keep rows without a partner are written as an inner
join plus the unmatched remainder wherever the partner side can be skewed
(one project may hold a large share of the tasks): AQE can split skewed
partitions of an inner join on either side, but not the build side of an
outer join.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capacity_engine.functions import (
    normalize_project_number, ntz_literal, parse_wall_clock, planning_period_end, planning_period_start,
)

PLAN_COLUMNS = [
    "project_number", "task_key", "task_name", "plan_start", "plan_complete",
    "act_start", "act_complete", "user_name", "estimate",
]

TASK_COLUMNS = ["task_key", "task_name", "plan_start", "plan_complete", "act_start"]


def history_cutoff(as_of: datetime, history_days: int) -> datetime:
    return as_of - timedelta(days=history_days)


def period_bounds(as_of: datetime) -> tuple[Column, Column]:
    """(start, end) of the coming half-month as constant-folded NTZ columns."""
    day = ntz_literal(as_of)
    return planning_period_start(day), planning_period_end(day)


def recent_projects(report: DataFrame, as_of: datetime, history_days: int = 365) -> DataFrame:
    """Report rows whose first task starts strictly after as_of minus the history.

    ``report`` is a scan of the project report (normalised numbers, parsed
    starts). Future starts and repeated listings stay; null numbers go.
    """
    cutoff = ntz_literal(history_cutoff(as_of, history_days))
    return report.where(
        (F.col("first_task_start_date") > cutoff) & F.col("project_number").isNotNull()
    ).select("report_pos", "project_number")


def limit_projects(recent: DataFrame, n: int = 50) -> DataFrame:
    """The n recent projects with the smallest report positions (a top-n, by design)."""
    return recent.orderBy("report_pos").limit(n)


def exclude_client_tasks(tasks: DataFrame, pattern: str) -> DataFrame:
    """Drop tasks whose name contains a match of ``pattern``; unnamed tasks stay."""
    return tasks.where(~F.coalesce(F.col("task_name").rlike(pattern), F.lit(False)))


def attach_completion(tasks: DataFrame, status: DataFrame) -> DataFrame:
    """Completion time per task within its requested project; several matches give several rows."""
    s = status.select("project_number", "task_key", "act_complete")
    return tasks.join(s, ["project_number", "task_key"], "left")


def attach_assignees(tasks: DataFrame, users: DataFrame) -> DataFrame:
    """One row per assignee record with the task's key in the same project; none gives a null name."""
    u = users.where(F.col("task_key").isNotNull()).select("project_number", "task_key", "user_name")
    return tasks.join(u, ["project_number", "task_key"], "left")


def task_assignments(tasks: DataFrame, status: DataFrame, users: DataFrame,
                     task_fields: tuple[str, ...] = ()) -> DataFrame:
    """Tasks with completion and one row per assignee, over every fetched project.

    Both joins use (project_number, task_key), so the task side is shuffled
    once and the second join reuses that partitioning.
    """
    return attach_assignees(attach_completion(tasks, status), users).select(
        "project_number", *TASK_COLUMNS, "act_complete", "user_name", *task_fields
    )


def attach_estimates(assignments: DataFrame, estimates: DataFrame) -> DataFrame:
    """The assignee's estimate for the exact task name; the row count is unchanged.

    The estimate table has one row per (user_name, task_name), so the left
    join cannot multiply rows.
    """
    e = estimates.select("user_name", "task_name", "estimate")
    return assignments.join(e, ["user_name", "task_name"], "left")


def project_task_spine(recent: DataFrame, tasks: DataFrame) -> DataFrame:
    """Every recent report row with its tasks; projects without tasks get null task columns."""
    t = tasks.select("project_number", "task_key", "task_name", "plan_start")
    matched = recent.join(t, "project_number", "inner")
    return matched.unionByName(_without_tasks(recent, tasks), allowMissingColumns=True).select(
        "report_pos", "project_number", "task_key", "task_name", "plan_start"
    )


def _without_tasks(recent: DataFrame, tasks: DataFrame) -> DataFrame:
    # Distinct project numbers first: a partial aggregate, so a project with
    # a huge task list is one row before the anti join's shuffle.
    with_tasks = tasks.select("project_number").distinct()
    return recent.join(with_tasks, "project_number", "left_anti")


def capacity_plan(recent: DataFrame, tasks: DataFrame, status: DataFrame, users: DataFrame,
                  estimates: DataFrame, client_pattern: str, carry: tuple[str, ...] = (),
                  task_fields: tuple[str, ...] = ()) -> DataFrame:
    """The DATA table: recent projects' tasks with completion, assignees and estimates.

    A report row whose project has no landed tasks gives one row with null
    task columns. Client-facing tasks are dropped after the spine is formed,
    so a project whose tasks are all client tasks disappears from the plan.
    ``carry`` names columns of ``recent`` kept on every plan row, ``task_fields``
    further columns of ``tasks``.
    """
    # Landings of years build up; only recent projects' tasks go through the joins.
    listed = recent.select("project_number").distinct()
    kept = exclude_client_tasks(tasks, client_pattern).join(listed, "project_number", "left_semi")
    assigned = attach_estimates(task_assignments(kept, status, users, task_fields), estimates)
    matched = assigned.join(recent.select("project_number", *carry), "project_number", "inner")
    empty = _without_tasks(recent, tasks).select("project_number", *carry)
    return matched.select(*PLAN_COLUMNS, *carry, *task_fields).unionByName(empty, allowMissingColumns=True)


def unassigned_tasks(plan: DataFrame) -> DataFrame:
    """Plan rows without an assignee, projects without tasks included."""
    return plan.where(F.col("user_name").isNull())


def period_filter(plan: DataFrame, as_of: datetime) -> DataFrame:
    """The historical test: planned start on or after both the period start and its end."""
    start, end = period_bounds(as_of)
    return plan.where((F.col("plan_start") >= start) & (F.col("plan_start") >= end))


def period_filter_intended(plan: DataFrame, as_of: datetime) -> DataFrame:
    """Planned start inside the coming period, any time on its last day included."""
    start, end = period_bounds(as_of)
    return plan.where(
        (F.col("plan_start") >= start) & (F.col("plan_start") < end + F.expr("INTERVAL 1 DAY"))
    )


def unassigned_projects(plan: DataFrame, as_of: datetime) -> DataFrame:
    """UNASSIGNED as historically published: projects with a task starting on or after the period end."""
    return period_filter(plan, as_of).select("project_number").distinct()


def unassigned_projects_intended(plan: DataFrame, as_of: datetime) -> DataFrame:
    """Projects with an unassigned task starting inside the coming period."""
    return unassigned_tasks(period_filter_intended(plan, as_of)).select("project_number").distinct()


def unassigned_for_rule(plan: DataFrame, as_of: datetime, rule: str) -> DataFrame:
    if rule == "intended":
        return unassigned_projects_intended(plan, as_of)
    return unassigned_projects(plan, as_of)


def interactive_capacity_plan(recent: DataFrame, limited: DataFrame, tasks: DataFrame,
                              status: DataFrame, users: DataFrame, estimates: DataFrame,
                              client_pattern: str) -> DataFrame:
    """The plan of an interactive run that fetched tasks for ``limited`` report rows only.

    Report rows in ``limited`` get their full plan rows; every other recent
    row appears once with null task columns, as if its tasks were never
    fetched. ``limited`` is a top-n (n rows at most), so it is broadcast.
    """
    chosen = F.broadcast(limited.select("report_pos"))
    fetched = recent.join(chosen, "report_pos", "left_semi")
    skipped = recent.join(chosen, "report_pos", "left_anti").select("project_number")
    plan = capacity_plan(fetched, tasks, status, users, estimates, client_pattern)
    return plan.unionByName(skipped, allowMissingColumns=True)


def plan_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Plan rows added or removed between two plans, compared as multisets.

    Rows are compared on everything but the estimate (estimate moves are the
    job of ``estimate_drift``, and floating sums never compare exactly).
    ``exceptAll`` keeps repeated rows' multiplicities and runs as a
    distributed aggregation.
    """
    keys = [c for c in PLAN_COLUMNS if c != "estimate"]
    before, after = previous.select(*keys), current.select(*keys)
    return after.exceptAll(before).select(F.lit("added").alias("change"), *keys).unionByName(
        before.exceptAll(after).select(F.lit("removed").alias("change"), *keys))


def task_versions(landed_tasks: DataFrame) -> DataFrame:
    """Every version of each planned task, over all landings, with the time from and to which it was current.

    A landing of a project is current until its next one. A version that stays the same over several
    landings has one row; one that disappears and returns has two.
    """
    names = F.filter(F.col("task_users.user_name"), lambda name: name.isNotNull())
    version = ["request_key", "task_key", "task_name", "plan_start", "plan_complete", "act_start", "assignees"]
    seen = landed_tasks.select(
        "request_key", "task_key", "task_name", *[parse_wall_clock(c).alias(c) for c in ("plan_start", "plan_complete", "act_start")],
        F.when(F.size(names) > 0, F.array_join(F.array_sort(names), "; ")).alias("assignees"), "fetched_at").distinct()
    in_time = Window.partitionBy("request_key").orderBy("fetched_at")
    landings = landed_tasks.select("request_key", "fetched_at").distinct().select(
        "*", F.row_number().over(in_time).alias("landing"), F.lead("fetched_at").over(in_time).alias("next_at"))
    # Landings in a row and the places of a version's rows count up together, so their difference marks a run.
    place = F.row_number().over(Window.partitionBy(*version).orderBy("landing"))
    runs = seen.join(landings, ["request_key", "fetched_at"]).withColumn("run", F.col("landing") - place)
    return runs.groupBy(*version, "run").agg(
        F.min("fetched_at").alias("valid_from"), F.max_by("next_at", "landing").alias("valid_to")).select(
        "request_key", normalize_project_number("request_key").alias("project_number"), *version[1:], "valid_from", "valid_to")
