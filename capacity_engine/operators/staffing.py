"""Planned work beside the staff's calendar, and reviews of how plans turned out."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capacity_engine.functions import normalize_project_number, ntz_literal, parse_wall_clock, period_label
from capacity_engine.operators.planning import period_bounds


def _available() -> Column:
    """Scheduled minus absent hours; missing hours count as 0."""
    hours = F.coalesce("scheduled_hours", F.lit(0.0)) - F.coalesce("absent_hours", F.lit(0.0))
    return F.sum(hours).alias("available_hours")


def available_hours(calendar: DataFrame, as_of: datetime) -> DataFrame:
    """Hours of each calendar name in the coming period, its last day included."""
    start, end = period_bounds(as_of)
    inside = (F.col("day") >= start) & (F.col("day") < end + F.expr("INTERVAL 1 DAY"))
    return calendar.where(inside & F.col("user_name").isNotNull()).groupBy("user_name").agg(_available())


def assignee_period_hours(users: DataFrame, calendar: DataFrame, as_of: datetime) -> DataFrame:
    """Hours of every assignee in the coming period; null for a name that the calendar lacks."""
    names = users.where(F.col("user_name").isNotNull()).select("user_name").distinct()
    return names.join(available_hours(calendar, as_of), "user_name", "left")


def half_month(day: str) -> Column:
    """First day of the half-month (from the 1st or the 15th) that holds ``day``."""
    first = F.trunc(day, "MM")
    return F.when(F.dayofmonth(day) < 15, first).otherwise(F.date_add(first, 14))


def capacity_forecast(plan: DataFrame, calendar: DataFrame, as_of: datetime) -> DataFrame:
    """Planned and available hours of all staff for each coming half-month in which a task starts."""
    start, _ = period_bounds(as_of)
    planned = plan.where(F.col("plan_start") >= start).groupBy(half_month("plan_start").alias("period_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("user_name").isNull(), True)).alias("n_unassigned"),
        F.coalesce(F.sum("estimate"), F.lit(0.0)).alias("planned_hours"))
    staff = calendar.where(F.col("day") >= start).groupBy(half_month("day").alias("period_start")).agg(_available())
    return planned.join(staff, "period_start", "left").select(
        "period_start", period_label("period_start").alias("period_label"), "n_rows", "n_unassigned",
        "planned_hours", "available_hours")


def staff_utilisation(named_entries: DataFrame, calendar: DataFrame, as_of: datetime) -> DataFrame:
    """Available, logged and internal hours of each person for every half-month before ``as_of``.

    Both sides are summed before they meet. Hours for the client "Internal" are no client work.
    """
    today, period = ntz_literal(as_of.date()), ["user_name", "period_start"]
    staff = calendar.where((F.col("day") < today) & F.col("user_name").isNotNull()).groupBy(
        "user_name", half_month("day").alias("period_start")).agg(_available())
    internal = F.when(F.lower("client_name") == "internal", F.col("actual_hours"))
    logged = named_entries.withColumn("day", parse_wall_clock("work_date")).where(F.col("day") < today).groupBy(
        "user_name", half_month("day").alias("period_start")).agg(
        F.sum("actual_hours").alias("logged_hours"), F.sum(internal).alias("internal_hours"))
    both = staff.join(logged, period, "left").na.fill(0.0, ["logged_hours", "internal_hours"])
    share = (F.col("logged_hours") - F.col("internal_hours")) / F.when(F.col("available_hours") > 0, F.col("available_hours"))
    return both.select(*period, "available_hours", "logged_hours", "internal_hours", share.alias("utilisation"))


def finished_task_review(assignments: DataFrame, estimates: DataFrame, entries: DataFrame) -> DataFrame:
    """Days late, estimated and logged hours of every finished task.

    Estimates count once for each assignee and task name, logged entries each time,
    whoever logged them. Both are summed before they meet the task.
    """
    task = ["project_number", "task_key"]
    pairs = assignments.groupBy(*task, "user_name", "task_name").agg(
        F.max("act_complete").alias("done"), F.max("plan_complete").alias("due"))
    finished = (pairs.join(estimates.select("user_name", "task_name", "estimate"), ["user_name", "task_name"], "left")
                .groupBy(*task).agg(F.max("done").alias("done"), F.max("due").alias("due"), F.sum("estimate").alias("estimated_hours"))
                .where("done IS NOT NULL"))
    logged = entries.groupBy(normalize_project_number("project_number").alias("project_number"), "task_key").agg(
        F.sum("actual_hours").alias("logged_hours"))
    return finished.join(logged, task, "left").select(
        *task, F.date_diff(F.to_date("done"), F.to_date("due")).alias("days_late"), "estimated_hours",
        F.coalesce("logged_hours", F.lit(0.0)).alias("logged_hours"))


def missing_timesheet_weeks(sheets: DataFrame) -> DataFrame:
    """Runs of weeks without a sheet between two sheets of one employee."""
    weeks = sheets.where("request_key IS NOT NULL AND week_start IS NOT NULL").select(
        F.col("request_key").alias("employee_key"), "week_start").distinct()
    following = F.lead("week_start").over(Window.partitionBy("employee_key").orderBy("week_start"))
    days = F.date_diff("following", "week_start")
    return weeks.withColumn("following", following).where(days >= 14).select(
        "employee_key", F.date_add("week_start", 7).alias("first_missing_week"),
        (F.floor(days / 7) - 1).cast("int").alias("n_weeks"))


def project_progress(plan: DataFrame, logged: DataFrame, as_of: datetime) -> DataFrame:
    """Finished and overdue tasks, open estimates and logged hours of each planned project.

    ``logged`` gives ``hours`` by project. The plan is grouped by assignee, task and
    project in turn, so that repeated rows and several assignees multiply nothing.
    """
    due = [F.max("done").alias("done"), F.max("due").alias("due")]
    shares = plan.groupBy("project_number", "task_key", "task_name", "user_name").agg(
        F.max("act_complete").alias("done"), F.max("plan_complete").alias("due"), F.max("estimate").alias("estimate"))
    tasks = shares.groupBy("project_number", "task_key").agg(*due, F.sum("estimate").alias("estimate"))
    is_task, is_open = F.col("task_key").isNotNull(), F.col("done").isNull()
    projects = tasks.groupBy("project_number").agg(
        F.count("task_key").alias("n_tasks"),
        F.count(F.when(is_task & ~is_open, True)).alias("n_done"),
        F.count(F.when(is_task & is_open & (F.col("due") < ntz_literal(as_of)), True)).alias("n_overdue"),
        F.coalesce(F.sum(F.when(is_task & is_open, F.col("estimate"))), F.lit(0.0)).alias("open_hours"))
    hours = logged.select("project_number", F.col("hours").alias("logged_hours"))
    return projects.join(hours, "project_number", "left").na.fill(0.0, ["logged_hours"])


def staffing_candidates(period_rows: DataFrame, load: DataFrame, calendar: DataFrame, estimates: DataFrame,
                        daily: DataFrame, as_of: datetime, k: int = 3) -> DataFrame:
    """For each unassigned task of the period, the ``k`` most experienced people with enough free hours.

    Who qualifies depends on the task's name alone, so people are ranked once per name
    and tasks look their name up. A task without candidates has one row with nulls.
    ``daily`` gives ``actual_hours`` by person and task name, by day or in larger sums.
    """
    open_tasks = period_rows.where("user_name IS NULL AND task_key IS NOT NULL AND task_name IS NOT NULL").select(
        "project_number", "task_key", "task_name").distinct()
    free = available_hours(calendar, as_of).join(load.select("user_name", "sum_estimate"), "user_name", "left").select(
        "user_name", (F.col("available_hours") - F.coalesce("sum_estimate", F.lit(0.0))).alias("free_hours"))
    logged = daily.groupBy("user_name", "task_name").agg(F.sum("actual_hours").alias("logged_hours"))
    best = Window.partitionBy("task_name").orderBy(F.desc("logged_hours"), "user_name")
    ranked = (estimates.join(open_tasks.select("task_name").distinct(), "task_name", "left_semi")
              .join(free, "user_name").where("free_hours >= estimate").join(logged, ["user_name", "task_name"])
              .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k))
    return open_tasks.join(ranked, "task_name", "left").select(
        "project_number", "task_key", "task_name", "place", "user_name", "estimate", "free_hours", "logged_hours")
