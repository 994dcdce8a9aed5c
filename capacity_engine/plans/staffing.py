"""Jobs that set the plan beside the staff calendar, and reviews of past work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_engine.operators import estimates as est
from capacity_engine.operators import forecasts, planning, reporting, staffing
from capacity_engine.params import PlanParams
from capacity_engine.plans.landing import Landing
from capacity_engine.session import checkpoint_root
from capacity_engine.sources import scans

DEFAULT = PlanParams()


def assignee_period_hours(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Hours each assignee has in the coming period, to set beside their planned load."""
    land = Landing(spark, landing_dir)
    return staffing.assignee_period_hours(land.task_users, land.raw("staff_calendar"), params.as_of)


def capacity_forecast(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Planned against available hours for every coming half-month, so that bottlenecks show early."""
    land = Landing(spark, landing_dir)
    return staffing.capacity_forecast(land.plan(params), land.raw("staff_calendar"), params.as_of)


def delivery_forecast(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """When each open task will be done, so that late deliveries show early."""
    land = Landing(spark, landing_dir)
    return forecasts.delivery_forecast(land.plan(params), land.raw("staff_calendar"), params.as_of)


def service_demand_forecast(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Hours each service will need in the coming half-months, much of which isn't planned yet."""
    return forecasts.service_demand_forecast(scans.scan_time_entries(Landing(spark, landing_dir).sheets), params.as_of)


def staff_utilisation(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Share of each person's available time that went into client work, by past half-month."""
    land = Landing(spark, landing_dir)
    return staffing.staff_utilisation(land.estimate_chain["named_entries"], land.raw("staff_calendar"), params.as_of)


def finished_task_review(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How far finished tasks ran over their estimates and dates."""
    land = Landing(spark, landing_dir)
    assignments = planning.task_assignments(land.tasks, land.status, land.task_users)
    return staffing.finished_task_review(assignments, land.estimate_chain["user_task_estimates"],
                                         scans.time_entries_raw(land.sheets))


def missing_timesheet_weeks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Weeks for which employees still owe a timesheet."""
    return staffing.missing_timesheet_weeks(scans.scan_timesheets(Landing(spark, landing_dir).sheets))


def project_progress(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Where each planned project stands, for the project review."""
    land = Landing(spark, landing_dir)
    logged = reporting.project_logged_hours(land.estimate_chain["named_entries"])
    return staffing.project_progress(land.plan(params), logged, params.as_of)


def staffing_candidates(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT, k: int = 3) -> DataFrame:
    """Who could take each unassigned task of the coming period."""
    checkpoint_root(spark)
    land, hours = Landing(spark, landing_dir), F.sum("actual_hours").alias("actual_hours")
    # Entries are summed once, for the plan, the estimates and the logged hours.
    work = est.user_task_estimates(est.effort_estimates(land.estimate_chain["daily_totals"], hours), hours).checkpoint()
    rows = planning.period_filter_intended(land.plan(params, work), params.as_of)
    return staffing.staffing_candidates(rows, reporting.user_period_load(rows), land.raw("staff_calendar"),
                                        work.drop("actual_hours"), work.drop("estimate"), params.as_of, k)
