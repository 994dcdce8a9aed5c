"""Batch jobs over a landing folder.

Each job takes a session and the folder holding the landed tables
(``<landing_dir>/<table>.parquet``) and returns a lazy DataFrame; optional
keyword parameters default to the standard run (see :class:`PlanParams`).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_engine.functions import period_label as label_of
from capacity_engine.functions import (
    normalize_project_number as normalize, ntz_literal, parse_wall_clock as parse,
    planning_period_end, planning_period_start,
)
from capacity_engine.operators import estimates as est
from capacity_engine.operators import fetch_log as fl
from capacity_engine.operators import model, planning, quality, quota, reporting
from capacity_engine.params import PlanParams
from capacity_engine.plans.landing import Landing
from capacity_engine.sources import scans
from capacity_engine.sources.landed import landed_as_of, previous_rows, read_landed
from capacity_engine.session import checkpoint_root
from capacity_engine.sources.schemas import LANDING_KEYS

DEFAULT = PlanParams()
DEFAULT_RUN_START = datetime(2026, 11, 8)


# Scans.
def scan_employees(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per listed employee key of the current staff-list pages."""
    return Landing(spark, landing_dir).employees


def scan_timesheets(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Timesheet headers of every employee's current landing."""
    return scans.scan_timesheets(Landing(spark, landing_dir).sheets)


def scan_time_entries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One typed row per time entry nested in current timesheets."""
    return scans.scan_time_entries(Landing(spark, landing_dir).sheets)


def scan_project_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed project table of the current report pages."""
    return Landing(spark, landing_dir).report


def scan_project_tasks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed planned tasks stamped with their requested project."""
    return Landing(spark, landing_dir).tasks


def scan_task_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed completion times stamped with their requested project."""
    return Landing(spark, landing_dir).status


def scan_task_users(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per assignee record of current planned tasks."""
    return Landing(spark, landing_dir).task_users


# Scalar functions applied to the tables.
def parse_wall_clock(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every distinct raw timestamp text of the plan's inputs with its parsed wall clock."""
    land = Landing(spark, landing_dir)
    texts = land.raw("project_report").select(F.col("first_task_start_date").alias("raw"))
    tasks = land.raw("project_tasks")
    for c in ("plan_start", "plan_complete", "act_start"):
        texts = texts.unionByName(tasks.select(F.col(c).alias("raw")))
    texts = texts.unionByName(land.raw("task_status").select(F.col("act_complete").alias("raw")))
    return texts.where(F.col("raw").isNotNull()).distinct().select("raw", parse("raw").alias("parsed"))


def normalize_project_number(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every distinct raw project number of the inputs with its normalised form."""
    land = Landing(spark, landing_dir)
    tasks = land.raw("project_tasks")
    texts = (
        land.raw("project_report").select(F.col("project_number").alias("raw"))
        .unionByName(tasks.select(F.col("request_key").alias("raw")))
        .unionByName(tasks.select(F.col("project_number").alias("raw")))
        .unionByName(land.raw("task_status").select(F.col("request_key").alias("raw")))
        .unionByName(land.raw("timesheets").select(
            F.explode(F.col("time_entries.projectNumber")).alias("raw")))
    )
    return texts.where(F.col("raw").isNotNull()).distinct().select("raw", normalize("raw").alias("normalized"))


def planning_period(spark: SparkSession, landing_dir: str) -> DataFrame:
    """For each landing-run day of the fetch log, the half-month a run that day plans."""
    days = read_landed(spark, landing_dir, "fetch_log").select(
        F.to_date("fetched_at").alias("run_date")).where(F.col("run_date").isNotNull()).distinct()
    return days.select("run_date", planning_period_start("run_date").alias("period_start"),
                       planning_period_end("run_date").alias("period_end"))


def period_label(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Label of every distinct planned-start day, as a planning period would be named."""
    days = Landing(spark, landing_dir).tasks.where(F.col("plan_start").isNotNull()) \
        .select(F.to_date("plan_start").alias("day")).distinct()
    return days.select("day", label_of("day").alias("label"))


# Estimates.
def timesheet_owners(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct (timesheet key, owner name) pairs of current timesheets."""
    return est.timesheet_owners(Landing(spark, landing_dir).sheets)


def name_time_entries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Time entries with their owner's name (raw work date text)."""
    return Landing(spark, landing_dir).estimate_chain["named_entries"]


def daily_task_hours(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hours per person, task, service and work day over the eleven keys."""
    return Landing(spark, landing_dir).estimate_chain["daily_totals"]


def effort_estimates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean daily total per person, task name and client."""
    return Landing(spark, landing_dir).estimate_chain["client_estimates"]


def user_task_estimates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Unweighted mean of per-client estimates per person and task name."""
    return Landing(spark, landing_dir).estimate_chain["user_task_estimates"]


# Planning.
def recent_projects(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Report rows of projects starting after as_of minus the history window."""
    return Landing(spark, landing_dir).recent(params)


def limit_projects(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """The first n recent projects in report order."""
    return planning.limit_projects(Landing(spark, landing_dir).recent(params), params.n_projects)


def exclude_client_tasks(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Planned tasks without client-facing names (unnamed tasks kept)."""
    tasks = Landing(spark, landing_dir).tasks
    return planning.exclude_client_tasks(tasks, params.client_pattern).select(
        "project_number", "task_key", "task_name")


def attach_completion(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Planned tasks with completion times from the same requested project."""
    land = Landing(spark, landing_dir)
    return planning.attach_completion(land.tasks, land.status).select(
        "project_number", "task_key", "task_name", "act_complete")


def attach_assignees(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Planned tasks expanded to one row per assignee."""
    land = Landing(spark, landing_dir)
    return planning.attach_assignees(land.tasks, land.task_users).select(
        "project_number", "task_key", "task_name", "user_name")


def task_assignments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All landed tasks with completion and one row per assignee."""
    land = Landing(spark, landing_dir)
    return planning.task_assignments(land.tasks, land.status, land.task_users)


def attach_estimates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every task assignment with the assignee's estimate for the task name."""
    land = Landing(spark, landing_dir)
    assigned = planning.task_assignments(land.tasks, land.status, land.task_users)
    return planning.attach_estimates(assigned, land.estimate_chain["user_task_estimates"]).select(
        "project_number", "task_key", "task_name", "user_name", "estimate")


def project_task_spine(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Every recent report row with its planned tasks, or one null-task row."""
    land = Landing(spark, landing_dir)
    return planning.project_task_spine(land.recent(params), land.tasks)


def capacity_plan(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """The DATA table: recent projects' tasks, completion, assignees and estimates."""
    return Landing(spark, landing_dir).plan(params)


def unassigned_tasks(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Plan rows without an assignee."""
    return planning.unassigned_tasks(capacity_plan(spark, landing_dir, params))


def period_filter(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Plan rows passing the historical period test (start on or after both bounds)."""
    return planning.period_filter(capacity_plan(spark, landing_dir, params), params.as_of)


def period_filter_intended(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Plan rows starting inside the coming period, its last day included."""
    return planning.period_filter_intended(capacity_plan(spark, landing_dir, params), params.as_of)


def unassigned_projects(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """UNASSIGNED as historically published."""
    return planning.unassigned_projects(capacity_plan(spark, landing_dir, params), params.as_of)


def unassigned_projects_intended(spark: SparkSession, landing_dir: str,
                                 params: PlanParams = DEFAULT) -> DataFrame:
    """Projects with an unassigned task starting in the coming period."""
    return planning.unassigned_projects_intended(capacity_plan(spark, landing_dir, params), params.as_of)


def interactive_capacity_plan_rows(spark: SparkSession, landing_dir: str,
                                   params: PlanParams = DEFAULT) -> DataFrame:
    """Plan rows of an interactive run that fetched tasks for the first n recent projects."""
    land = Landing(spark, landing_dir)
    recent = land.recent(params)
    return planning.interactive_capacity_plan(
        recent, planning.limit_projects(recent, params.n_projects), land.tasks, land.status,
        land.task_users, land.estimate_chain["user_task_estimates"], params.client_pattern)


# Quota.
def quota_window_count(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Attempts of the same quota in the trailing 15 minutes, per attempt."""
    return quota.quota_window_count(read_landed(spark, landing_dir, "api_attempts"))


def quota_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Calls left and retry time per attempt."""
    return quota.quota_status(read_landed(spark, landing_dir, "api_attempts"))


def quota_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily per-quota summary of exhausted allowances."""
    return quota.quota_violations(quota_status(spark, landing_dir))


# Fetch log.
def fetch_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per-request audit without bodies."""
    return fl.fetch_audit(read_landed(spark, landing_dir, "fetch_log"))


def fetch_latency_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exact request and latency figures per endpoint."""
    return fl.fetch_latency_stats(read_landed(spark, landing_dir, "fetch_log"))


def fetch_latency_percentiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate latency percentiles per endpoint."""
    return fl.fetch_latency_percentiles(read_landed(spark, landing_dir, "fetch_log"))


def error_body_messages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Kind, error and message of every logged response body."""
    return fl.error_body_messages(read_landed(spark, landing_dir, "fetch_log"))


def payload_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Requests and records the plan cannot use, with the reason."""
    land = Landing(spark, landing_dir)
    return fl.payload_rejects(land.raw("fetch_log"), land.sheets, land.current("project_report"))


def former_staff(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Listed employees whose timesheet request is refused."""
    land = Landing(spark, landing_dir)
    return fl.former_staff(land.employees, land.raw("fetch_log"))


def plan_fetch_requests(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Keyed requests a landing run must make."""
    land = Landing(spark, landing_dir)
    return fl.plan_fetch_requests(land.current("employees"), land.current("project_report"),
                                  params.as_of, params.history_days)


def resume_landing(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT,
                   run_start: datetime = DEFAULT_RUN_START) -> DataFrame:
    """Planned requests still lacking a successful response since run_start."""
    planned = plan_fetch_requests(spark, landing_dir, params)
    return fl.resume_landing(planned, read_landed(spark, landing_dir, "fetch_log"), run_start)


# Data quality.
def duplicate_employee_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Employee keys listed more than once."""
    return quality.duplicate_employee_keys(Landing(spark, landing_dir).employees)


def timesheet_owner_conflicts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Timesheet keys carrying several owner names across landings."""
    land = Landing(spark, landing_dir)
    return quality.timesheet_owner_conflicts(land.raw("timesheets"), land.sheets)


def orphan_time_entries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sheets whose entries point to no known timesheet."""
    land = Landing(spark, landing_dir)
    return quality.orphan_time_entries(scans.time_entries_raw(land.sheets),
                                       est.timesheet_owners(land.sheets))


def dropped_hours_by_key(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Entries and hours lost to each missing daily key."""
    return quality.dropped_hours_by_key(Landing(spark, landing_dir).estimate_chain["named_entries"])


def task_key_collisions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Task keys used by more than one project."""
    return quality.task_key_collisions(Landing(spark, landing_dir).tasks)


def task_status_mismatches(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Tasks without completion records and completion records without tasks."""
    land = Landing(spark, landing_dir)
    return quality.task_status_mismatches(land.tasks, land.status)


def unknown_entry_projects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Projects with logged hours that the report does not list."""
    land = Landing(spark, landing_dir)
    return quality.unknown_entry_projects(scans.time_entries_raw(land.sheets), land.report)


def timestamp_parse_failures(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Missing and unparseable raw timestamps per column."""
    land = Landing(spark, landing_dir)
    tables = {t: land.current(t) for t in ("project_report", "project_tasks", "task_status")}
    return quality.timestamp_parse_failures(tables)


def superseded_landings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landing keys landed more than once and the rows their latest landing replaces."""
    land = Landing(spark, landing_dir)
    return quality.superseded_landings({t: (land.raw(t), k) for t, k in LANDING_KEYS.items()})


def repeated_landed_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exact repeated rows per landed table."""
    land = Landing(spark, landing_dir)
    names = ["employees", "timesheets", "project_report", "project_tasks", "task_status",
             "fetch_log", "api_attempts"]
    return quality.repeated_landed_rows({t: land.raw(t) for t in names})


def replanned_tasks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Tasks whose plan or assignees changed between a project's two latest landings."""
    return quality.replanned_tasks(read_landed(spark, landing_dir, "project_tasks"))


def assignees_without_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Assignee names matching no timesheet owner, with a likely intended name."""
    land = Landing(spark, landing_dir)
    return quality.assignees_without_history(land.task_users, est.timesheet_owners(land.sheets))


# Reports.
def estimate_coverage(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Assigned and estimated plan rows per project."""
    return reporting.estimate_coverage(capacity_plan(spark, landing_dir, params))


def user_period_load(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Tasks starting in the coming period and their estimate sum per assignee."""
    return reporting.user_period_load(period_filter_intended(spark, landing_dir, params))


def project_logged_hours(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Logged hours, entries and people per project."""
    return reporting.project_logged_hours(Landing(spark, landing_dir).estimate_chain["named_entries"])


def approx_active_staff_per_week(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate distinct people with a timesheet per week."""
    return reporting.approx_active_staff_per_week(scan_timesheets(spark, landing_dir))


def daily_hours_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily totals per person and task."""
    return reporting.daily_hours_quantiles(Landing(spark, landing_dir).estimate_chain["daily_totals"])


def stage_row_counts(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Row counts of each stage of a planning run."""
    land = Landing(spark, landing_dir)
    chain = land.estimate_chain
    plan = land.plan(params)
    return reporting.stage_row_counts({
        "employees": land.employees,
        "named_entries": chain["named_entries"],
        "daily_totals": chain["daily_totals"],
        "client_estimates": chain["client_estimates"],
        "user_task_estimates": chain["user_task_estimates"],
        "recent_projects": land.recent(params),
        "plan_rows": plan,
        "unassigned": planning.unassigned_projects(plan, params.as_of),
    })


# Model.
def hours_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Predicted daily hours for the held-out (recent) daily totals."""
    checkpoint_root(spark)
    return model.hours_model(Landing(spark, landing_dir).estimate_chain["daily_totals"])


def estimate_drift(spark: SparkSession, landing_dir: str, before: datetime | None = None) -> DataFrame:
    """How person and task estimates moved with the latest landing run.

    The previous state is the timesheet landings fetched before ``before``
    (default: midnight of the latest landing day); the current state is all
    landings. Both are computed for the people whom later landings can concern;
    the estimates of all others are the same in both.
    """
    sheets = read_landed(spark, landing_dir, "timesheets")
    if before is None:
        cutoff = sheets.agg(F.max(F.to_date("fetched_at")).cast("timestamp_ntz")).first()[0]
    else:
        cutoff = before
    land = Landing(spark, landing_dir)
    if cutoff is None:
        current = land.estimate_chain["user_task_estimates"]
        return est.estimate_drift(current.limit(0), current)
    since = ntz_literal(cutoff)
    people = est.people_landed_since(sheets, since)
    previous, current = (est.estimates_from_sheets(s, people=people)["user_task_estimates"]
                         for s in (landed_as_of(sheets, "request_key", since), land.sheets))
    return est.estimate_drift(previous, current)


def plan_changes(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Plan rows (without estimates) that the latest landing of each project added or removed.

    Tasks and completions are compared with the landing before of the same project; a
    project that landed once has no changes.
    """
    land = Landing(spark, landing_dir)
    tasks, status = (previous_rows(land.raw(t), LANDING_KEYS[t]) for t in ("project_tasks", "task_status"))
    no_estimates = spark.createDataFrame([], "user_name string, task_name string, estimate double")

    def plan(tasks: DataFrame, status: DataFrame) -> DataFrame:
        return planning.capacity_plan(
            land.recent(params), scans.scan_project_tasks(tasks), scans.scan_task_status(status),
            scans.scan_task_users(tasks), no_estimates, params.client_pattern)

    return planning.plan_changes(plan(tasks, status), plan(land.current("project_tasks"), land.current("task_status")))
