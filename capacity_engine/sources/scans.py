"""Flattening current landings into typed tables.

Each scan takes the *current* rows of a landed table (see
:func:`capacity_engine.sources.landed.current_rows`) and returns one typed row
per record or nested element. Text keeps the API's raw form except where a
column is documented as parsed or normalised. ``extra`` names input columns
passed through unchanged (an ingest carries its landing identity this way).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capacity_engine.functions import normalize_project_number, parse_wall_clock

DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"

# Payload field of each flattened time-entry column.
ENTRY_FIELDS = [
    ("time_sheet_key", "timeSheetKey"),
    ("project_full_name", "projectFullName"),
    ("project_number", "projectNumber"),
    ("task_id", "taskID"),
    ("work_date", "workDate"),
    ("service_code", "serviceCode"),
    ("service_description", "serviceDescription"),
    ("task_name", "taskName"),
    ("campaign_name", "campaignName"),
    ("client_name", "clientName"),
    ("task_key", "taskKey"),
    ("actual_hours", "actualHours"),
]


def _size_or_null(arr: str) -> "F.Column":
    return F.when(F.col(arr).isNull(), F.lit(None).cast("int")).otherwise(F.size(arr))


def scan_employees(current_employees: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per listed employee key; keys listed twice stay twice."""
    return current_employees.select("employee_key", "page_key", *extra)


def scan_timesheets(current_sheets: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Timesheet headers: one row per sheet record, with its entry count."""
    return current_sheets.select(
        "timesheet_key", "request_key", "user_name",
        F.when(F.col("week_start").rlike(DATE_TEXT), F.col("week_start").try_cast("date"))
        .alias("week_start"),
        "sheet_status",
        _size_or_null("time_entries").alias("n_entries"),
        *extra,
    )


def time_entries_raw(current_sheets: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every nested time entry with its sheet's keys; ``work_date`` stays raw text."""
    exploded = current_sheets.select(
        "timesheet_key", "request_key", *extra,
        F.posexplode("time_entries").alias("entry_pos", "e"),
    )
    return exploded.select(
        "timesheet_key", "request_key", F.col("entry_pos").cast("int").alias("entry_pos"),
        *[F.col(f"e.{src}").alias(dst) for dst, src in ENTRY_FIELDS], *extra,
    )


def scan_time_entries(current_sheets: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per time entry; ``work_date`` parsed as wall clock."""
    return time_entries_raw(current_sheets, extra).withColumn("work_date", parse_wall_clock("work_date"))


def scan_project_report(current_report: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed project table keeping the raw number and the record's position."""
    return current_report.select(
        "report_pos",
        normalize_project_number("project_number").alias("project_number"),
        F.col("project_number").alias("raw_project_number"),
        parse_wall_clock("first_task_start_date").alias("first_task_start_date"),
        "project_name", "client_name", *extra,
    )


def scan_project_tasks(current_tasks: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Planned tasks stamped with the (normalised) project they were requested for."""
    return current_tasks.select(
        normalize_project_number("request_key").alias("project_number"),
        "request_key", "task_key", "task_name",
        parse_wall_clock("plan_start").alias("plan_start"),
        parse_wall_clock("plan_complete").alias("plan_complete"),
        parse_wall_clock("act_start").alias("act_start"),
        normalize_project_number("project_number").alias("payload_project_number"),
        F.when(F.col("task_users").isNull(), F.lit(0)).otherwise(F.size("task_users")).cast("int")
        .alias("n_users"),
        *extra,
    )


def scan_task_users(current_tasks: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per assignee record nested in a planned task."""
    return current_tasks.select(
        normalize_project_number("request_key").alias("project_number"),
        F.col("task_key").alias("row_task_key"),
        F.explode("task_users").alias("u"), *extra,
    ).select("project_number", "row_task_key", F.col("u.task_key").alias("task_key"),
             F.col("u.user_name").alias("user_name"), *extra)


def scan_task_status(current_status: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Completion time per task from the second task endpoint."""
    return current_status.select(
        normalize_project_number("request_key").alias("project_number"),
        "request_key", "task_key",
        parse_wall_clock("act_complete").alias("act_complete"),
        *extra,
    )
