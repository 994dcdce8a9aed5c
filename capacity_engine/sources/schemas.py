"""Declared schemas of the landed API tables.

Landings are read with these schemas instead of inferring them, so a field
that is missing from one landing comes back as null instead of changing the
table's shape. Payload field names keep the API's own spelling and case.
"""

from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)


def _s(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


TIME_ENTRY = StructType(
    _s("timeSheetKey", "projectFullName", "projectNumber", "taskID", "workDate",
       "serviceCode", "serviceDescription", "taskName", "campaignName", "clientName",
       "taskKey")
    + [StructField("actualHours", DoubleType(), True)]
)

TASK_USER = StructType(_s("task_key", "user_name"))

LANDED_SCHEMAS: dict[str, StructType] = {
    "employees": StructType(
        _s("employee_key", "page_key") + [StructField("fetched_at", TimestampNTZType(), True)]
    ),
    "timesheets": StructType(
        _s("timesheet_key", "request_key")
        + [StructField("fetched_at", TimestampNTZType(), True)]
        + _s("user_name", "week_start", "sheet_status")
        + [StructField("time_entries", ArrayType(TIME_ENTRY, True), True)]
    ),
    "project_report": StructType(
        [StructField("report_pos", LongType(), True)]
        + _s("page_key")
        + [StructField("fetched_at", TimestampNTZType(), True)]
        + _s("project_number", "first_task_start_date", "project_name", "client_name")
    ),
    "project_tasks": StructType(
        _s("task_key", "request_key")
        + [StructField("fetched_at", TimestampNTZType(), True)]
        + _s("project_number", "task_name", "plan_start", "plan_complete", "act_start")
        + [StructField("task_users", ArrayType(TASK_USER, True), True)]
    ),
    "task_status": StructType(
        _s("task_key", "request_key")
        + [StructField("fetched_at", TimestampNTZType(), True)]
        + _s("act_complete")
    ),
    "fetch_log": StructType(
        [StructField("request_id", LongType(), True)]
        + _s("endpoint", "request_key")
        + [StructField("fetched_at", TimestampNTZType(), True),
           StructField("status_code", IntegerType(), True)]
        + _s("reason")
        + [StructField("elapsed_ms", LongType(), True)]
        + _s("body")
    ),
    "api_attempts": StructType([
        StructField("attempt_id", LongType(), True),
        StructField("quota_key", StringType(), True),
        StructField("ts", TimestampNTZType(), True),
        StructField("logged_at", TimestampNTZType(), True),
    ]),
    "staff_calendar": StructType(
        [StructField("calendar_id", LongType(), True)]
        + _s("employee_key", "user_name")
        + [StructField("day", TimestampNTZType(), True),
           StructField("scheduled_hours", DoubleType(), True),
           StructField("absent_hours", DoubleType(), True)]
    ),
    "api_responses": StructType(
        [StructField("response_id", LongType(), True)]
        + _s("endpoint", "request_key")
        + [StructField("fetched_at", TimestampNTZType(), True),
           StructField("status_code", IntegerType(), True)]
        + _s("body")
    ),
}

# The key a landing replaces: a later fetched_at for the same key supersedes
# all earlier rows of that key.
LANDING_KEYS: dict[str, str] = {
    "employees": "page_key",
    "timesheets": "request_key",
    "project_report": "page_key",
    "project_tasks": "request_key",
    "task_status": "request_key",
}
