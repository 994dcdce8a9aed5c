"""Physical plans: no Python evaluation, no cartesian or nested-loop joins, pruned scans."""

import pytest

from capacity_engine.plans import jobs

BATCH_JOBS = ["capacity_plan", "daily_task_hours", "user_task_estimates", "task_assignments",
              "quota_status", "payload_rejects", "replanned_tasks", "timesheet_owner_conflicts",
              "stage_row_counts", "unassigned_projects_intended"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_or_cartesian(spark, data_root, name):
    text = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_scan_reads_only_needed_columns(spark, data_root):
    text = _plan(jobs.fetch_latency_stats(spark, f"{data_root}/sf0.001"))
    read = text.split("ReadSchema:")[1].split("\n")[0]
    assert "body" not in read and "request_key" not in read and "elapsed_ms" in read


def test_fetch_log_filter_reaches_the_scan(spark, data_root):
    text = _plan(jobs.former_staff(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(endpoint), EqualTo(endpoint,time)" in text


def test_landed_timesheets_are_filtered_where_they_are_read(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = _plan(jobs.scan_timesheets(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
