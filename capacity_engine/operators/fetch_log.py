"""Operators over the HTTP fetch log: audit, latency, failures and fetch planning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capacity_engine.functions import ntz_literal, parse_wall_clock
from capacity_engine.operators.planning import history_cutoff
from capacity_engine.sources.payloads import END

AUDIT_COLUMNS = ["request_id", "endpoint", "request_key", "fetched_at", "status_code",
                 "reason", "elapsed_ms"]


def is_ok(status: Column) -> Column:
    """True exactly for status 200; a timeout (null status) is not ok."""
    return F.coalesce(status == 200, F.lit(False))


def fetch_audit(fetch_log: DataFrame) -> DataFrame:
    """Every request without its body, with an ``ok`` flag."""
    return fetch_log.select(*AUDIT_COLUMNS, is_ok(F.col("status_code")).alias("ok"))


def fetch_latency_stats(fetch_log: DataFrame) -> DataFrame:
    """Exact request, failure, timeout and latency figures per endpoint."""
    ok = is_ok(F.col("status_code"))
    return fetch_log.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(ok, True)).alias("n_ok"),
        F.count(F.when(~ok, True)).alias("n_failed"),
        F.count(F.when(F.col("status_code").isNull(), True)).alias("n_timeouts"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )


def fetch_latency_percentiles(fetch_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of elapsed_ms per endpoint (mergeable sketches).

    With ``accuracy`` A the rank error is at most n / A, inside the 1% allowed;
    small groups are exact.
    """
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    return fetch_log.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "endpoint", "n",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p95"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def _string_field(v: Column, name: str) -> Column:
    field = F.try_variant_get(v, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def error_body_messages(fetch_log: DataFrame) -> DataFrame:
    """Kind of each logged body (empty, json, html, text) and its JSON error and message."""
    body = F.col("body")
    # The parser stops after one value, so a mark behind the body shows whether anything follows it.
    whole = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{END}"]')))
    parsed = F.when(F.try_variant_get(whole, "$[1]", "string") == END, F.try_variant_get(whole, "$[0]", "variant"))
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    kind = (
        F.when(body.rlike(r"^\s*\z"), F.lit("empty"))
        .when(is_object, F.lit("json"))
        .when(F.ltrim(body).startswith("<") | body.rlike(r"^\s*<"), F.lit("html"))
        .otherwise(F.lit("text"))
    )
    with_kind = fetch_log.where(body.isNotNull()).select(
        "request_id", "endpoint", "status_code", kind.alias("body_kind"), parsed.alias("_v")
    )
    is_json = F.col("body_kind") == "json"
    return with_kind.select(
        "request_id", "endpoint", "status_code", "body_kind",
        F.when(is_json, _string_field(F.col("_v"), "error")).alias("error"),
        F.when(is_json, _string_field(F.col("_v"), "message")).alias("message"),
    )


def payload_rejects(fetch_log: DataFrame, current_sheets: DataFrame,
                    current_report: DataFrame) -> DataFrame:
    """Every request or record the plan cannot use, with the reason."""
    status_ok = is_ok(F.col("status_code"))
    failed = fetch_log.where(~status_ok).select(
        "endpoint", "request_key", F.lit(None).cast("string").alias("record_key"),
        F.lit("http_status").alias("reject_reason"))
    unusable = fetch_log.where(status_ok & F.col("body").isNotNull()).select(
        "endpoint", "request_key", F.lit(None).cast("string").alias("record_key"),
        F.lit("unusable_body").alias("reject_reason"))
    no_entries = current_sheets.where(
        F.col("time_entries").isNull() | (F.size("time_entries") == 0)
    ).select(F.lit("time").alias("endpoint"), "request_key",
             F.col("timesheet_key").alias("record_key"), F.lit("no_entries").alias("reject_reason"))
    no_number = current_report.where(F.col("project_number").isNull()).select(
        F.lit("report").alias("endpoint"), F.col("page_key").alias("request_key"),
        F.col("report_pos").cast("string").alias("record_key"),
        F.lit("no_project_number").alias("reject_reason"))
    return failed.unionByName(unusable).unionByName(no_entries).unionByName(no_number)


def former_staff(employees: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Listed employees whose timesheet request was refused (400) and never succeeded."""
    time_rows = fetch_log.where(F.col("endpoint") == "time")
    per_key = time_rows.groupBy(F.col("request_key").alias("employee_key")).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count(F.when(F.col("status_code") == 400, True)).alias("_n400"),
        F.count(F.when(F.col("status_code") == 200, True)).alias("_n200"),
        F.max_by(F.when(F.col("status_code") == 400, F.struct("body")),
                 F.when(F.col("status_code") == 400, F.col("fetched_at"))).alias("_last400"),
    ).where((F.col("_n400") > 0) & (F.col("_n200") == 0))
    keys = employees.select("employee_key").distinct()
    return per_key.join(keys, "employee_key", "left_semi").select(
        "employee_key", "n_attempts", "last_fetched_at",
        F.col("_last400.body").alias("last_message"))


def plan_fetch_requests(current_employees: DataFrame, current_report: DataFrame,
                        as_of: datetime, history_days: int = 365) -> DataFrame:
    """The keyed requests of a landing run: one per employee, two per recent project."""
    cutoff = ntz_literal(history_cutoff(as_of, history_days))
    time_requests = current_employees.select(
        F.lit("time").alias("endpoint"), F.col("employee_key").alias("request_key"))
    recent = current_report.where(
        F.col("project_number").isNotNull()
        & (parse_wall_clock("first_task_start_date") > cutoff)
    ).select(F.col("project_number").alias("request_key")).distinct()
    per_project = recent.select(
        F.explode(F.array(F.lit("project"), F.lit("tasks"))).alias("endpoint"), "request_key")
    return time_requests.unionByName(per_project).distinct()


def resume_landing(planned: DataFrame, fetch_log: DataFrame, run_start: datetime) -> DataFrame:
    """Planned requests still lacking a 200 response since ``run_start``, with their attempts."""
    since = fetch_log.where(F.col("fetched_at") >= ntz_literal(run_start))
    done = since.where(F.col("status_code") == 200).select("endpoint", "request_key")
    pending = planned.join(done, ["endpoint", "request_key"], "left_anti")
    tried = since.groupBy("endpoint", "request_key").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct("status_code", "reason"), F.col("fetched_at")).alias("_last"),
    )
    return pending.join(tried, ["endpoint", "request_key"], "left").select(
        "endpoint", "request_key",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.col("_last.status_code").alias("last_status"),
        F.col("_last.reason").alias("last_reason"),
    )
