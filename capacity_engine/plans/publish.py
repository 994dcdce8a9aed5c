"""Publishing runs: the plan tables, per-period snapshots and backfills.

``DATA``, ``UNASSIGNED`` and ``VARIABLES`` under ``out_dir`` are replaced whole by
every run. A run's DATA also stands for its planning period, until a later run of
the same period replaces it. UNASSIGNED is derived from DATA as written, so the
plan is computed once per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from capacity_engine.functions import ntz_literal, period_label, planning_period_end, planning_period_start
from capacity_engine.operators import estimates as est
from capacity_engine.operators import planning
from capacity_engine.params import PlanParams
from capacity_engine.plans import jobs
from capacity_engine.plans.ingest import land_new_responses
from capacity_engine.plans.landing import Landing
from capacity_engine.session import checkpoint_root, fresh_folder
from capacity_engine.sources.landed import read_landed, union_batches
from capacity_engine.sources.payloads import parse_payloads
from capacity_engine.sources.scans import time_entries_raw
from capacity_engine.sources.tables import RunTables

DEFAULT = PlanParams()
FOLLOW_UP = PlanParams(as_of=dt.datetime(2026, 11, 16), task_fields="priority string, perc_comp double")
DEFAULT_BACKFILL_FROM = dt.date(2025, 11, 1)
DEFAULT_BACKFILL_TO = dt.date(2026, 11, 9)


def _tables(spark: SparkSession, out_dir: str | None, job: str) -> RunTables:
    checkpoint_root(spark)
    return RunTables(spark, out_dir or fresh_folder(spark, job))


def period_labels(spark: SparkSession, days: list[dt.date]) -> list[str]:
    """Labels of the planning periods of runs on the given days."""
    day = F.explode(F.array(*map(ntz_literal, days))) if days else F.explode(F.array().cast("array<timestamp_ntz>"))
    rows = spark.sql("SELECT 1").select(day.alias("day")).select(period_label(planning_period_start("day")))
    return [label for label, in rows.collect()]


def report_variables(spark: SparkSession, params: PlanParams) -> DataFrame:
    """VARIABLES: the period Start and End as text, and Period Hours without a value."""
    day = ntz_literal(params.as_of)
    fmt = "yyyy-MM-dd HH:mm:ss"
    return spark.range(1).select(F.explode(F.array(
        F.struct(F.lit("Start").alias("variable"), F.date_format(planning_period_start(day), fmt).alias("value")),
        F.struct(F.lit("End").alias("variable"), F.date_format(planning_period_end(day), fmt).alias("value")),
        F.struct(F.lit("Period Hours").alias("variable"), F.lit(None).cast("string").alias("value")),
    )).alias("v")).select("v.variable", "v.value")


def _add_plan(tables: RunTables, plan: DataFrame, params: PlanParams) -> tuple[DataFrame, DataFrame]:
    """Write DATA, then UNASSIGNED derived from DATA as written; return both as read back."""
    data = tables.add("DATA", plan)
    return data, tables.add("UNASSIGNED", planning.unassigned_for_rule(data, params.as_of, params.unassigned_rule))


def publish_report_tables(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT,
                          out_dir: str | None = None) -> DataFrame:
    """Replace DATA and UNASSIGNED whole; returns (table_name, n_rows) as read back."""
    tables = _tables(spark, out_dir, "publish")
    data, unassigned = _add_plan(tables, Landing(spark, landing_dir).plan(params), params)
    tables.finish("DATA", "UNASSIGNED")
    return data.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("DATA").alias("table_name"), "n_rows") \
        .unionByName(unassigned.agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit("UNASSIGNED").alias("table_name"), "n_rows"))


def effort_estimates(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the client-level and the user and task estimates; returns the client-level ones."""
    tables = _tables(spark, out_dir, "estimates")
    client = tables.add("client_estimates", jobs.effort_estimates(spark, landing_dir))
    tables.add("user_task_estimates", est.user_task_estimates(client))
    tables.finish("client_estimates", "user_task_estimates")
    return client


def payload_rejects(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the requests and records that the plan cannot use; returns them."""
    tables = _tables(spark, out_dir, "rejects")
    rejects = tables.add("payload_rejects", jobs.payload_rejects(spark, landing_dir))
    tables.finish("payload_rejects")
    return rejects


def resume_landing(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT,
                   out_dir: str | None = None) -> DataFrame:
    """Store the list of requests that a restarted landing run has to make; returns it."""
    tables = _tables(spark, out_dir, "resume")
    pending = tables.add("pending_requests", jobs.resume_landing(spark, landing_dir, params))
    tables.finish("pending_requests")
    return pending


def period_snapshot(tables: RunTables, label: str, schema: StructType) -> DataFrame:
    """The plan rows last published for a period. ``schema`` is that of the plan."""
    # The rows of a backfill belong to several periods and name theirs.
    rows = tables.current("DATA", StructType([*schema.fields]).add("period_label", "string"), label)
    return rows.where(F.coalesce("period_label", F.lit(label)) == label).select(F.lit(label).alias("period_label"), *schema.names)


def write_period_snapshot(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT,
                          out_dir: str | None = None) -> DataFrame:
    """Store the plan under its period label, replacing only that period; returns its rows."""
    tables = _tables(spark, out_dir, "snapshot")
    data = tables.add("DATA", Landing(spark, landing_dir).plan(params))
    label, = period_labels(spark, [params.as_of])
    tables.finish(periods={"DATA": [label]})
    return period_snapshot(tables, label, data.schema)


class StageCounts:
    """Rows of a run's stages, counted while the run writes them."""

    def __init__(self) -> None:
        self.stages: dict[str, tuple[DataFrame, Observation]] = {}

    def of(self, stage: str, rows: DataFrame) -> DataFrame:
        seen = Observation()
        self.stages[stage] = rows, seen
        return rows.observe(seen, F.count(F.lit(1)).alias("n_rows"))

    def totals(self) -> list[tuple[str, int]]:
        """(stage, n_rows). A stage that Spark left out of a write, as nothing came of it, is counted here."""
        found = {stage: (rows, seen.get.get("n_rows")) for stage, (rows, seen) in self.stages.items()}
        return [(stage, rows.count() if n is None else n) for stage, (rows, n) in found.items()]


def publish_run(land: Landing, params: PlanParams, tables: RunTables) -> DataFrame:
    """Write the estimates, DATA, UNASSIGNED, VARIABLES and the stages' row counts of one run; returns DATA.

    Estimates and plan are computed once, and counted on the way.
    """
    spark, counts = land.spark, StageCounts()
    named = counts.of("named_entries", est.name_time_entries(
        time_entries_raw(land.sheets, ("user_name",)), est.timesheet_owners(land.sheets)))
    daily = counts.of("daily_totals", est.daily_task_hours(named))
    client = counts.of("client_estimates", est.effort_estimates(daily))
    estimates = tables.add("ESTIMATES", counts.of("user_task_estimates", est.user_task_estimates(client)))
    data, _ = _add_plan(tables, counts.of("plan_rows", land.plan(params, estimates)), params)
    tables.add("VARIABLES", report_variables(spark, params).coalesce(1))
    rest = {"employees": land.employees, "recent_projects": land.recent(params),
            "unassigned": planning.unassigned_projects(data, params.as_of)}
    totals = [*counts.totals(), *((stage, rows.count()) for stage, rows in rest.items())]
    tables.add("STAGE_COUNTS", spark.createDataFrame(totals, "stage string, n_rows long").coalesce(1))
    tables.finish("ESTIMATES", "DATA", "UNASSIGNED", "VARIABLES", "STAGE_COUNTS",
                  periods={"DATA": period_labels(spark, [params.as_of])})
    return data


def run_capacity_plan(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT,
                      out_dir: str | None = None) -> DataFrame:
    """End-to-end run from the landed tables; returns DATA as written."""
    return publish_run(Landing(spark, landing_dir), params, _tables(spark, out_dir, "run"))


def run_from_responses(spark: SparkSession, landing_dir: str, params: PlanParams = FOLLOW_UP,
                       out_dir: str | None = None) -> DataFrame:
    """End-to-end run from raw API responses, laid over the earlier landings; returns DATA as written.

    Responses are landed once under ``out_dir``, however often the job runs. A key that was
    fetched again replaces its earlier rows; all others stay. The plan passes through the task
    fields that ``params`` names.
    """
    tables = _tables(spark, out_dir, "responses")
    landed = land_new_responses(read_landed(spark, landing_dir, "api_responses"),
                                RunTables(spark, f"{tables.root}/landed"), params.task_fields)
    return publish_run(Landing(spark, landing_dir, landed), params, tables)


def task_history(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every version of each planned task, those in raw API responses included; returns the table.

    The plan of an earlier day consists of the versions whose time holds that day.
    """
    tables = _tables(spark, out_dir, "history")
    fetched = parse_payloads(read_landed(spark, landing_dir, "api_responses"), "project")
    history = tables.add("task_history", planning.task_versions(union_batches(
        read_landed(spark, landing_dir, "project_tasks"), fetched)))
    tables.finish("task_history")
    return history


def _run_dates(start: dt.date, end: dt.date) -> list[dt.date]:
    """The 1st and the 15th of every month in [start, end]."""
    out, d = [], start.replace(day=1)
    while d <= end:
        for day in (1, 15):
            x = d.replace(day=day)
            if start <= x <= end:
                out.append(x)
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def period_backfill(spark: SparkSession, landing_dir: str, from_date: dt.date = DEFAULT_BACKFILL_FROM,
                    to_date: dt.date = DEFAULT_BACKFILL_TO, params: PlanParams = DEFAULT,
                    out_dir: str | None = None) -> DataFrame:
    """The plan as of every half-month run date in a range, stored as one snapshot per period.

    The plan does not depend on the run date except through which report
    rows are recent, so it is computed once over every dated report row and
    each row is then repeated for the run dates that see its project as
    recent (start > run date - history). The run dates are a short literal
    list (two per month of the range), so no join with a date table occurs.
    """
    tables = _tables(spark, out_dir, "backfill")
    land = Landing(spark, landing_dir)
    dated = land.report.where(F.col("project_number").isNotNull()
                              & F.col("first_task_start_date").isNotNull()) \
        .select("report_pos", "project_number", "first_task_start_date")
    plan = planning.capacity_plan(dated, land.tasks, land.status, land.task_users,
                                  land.estimate_chain["user_task_estimates"], params.client_pattern,
                                  carry=("first_task_start_date",))
    dates = _run_dates(from_date, to_date)
    run_days = F.array(*[ntz_literal(d) for d in dates]) if dates else F.array().cast("array<timestamp_ntz>")
    window = F.expr(f"INTERVAL {params.history_days} DAYS")
    seen_by = F.filter(run_days, lambda d: F.col("first_task_start_date") > d - window)
    rows = plan.select(F.explode(seen_by).alias("as_of"), *planning.PLAN_COLUMNS) \
        .select("as_of", period_label(planning_period_start("as_of")).alias("period_label"),
                *planning.PLAN_COLUMNS)
    stored = tables.add("DATA", rows)
    tables.finish(periods={"DATA": period_labels(spark, dates)})
    return stored


def interactive_capacity_plan(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT,
                              out_dir: str | None = None) -> DataFrame:
    """Publish the plan of an interactive run (tasks of the first n recent projects only)."""
    tables = _tables(spark, out_dir, "interactive")
    data, _ = _add_plan(tables, jobs.interactive_capacity_plan_rows(spark, landing_dir, params), params)
    tables.finish("DATA", "UNASSIGNED")
    return data
