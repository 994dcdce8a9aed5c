"""Ingest jobs: landed API tables into flat typed tables, upserted per landing.

Each job reads one landed table with its declared schema, flattens the
payloads and appends the rows it has not stored before to a
:class:`LandingStore` under ``out_dir``. The returned DataFrame is the main
table as stored: for every landing key, the rows of its latest landing. A
later landing of a key replaces all its earlier rows in every table of the
store; an older landing changes nothing; rows of one landing all count.
Running a job again over the same input stores nothing new, and a run that
stopped part-way is completed by the next run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_engine.session import checkpoint_root, fresh_folder
from capacity_engine.sources import scans
from capacity_engine.sources.landed import landed_schema, read_landed
from capacity_engine.sources.payloads import ENDPOINTS, parse_payloads, unusable_responses
from capacity_engine.sources.schemas import LANDING_KEYS
from capacity_engine.sources.store import LandingStore
from capacity_engine.sources.tables import RunTables

HIDDEN = ("_landing_key", "_fetched_at")


def _tagged(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    raw = read_landed(spark, landing_dir, table)
    return raw.withColumn("_landing_key", F.col(LANDING_KEYS[table])) \
        .withColumn("_fetched_at", F.col("fetched_at"))


def _ingest(spark: SparkSession, landing_dir: str, table: str, out_dir: str | None,
            derived: dict[str, DataFrame], tagged: DataFrame, main: str) -> DataFrame:
    checkpoint_root(spark)
    store = LandingStore(spark, out_dir or fresh_folder(spark, f"ingest_{table}"))
    store.ingest(derived, tagged)
    return store.current(main, derived[main].schema)


def sheets_without_entries(sheets: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Quarantine rows for timesheet records that carry no time entries."""
    return sheets.where(F.col("time_entries").isNull() | (F.size("time_entries") == 0)).select(
        F.lit("time").alias("endpoint"), "request_key", F.col("timesheet_key").alias("record_key"),
        F.lit("no_entries").alias("reject_reason"), *extra)


def timesheet_tables(tagged: DataFrame) -> dict[str, DataFrame]:
    return {
        "entries": scans.scan_time_entries(tagged, HIDDEN),
        "sheets": scans.scan_timesheets(tagged, HIDDEN),
        "quarantine": sheets_without_entries(tagged, HIDDEN),
    }


def ingest_timesheets(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Timesheet landings into the entry, sheet and quarantine tables; returns the entry table."""
    tagged = _tagged(spark, landing_dir, "timesheets")
    return _ingest(spark, landing_dir, "timesheets", out_dir, timesheet_tables(tagged), tagged, "entries")


def task_tables(tagged: DataFrame) -> dict[str, DataFrame]:
    return {"tasks": scans.scan_project_tasks(tagged, HIDDEN),
            "assignees": scans.scan_task_users(tagged, HIDDEN)}


def ingest_project_tasks(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Project task landings into the task and assignee tables; returns the task table."""
    tagged = _tagged(spark, landing_dir, "project_tasks")
    return _ingest(spark, landing_dir, "project_tasks", out_dir, task_tables(tagged), tagged, "tasks")


def ingest_task_status(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Task completion landings into the completion table."""
    tagged = _tagged(spark, landing_dir, "task_status")
    derived = {"completions": scans.scan_task_status(tagged, HIDDEN)}
    return _ingest(spark, landing_dir, "task_status", out_dir, derived, tagged, "completions")


def ingest_employees(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Staff-list pages into the employee table, upserted by page."""
    tagged = _tagged(spark, landing_dir, "employees")
    derived = {"employees": scans.scan_employees(tagged, HIDDEN)}
    return _ingest(spark, landing_dir, "employees", out_dir, derived, tagged, "employees")


def ingest_project_report(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report pages into the project table; records without a number or start are quarantined."""
    tagged = _tagged(spark, landing_dir, "project_report")
    typed = scans.scan_project_report(tagged, HIDDEN)
    usable = F.col("project_number").isNotNull() & F.col("first_task_start_date").isNotNull()
    reason = F.when(F.col("project_number").isNull(), F.lit("no_project_number")) \
        .otherwise(F.lit("bad_start_date"))
    derived = {
        "projects": typed.where(usable),
        "quarantine": typed.where(~usable).withColumn("reject_reason", reason),
    }
    return _ingest(spark, landing_dir, "project_report", out_dir, derived, tagged, "projects")


def land_new_responses(responses: DataFrame, tables: RunTables, task_fields: str = "") -> dict[str, DataFrame]:
    """Land the responses that no earlier run landed; returns all landed rows by table.

    Unusable responses go to the table ``quarantine`` with a reason. ``task_fields``
    are further fields (as DDL) to keep of task records.
    """
    key = ["response_id", "fetched_at"]
    known = tables.all_runs("responses", responses.select(*key).schema)
    new = responses.join(known, key, "left_anti")
    more = {"project_tasks": task_fields}
    if not new.isEmpty():
        for endpoint, (table, _) in ENDPOINTS.items():
            tables.add(table, parse_payloads(new, endpoint, more.get(table, "")))
        tables.add("quarantine", unusable_responses(new))
        tables.add("responses", new.select(*key))
        tables.finish("responses", "quarantine", *(table for table, _ in ENDPOINTS.values()))
    return {table: tables.all_runs(table, landed_schema(table, more.get(table, ""))) for table, _ in ENDPOINTS.values()}


def land_responses(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw API responses into the five landed tables; unusable ones are quarantined with a reason.

    Returns one row per landed row: its table, landing key, time, first column and
    number of nested records.
    """
    checkpoint_root(spark)
    tables = RunTables(spark, out_dir or fresh_folder(spark, "land_responses"))
    landed = []
    for table, rows in land_new_responses(read_landed(spark, landing_dir, "api_responses"), tables).items():
        nested = [f.name for f in rows.schema.fields if f.dataType.typeName() == "array"]
        n_nested = F.coalesce(F.when(F.col(nested[0]).isNotNull(), F.size(nested[0])), F.lit(0)) if nested else F.lit(None)
        landed.append(rows.select(
            F.lit(table).alias("table_name"), F.col(LANDING_KEYS[table]).alias("landing_key"), "fetched_at",
            F.col(rows.columns[0]).cast("string").alias("record_key"), n_nested.cast("int").alias("n_nested")))
    return reduce(DataFrame.unionAll, landed)
