"""One landing folder, read once per job, with its current rows and scans."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from capacity_engine.operators import estimates as est
from capacity_engine.operators import planning
from capacity_engine.params import PlanParams
from capacity_engine.sources import scans
from capacity_engine.sources.landed import current_rows, landed_schema, read_landed, union_batches
from capacity_engine.sources.schemas import LANDING_KEYS


class Landing:
    """Lazy views over the tables of one landing folder.

    Nothing is read until a DataFrame is used; every property is a lazy plan,
    so a job composes them into one Catalyst plan. ``later`` holds rows of
    tables that were landed elsewhere and count as if they were in the folder.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, later: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.landing_dir = landing_dir
        self.later = later or {}

    def raw(self, table: str, more: str = "") -> DataFrame:
        landed = read_landed(self.spark, self.landing_dir, table, more)
        if table not in self.later:
            return landed
        return union_batches(landed, self.later[table]).select(*landed_schema(table, more).names)

    def current(self, table: str, more: str = "") -> DataFrame:
        return current_rows(self.raw(table, more), LANDING_KEYS[table])

    # Scans of current landings.
    @cached_property
    def employees(self) -> DataFrame:
        return scans.scan_employees(self.current("employees"))

    @cached_property
    def sheets(self) -> DataFrame:
        return self.current("timesheets")

    @cached_property
    def report(self) -> DataFrame:
        return scans.scan_project_report(self.current("project_report"))

    @cached_property
    def tasks(self) -> DataFrame:
        return scans.scan_project_tasks(self.current("project_tasks"))

    @cached_property
    def task_users(self) -> DataFrame:
        return scans.scan_task_users(self.current("project_tasks"))

    @cached_property
    def status(self) -> DataFrame:
        return scans.scan_task_status(self.current("task_status"))

    @cached_property
    def estimate_chain(self) -> dict[str, DataFrame]:
        return est.estimates_from_sheets(self.sheets)

    def recent(self, params: PlanParams) -> DataFrame:
        return planning.recent_projects(self.report, params.as_of, params.history_days)

    def plan(self, params: PlanParams, estimates: DataFrame | None = None) -> DataFrame:
        """The plan table, with estimates computed from the timesheets unless they are given."""
        fields = tuple(landed_schema("project_tasks", params.task_fields).names[len(landed_schema("project_tasks")):])
        tasks = scans.scan_project_tasks(self.current("project_tasks", params.task_fields), fields)
        return planning.capacity_plan(
            self.recent(params), tasks, self.status, self.task_users,
            self.estimate_chain["user_task_estimates"] if estimates is None else estimates,
            params.client_pattern, task_fields=fields,
        )
