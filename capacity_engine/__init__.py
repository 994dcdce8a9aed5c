"""Capacity planning on Spark.

Landed project-management API tables (staff, timesheets with nested time
entries, the project report, planned tasks with nested assignees, task
completions, the HTTP fetch log and quota attempts) are turned into effort
estimates, a staffing plan for the coming half-month, data-quality reports
and quota status, in batch and in streaming form.

Every operator is a function from DataFrames to a DataFrame; the jobs in
:mod:`capacity_engine.plans.jobs` wire them to a landing folder.
"""

from capacity_engine.params import PlanParams

__all__ = ["PlanParams"]
