"""Plain-SQL statements of the batch jobs, for checking them with a second engine.

Each ``sql/<job>.sql`` file (beside the job's package: ``plans`` for batch
and writing jobs, ``streaming`` for streams) states in plain SQL (DuckDB
dialect, default parameters) what the job of the same name returns, over
views named after the landed tables. For a writing job that is the table
it returns; for a stream, its sink's content after all landed files.
"""

from __future__ import annotations

from importlib import resources

LANDED_TABLES = ["employees", "timesheets", "project_report", "project_tasks", "task_status",
                 "fetch_log", "api_attempts"]


def _read(package: str) -> dict[str, str]:
    folder = resources.files(package) / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}


def job_sql() -> dict[str, str]:
    """Job name -> SQL text: batch and writing jobs, then streams."""
    return {**_read("capacity_engine.plans"), **_read("capacity_engine.streaming")}
