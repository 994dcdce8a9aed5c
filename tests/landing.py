"""Build small landing folders from Python rows for tests."""

from __future__ import annotations

import datetime as dt

from capacity_engine.sources.schemas import LANDED_SCHEMAS

T0 = dt.datetime(2024, 3, 1, 2, 0, 0)


def write_landing(spark, folder: str, **tables) -> str:
    """Write each given table (a list of dicts) as ``<folder>/<table>.parquet``.

    Tables not given are written empty, so every job can read the folder.
    """
    for name, schema in LANDED_SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def entry(sheet, task, client, day, campaign, hours, **over):
    """A time entry with constant keys except those given (invented test values)."""
    e = {
        "timeSheetKey": sheet, "projectFullName": "P", "projectNumber": "100", "taskID": "1",
        "workDate": f"{day}T00:00:00", "serviceCode": "DSN", "serviceDescription": "Design",
        "taskName": task, "campaignName": campaign, "clientName": client, "taskKey": "k-" + task,
        "actualHours": hours,
    }
    e.update(over)
    return e
