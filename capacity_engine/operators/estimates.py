"""From logged hours to effort estimates.

The estimate of a person for a kind of task is built in three steps, and the
steps are part of the meaning, so they are never merged into one average:

1. daily totals: hours summed per person, task, service and work day;
2. client estimates: the mean of those daily totals per person, task name
   and client;
3. user-task estimates: the unweighted mean of the client estimates, so every
   client weighs the same however many days were logged for it.

All three are hash aggregations with map-side partial aggregation, so a
person or task holding a large share of the entries is combined before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capacity_engine.sources.scans import time_entries_raw

# The eleven keys of a daily total; an entry missing any of them is dropped.
DAILY_KEYS = [
    "project_full_name", "project_number", "task_id", "work_date", "user_name",
    "service_code", "service_description", "task_name", "campaign_name",
    "client_name", "task_key",
]

NAMED_ENTRY_COLUMNS = [
    "time_sheet_key", "user_name", "project_full_name", "project_number", "task_id",
    "work_date", "service_code", "service_description", "task_name", "campaign_name",
    "client_name", "task_key", "actual_hours",
]


def timesheet_owners(current_sheets: DataFrame) -> DataFrame:
    """Distinct (timesheet_key, user_name) pairs; a null name is a pair of its own."""
    return current_sheets.select("timesheet_key", "user_name").distinct()


def name_time_entries(entries: DataFrame, owners: DataFrame) -> DataFrame:
    """Attach the owner's name to each entry through its exact timesheet key.

    No owner (or a null key) gives a null name; a key with two owners gives
    the entry twice. Entries that carry the ``user_name`` of the sheet they are
    in (``timesheet_key``, one of the owned) keep it where they stand, if they
    point to that sheet and it has one owner. Nearly all do, so few are joined;
    so are those that carry no name.
    """
    if "user_name" not in entries.columns:
        return _joined_names(entries, owners)
    # Hashes are small enough to go to every task; an entry that shares one by chance is joined.
    several = owners.groupBy("timesheet_key").agg(F.count(F.lit(1)).alias("_owners")).where("_owners > 1") \
        .select(F.xxhash64("timesheet_key").alias("_several")).distinct()
    flagged = entries.join(F.broadcast(several), F.xxhash64("timesheet_key") == F.col("_several"), "left")
    settled = F.coalesce(F.col("time_sheet_key") == F.col("timesheet_key"), F.lit(False)) \
        & F.col("_several").isNull() & F.col("user_name").isNotNull()
    return flagged.where(settled).select(*NAMED_ENTRY_COLUMNS).union(
        _joined_names(flagged.where(~settled).drop("user_name"), owners))


def _joined_names(entries: DataFrame, owners: DataFrame) -> DataFrame:
    o = owners.select(F.col("timesheet_key").alias("_owner_key"), "user_name")
    joined = entries.join(o, F.col("time_sheet_key") == F.col("_owner_key"), "left")
    return joined.select(*NAMED_ENTRY_COLUMNS)


def daily_task_hours(named_entries: DataFrame) -> DataFrame:
    """Hours summed over the eleven keys; nulls ignored, all-null sums to 0."""
    return (
        named_entries.na.drop(how="any", subset=DAILY_KEYS)
        .groupBy(*DAILY_KEYS)
        .agg(F.coalesce(F.sum("actual_hours"), F.lit(0.0)).alias("actual_hours"))
    )


def effort_estimates(daily_totals: DataFrame, *more: Column) -> DataFrame:
    """Mean daily total per (user_name, task_name, client_name), with ``more`` aggregates of the same rows."""
    return daily_totals.groupBy("user_name", "task_name", "client_name").agg(
        F.avg("actual_hours").alias("estimate"), *more
    )


def user_task_estimates(client_estimates: DataFrame, *more: Column) -> DataFrame:
    """Unweighted mean of the client estimates per (user_name, task_name), with ``more`` aggregates of the same rows."""
    return client_estimates.groupBy("user_name", "task_name").agg(
        F.avg("estimate").alias("estimate"), *more
    )


def estimates_from_sheets(current_sheets: DataFrame, entries: DataFrame | None = None,
                          people: DataFrame | None = None) -> dict[str, DataFrame]:
    """The whole estimate chain over current timesheet rows, or that of some ``people`` (``user_name``) only.

    Returns the named entries, daily totals, client estimates and user-task
    estimates as lazy DataFrames sharing one lineage.
    """
    if entries is None:
        entries = time_entries_raw(current_sheets, ("user_name",))
    named = name_time_entries(entries, timesheet_owners(current_sheets))
    if people is not None:
        named = named.join(F.broadcast(people), "user_name", "left_semi").select(*NAMED_ENTRY_COLUMNS)
    daily = daily_task_hours(named)
    client = effort_estimates(daily)
    return {
        "named_entries": named,
        "daily_totals": daily,
        "client_estimates": client,
        "user_task_estimates": user_task_estimates(client),
    }


def people_landed_since(landed_sheets: DataFrame, since) -> DataFrame:
    """Everybody whose estimates may have moved with the timesheets fetched from ``since`` on.

    These are the owners of all sheets, replaced ones included, under the request keys landed
    since then, and whoever owns a sheet that an entry in them points to.
    """
    keys = landed_sheets.where(F.col("fetched_at") >= since).select("request_key").distinct()
    sheets = landed_sheets.join(F.broadcast(keys), "request_key", "left_semi")
    named = name_time_entries(time_entries_raw(sheets, ("user_name",)), timesheet_owners(landed_sheets))
    return sheets.select("user_name").union(named.select("user_name")).distinct()


def estimate_drift(previous: DataFrame, current: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Person and task estimates that appeared, disappeared or moved between two states.

    ``previous`` and ``current`` are user-task estimate tables. ``change`` is
    current minus previous (null when either side is missing); changes within
    ``tolerance`` count as no change.
    """
    p = previous.select("user_name", "task_name", F.col("estimate").alias("previous_estimate"))
    c = current.select("user_name", "task_name", F.col("estimate").alias("current_estimate"))
    both = p.join(c, ["user_name", "task_name"], "full_outer")
    change = F.col("current_estimate") - F.col("previous_estimate")
    moved = (F.col("previous_estimate").isNull() != F.col("current_estimate").isNull()) | (F.abs(change) > tolerance)
    return both.where(moved).select("user_name", "task_name", "previous_estimate", "current_estimate",
                                    change.alias("change"))
