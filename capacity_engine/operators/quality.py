"""Data-quality reports over the landings: what the plan silently loses or doubles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capacity_engine.functions import normalize_project_number, parse_wall_clock
from capacity_engine.operators.estimates import DAILY_KEYS


def _hours_or_zero(col: str = "actual_hours") -> "F.Column":
    return F.coalesce(F.sum(col), F.lit(0.0))


def duplicate_employee_keys(employees: DataFrame) -> DataFrame:
    """Employee keys listed more than once."""
    return employees.groupBy("employee_key").agg(F.count(F.lit(1)).alias("n_listed")) \
        .where(F.col("n_listed") > 1)


def timesheet_owner_conflicts(all_sheets: DataFrame, current_sheets: DataFrame) -> DataFrame:
    """Timesheet keys with two or more distinct owner names across all landings.

    Names are first reduced to distinct (key, name) pairs, so the final
    grouping collects at most one element per distinct name.
    """
    pairs = all_sheets.where(F.col("user_name").isNotNull()) \
        .select("timesheet_key", "user_name").distinct()
    current = current_sheets.where(F.col("user_name").isNotNull()) \
        .select("timesheet_key", "user_name").distinct().withColumn("_current", F.lit(True))
    flagged = pairs.join(current, ["timesheet_key", "user_name"], "left")
    grouped = flagged.groupBy("timesheet_key").agg(
        F.count(F.lit(1)).cast("int").alias("n_names"),
        F.sort_array(F.collect_list("user_name")).alias("names"),
        F.sort_array(F.collect_list(F.when(F.col("_current"), F.col("user_name")))).alias("current_names"),
    )
    return grouped.where(F.col("n_names") >= 2)


def orphan_time_entries(entries: DataFrame, owners: DataFrame) -> DataFrame:
    """Per source sheet, entries whose timesheet key matches no owner (or is null)."""
    keys = owners.select(F.col("timesheet_key").alias("time_sheet_key")).distinct()
    orphans = entries.join(keys, "time_sheet_key", "left_anti")
    return orphans.groupBy("timesheet_key", "request_key").agg(
        F.count(F.lit(1)).alias("n_orphans"), _hours_or_zero().alias("orphan_hours"))


def dropped_hours_by_key(named_entries: DataFrame) -> DataFrame:
    """For each of the eleven daily keys, entries and hours lost because it is null.

    One pass computes all 22 figures; the result is unpivoted to eleven rows.
    """
    aggs = []
    for k in DAILY_KEYS:
        missing = F.col(k).isNull()
        aggs.append(F.count(F.when(missing, True)).alias(f"n__{k}"))
        aggs.append(F.coalesce(F.sum(F.when(missing, F.col("actual_hours"))), F.lit(0.0)).alias(f"h__{k}"))
    wide = named_entries.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(k).alias("key_name"), F.col(f"n__{k}").alias("n_entries"),
                 F.col(f"h__{k}").alias("hours"))
        for k in DAILY_KEYS
    ])).alias("r")
    return wide.select(stacked).select("r.key_name", "r.n_entries", "r.hours")


def task_key_collisions(tasks: DataFrame) -> DataFrame:
    """Task keys found under two or more projects, with the sorted project list."""
    pairs = tasks.select("task_key", "project_number").distinct()
    grouped = pairs.groupBy("task_key").agg(
        F.count("project_number").cast("int").alias("n_projects"),
        F.sort_array(F.collect_list("project_number")).alias("project_numbers"),
    )
    return grouped.where(F.col("n_projects") >= 2)


def task_status_mismatches(tasks: DataFrame, status: DataFrame) -> DataFrame:
    """Tasks without a completion record ('no_status') and records without a task ('no_task')."""
    t = tasks.select("project_number", "task_key").distinct()
    s = status.select("project_number", "task_key").distinct()
    keys = ["project_number", "task_key"]
    no_status = t.join(s, [t[k].eqNullSafe(s[k]) for k in keys], "left_anti")
    no_task = s.join(t, [s[k].eqNullSafe(t[k]) for k in keys], "left_anti")
    return no_status.select(F.lit("no_status").alias("side"), *keys).unionByName(
        no_task.select(F.lit("no_task").alias("side"), *keys))


def unknown_entry_projects(entries: DataFrame, report: DataFrame) -> DataFrame:
    """Normalised project numbers with logged hours but no report row."""
    logged = entries.where(F.col("project_number").isNotNull()).select(
        normalize_project_number("project_number").alias("project_number"), "actual_hours")
    known = report.where(F.col("project_number").isNotNull()).select("project_number").distinct()
    # Summed first: one project can hold much of the logged time.
    totals = logged.groupBy("project_number").agg(F.count(F.lit(1)).alias("n_entries"), _hours_or_zero().alias("hours"))
    return totals.join(known, "project_number", "left_anti")


# (table, column) of every raw timestamp text the plan parses.
TIMESTAMP_COLUMNS = [
    ("project_report", "first_task_start_date"),
    ("project_tasks", "plan_start"),
    ("project_tasks", "plan_complete"),
    ("project_tasks", "act_start"),
    ("task_status", "act_complete"),
]


def timestamp_parse_failures(current: dict[str, DataFrame]) -> DataFrame:
    """Per raw timestamp column: current rows, nulls, and non-null text that does not parse."""
    parts = []
    for table in dict.fromkeys(t for t, _ in TIMESTAMP_COLUMNS):
        cols = [c for t, c in TIMESTAMP_COLUMNS if t == table]
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for c in cols:
            aggs.append(F.count(F.when(F.col(c).isNull(), True)).alias(f"null__{c}"))
            aggs.append(F.count(F.when(F.col(c).isNotNull() & parse_wall_clock(c).isNull(), True))
                        .alias(f"bad__{c}"))
        wide = current[table].agg(*aggs)
        rows = F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col("n_rows"), F.col(f"null__{c}").alias("n_null"),
                     F.col(f"bad__{c}").alias("n_unparsed"))
            for c in cols
        ])).alias("r")
        parts.append(wide.select(rows).select("r.*"))
    return reduce(DataFrame.unionByName, parts)


def superseded_landings(landed: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Landing keys landed more than once, per table, with superseded and current row counts.

    ``landed`` maps a table name to (all landed rows, landing key column).
    Rows are first counted per (key, fetched_at), so the window below runs
    over landings, not rows.
    """
    parts = []
    for table, (df, key) in landed.items():
        per_landing = df.groupBy(F.col(key).alias("landing_key"), "fetched_at") \
            .agg(F.count(F.lit(1)).alias("_rows"))
        per_key = per_landing.groupBy("landing_key").agg(
            F.count(F.lit(1)).alias("n_landings"),
            F.max("fetched_at").alias("latest_fetched_at"),
            F.max_by("_rows", "fetched_at").alias("current_rows"),
            F.sum("_rows").alias("_all_rows"),
        ).where(F.col("n_landings") >= 2)
        parts.append(per_key.select(
            F.lit(table).alias("table_name"), "landing_key", "n_landings", "latest_fetched_at",
            (F.col("_all_rows") - F.col("current_rows")).alias("superseded_rows"),
            F.col("current_rows").cast("long").alias("current_rows"),
        ))
    return reduce(DataFrame.unionByName, parts)


def repeated_landed_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, rows that exactly repeat another row (nested lists compared in order)."""
    parts = []
    for name, df in tables.items():
        counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        parts.append(counts.agg(
            F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
        ).select(F.lit(name).alias("table_name"), "n_rows", "n_distinct",
                 (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated")))
    return reduce(DataFrame.unionByName, parts)


def replanned_tasks(all_tasks: DataFrame) -> DataFrame:
    """Task keys whose plan or assignees differ between a project's two latest landings."""
    landings = all_tasks.select("request_key", "fetched_at").distinct()
    ranked = landings.withColumn(
        "_rank", F.expr("dense_rank() OVER (PARTITION BY request_key ORDER BY fetched_at DESC)")
    ).where(F.col("_rank") <= 2)
    pair = ranked.groupBy("request_key").agg(
        F.max("fetched_at").alias("latest_fetched_at"),
        F.min("fetched_at").alias("previous_fetched_at"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") == 2).drop("_n")
    users = F.sort_array(F.coalesce(
        F.transform("task_users", lambda u: u["user_name"]), F.array().cast("array<string>")))
    state = F.struct("task_name", "plan_start", "plan_complete", "act_start", users.alias("users"))
    rows = all_tasks.join(pair, "request_key", "inner").where(
        (F.col("fetched_at") == F.col("latest_fetched_at"))
        | (F.col("fetched_at") == F.col("previous_fetched_at")))
    states = rows.groupBy("request_key", "task_key", "fetched_at", "latest_fetched_at",
                          "previous_fetched_at").agg(F.sort_array(F.collect_set(state)).alias("_state"))
    latest = states.where(F.col("fetched_at") == F.col("latest_fetched_at")) \
        .select("request_key", "task_key", F.col("_state").alias("_l"),
                "latest_fetched_at", "previous_fetched_at")
    previous = states.where(F.col("fetched_at") == F.col("previous_fetched_at")) \
        .select("request_key", "task_key", F.col("_state").alias("_p"),
                F.col("latest_fetched_at").alias("_lf"), F.col("previous_fetched_at").alias("_pf"))
    both = latest.join(previous, ["request_key", "task_key"], "full_outer")
    change = (F.when(F.col("_p").isNull(), F.lit("added"))
              .when(F.col("_l").isNull(), F.lit("removed"))
              .when(F.col("_l") != F.col("_p"), F.lit("changed")))
    return both.select(
        normalize_project_number("request_key").alias("project_number"), "request_key", "task_key",
        change.alias("change"),
        F.coalesce("previous_fetched_at", "_pf").alias("previous_fetched_at"),
        F.coalesce("latest_fetched_at", "_lf").alias("latest_fetched_at"),
    ).where(F.col("change").isNotNull())


def _fold(name: str) -> "F.Column":
    """Lower case without leading or trailing white space."""
    return F.lower(F.regexp_replace(F.col(name), r"^\s+|\s+\z", ""))


def assignees_without_history(task_users: DataFrame, owners: DataFrame) -> DataFrame:
    """Assignee names matching no timesheet owner exactly, with a likely intended owner name."""
    names = owners.where(F.col("user_name").isNotNull()).select("user_name").distinct()
    assignees = task_users.where(F.col("user_name").isNotNull()) \
        .groupBy("user_name").agg(F.count(F.lit(1)).alias("n_assignments"))
    unknown = assignees.join(names, "user_name", "left_anti")
    folded = names.select(_fold("user_name").alias("_fold"),
                          F.col("user_name").alias("_owner")) \
        .groupBy("_fold").agg(F.min("_owner").alias("near_match"))
    return unknown.withColumn("_fold", _fold("user_name")) \
        .join(folded, "_fold", "left").select("user_name", "n_assignments", "near_match")
