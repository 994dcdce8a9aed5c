"""Reports derived from the plan and the timesheets, for planners and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capacity_engine.functions import normalize_project_number


def estimate_coverage(plan: DataFrame) -> DataFrame:
    """Per project in the plan: rows, assigned rows, estimated rows and the estimate sum."""
    return plan.groupBy("project_number").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("user_name").alias("n_assigned"),
        F.count("estimate").alias("n_estimated"),
        F.sum("estimate").alias("sum_estimate"),
    )


def user_period_load(period_rows: DataFrame) -> DataFrame:
    """Per assignee: tasks starting in the coming period and the sum of their estimates."""
    return period_rows.where(F.col("user_name").isNotNull()).groupBy("user_name").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.count(F.when(F.col("estimate").isNull(), True)).alias("n_without_estimate"),
        F.sum("estimate").alias("sum_estimate"),
    )


def project_logged_hours(named_entries: DataFrame) -> DataFrame:
    """Logged hours, entries and people per normalised project number (null is a group)."""
    return named_entries.groupBy(
        normalize_project_number("project_number").alias("project_number")
    ).agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_distinct("user_name").alias("n_people"),
        F.coalesce(F.sum("actual_hours"), F.lit(0.0)).alias("hours"),
    )


def approx_active_staff_per_week(sheets: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct people with a timesheet per week.

    The sketch is mergeable, so the count is partially aggregated per task and
    never holds a week's names in one place.
    """
    return sheets.where(F.col("user_name").isNotNull() & F.col("week_start").isNotNull()) \
        .groupBy("week_start").agg(
            F.approx_count_distinct("user_name", relative_sd).alias("approx_people"))


def daily_hours_quantiles(daily_totals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily totals per person and task name."""
    q = F.percentile_approx("actual_hours", [0.5, 0.9], accuracy)
    return daily_totals.groupBy("user_name", "task_name").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("user_name", "task_name", "n",
             F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def stage_row_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """One (stage, n_rows) row per named stage, as one job over the union of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows")
             for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

