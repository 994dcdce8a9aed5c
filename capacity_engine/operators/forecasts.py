"""When open tasks will be done, and how many hours each service will need."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capacity_engine.operators.staffing import half_month

TOLERANCE = 1e-6  # hours that don't count as left to do
SHOWN, COMING, LEVEL = 12, 6, 6  # half-months shown of the past, forecast, and averaged


def delivery_forecast(plan: DataFrame, calendar: DataFrame, as_of: datetime) -> DataFrame:
    """The day on which each assignee finishes each of their open tasks.

    From ``as_of`` on, people do their tasks one at a time in the order of the planned
    starts, never before them, in the hours the calendar leaves them. Work is placed on
    a scale of the hours a person has been offered: a task ends its own estimate after
    the later of its start and the end of the one before. That is a running sum plus a
    running maximum, so tasks and days of all people go through one shuffle.
    """
    today, task = F.lit(as_of.date()), ["project_number", "task_key"]
    shares = plan.where("task_key IS NOT NULL").groupBy(*task, "task_name", "user_name").agg(
        F.min("plan_start").alias("plan_start"), F.max("plan_complete").alias("due"),
        F.max("estimate").alias("estimate"), F.max("act_complete").alias("done"))
    finished = F.max("done").over(Window.partitionBy(*task))
    tasks = shares.withColumn("done", finished).where("done IS NULL AND user_name IS NOT NULL").select(
        "user_name", *task, "task_name", "plan_start", "due", "estimate",
        F.greatest(F.to_date("plan_start"), today).alias("day"), F.lit(False).alias("is_day"),
        F.greatest("estimate", F.lit(0.0)).alias("hours"), F.lit(0.0).alias("offer"))
    free = F.sum(F.coalesce("scheduled_hours", F.lit(0.0)) - F.coalesce("absent_hours", F.lit(0.0)))
    days = calendar.where(F.col("user_name").isNotNull()).groupBy("user_name", F.to_date("day").alias("day")).agg(
        F.greatest(free, F.lit(0.0)).alias("offer")).where(F.col("day") >= today).withColumn("is_day", F.lit(True))

    person = Window.partitionBy("user_name")
    by_day = person.orderBy("day", "is_day").rowsBetween(Window.unboundedPreceding, 0)
    queue = person.orderBy("is_day", F.asc_nulls_first("plan_start"), F.asc_nulls_first("project_number"), "task_key",
                           F.asc_nulls_first("task_name")).rowsBetween(Window.unboundedPreceding, 0)
    # A task comes before the day it starts on, so ``offered`` is what the days before it gave.
    placed = (tasks.unionByName(days, allowMissingColumns=True).withColumn("offered", F.sum("offer").over(by_day))
              .withColumn("work", F.sum("hours").over(queue))
              .withColumn("idle", F.max(F.when(F.col("hours") > 0, F.col("offered") - F.col("work") + F.col("hours"))).over(queue)))
    end = F.when(F.col("is_day"), F.col("offered")).otherwise(F.col("work") + F.col("idle") - TOLERANCE)
    reached = person.orderBy(F.desc("end")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.min(F.when(F.col("is_day"), F.col("day"))).over(reached)
    return placed.withColumn("end", end).withColumn("last", last).where("NOT is_day").withColumn(
        "finish_day", F.when(F.col("hours") > 0, F.col("last"))).select(
        *task, "task_name", "user_name", "estimate", "finish_day",
        F.date_diff("finish_day", F.to_date("due")).alias("days_late"))


def service_demand_forecast(entries: DataFrame, as_of: datetime) -> DataFrame:
    """Logged and predicted hours of each service, for past and coming half-months.

    A service is predicted to need the mean of the last six half-months that were over,
    which follows changes of the level and is steady for services that are rarely used.
    Past half-months are predicted from those before them, so that the error of the
    forecast can be read off. Entries are summed by half-month before anything else.
    """
    now = (as_of.year * 12 + as_of.month - 1) * 2 + (as_of.day >= 15)
    starts = [date(k // 24, k // 2 % 12 + 1, 15 if k % 2 else 1) for k in range(now - SHOWN - LEVEL, now + COMING + 1) if k != now]
    first, level, coming = F.lit(starts[LEVEL]), F.lit(starts[SHOWN]), F.lit(starts[SHOWN + LEVEL])
    logged = entries.where("service_code IS NOT NULL").groupBy("service_code", half_month("work_date").alias("period")).agg(
        F.coalesce(F.sum("actual_hours"), F.lit(0.0)).alias("hours"))
    known = F.when(F.col("period").between(F.lit(starts[0]), F.date_sub(coming, 1)), F.struct("period", "hours"))
    services = logged.groupBy("service_code").agg(F.map_from_entries(F.collect_list(known)).alias("by_period"))
    rows = services.select("service_code", "by_period", F.explode(F.lit(starts)).alias("period_start")).select(
        "service_code", "period_start",
        F.when(F.col("period_start") < coming, F.coalesce(F.col("by_period")[F.col("period_start")], F.lit(0.0))).alias("logged_hours"))
    usable = F.when(F.abs("logged_hours") < float("inf"), F.col("logged_hours"))
    service = Window.partitionBy("service_code")
    before = F.avg(usable).over(service.orderBy("period_start").rowsBetween(-LEVEL, -1))
    latest = F.avg(F.when(F.col("period_start") >= level, usable)).over(service)
    predicted = F.coalesce(F.when(F.col("period_start") < coming, before).otherwise(latest), F.lit(0.0))
    return rows.withColumn("predicted", predicted).where(F.col("period_start") >= first)
