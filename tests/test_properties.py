"""Properties that must hold whatever the data: conservation, row counts, partition independence."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from capacity_engine.operators import estimates
from capacity_engine.operators.estimates import DAILY_KEYS
from capacity_engine.plans import jobs
from compare import as_multiset, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_daily_totals_conserve_hours_of_complete_entries(spark, folder):
    named = jobs.name_time_entries(spark, folder)
    complete = named.na.drop(how="any", subset=DAILY_KEYS)
    logged = complete.agg(F.coalesce(F.sum("actual_hours"), F.lit(0.0))).first()[0]
    summed = jobs.daily_task_hours(spark, folder).agg(F.coalesce(F.sum("actual_hours"), F.lit(0.0))).first()[0]
    assert summed == pytest.approx(logged, rel=1e-9, abs=1e-9)


def test_estimates_keep_the_assignment_rows(spark, folder):
    assert jobs.attach_estimates(spark, folder).count() == jobs.task_assignments(spark, folder).count()


def test_every_plan_row_belongs_to_a_recent_project(spark, folder):
    plan_projects = jobs.capacity_plan(spark, folder).select("project_number").distinct()
    recent = jobs.recent_projects(spark, folder).select("project_number").distinct()
    assert plan_projects.join(recent, "project_number", "left_anti").count() == 0


@pytest.mark.parametrize("name", ["capacity_plan", "quota_status", "user_task_estimates", "replanned_tasks"])
def test_results_do_not_depend_on_partitioning(spark, folder, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = as_multiset(spark_rows(getattr(jobs, name)(spark, folder)), 9)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = as_multiset(spark_rows(getattr(jobs, name)(spark, folder)), 9)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_few_entries_are_joined_to_be_named(spark, monkeypatch):
    # Made-up sheets: one owner, two owners, none, and an entry in "a" that points to "b".
    sheets = spark.createDataFrame([("a", "ann"), ("b", "bo"), ("b", "Bo"), ("c", None), ("c", None)], "timesheet_key string, user_name string")
    points_to = {"a": ["a"] * 20 + ["b", None, "z"], "b": ["b"], "c": ["c"]}
    blank = [c for c in estimates.NAMED_ENTRY_COLUMNS if c not in ("time_sheet_key", "user_name")]
    entries = sheets.join(spark.createDataFrame([(k, t) for k, ts in points_to.items() for t in ts], "timesheet_key string, time_sheet_key string"),
                          "timesheet_key").select("*", *[F.lit(None).cast("string").alias(c) for c in blank])
    owners = estimates.timesheet_owners(sheets)
    joined, join = [], estimates._joined_names
    monkeypatch.setattr(estimates, "_joined_names", lambda e, o: joined.append(e.count()) or join(e, o))
    names = [Counter(map(tuple, estimates.name_time_entries(e, owners).select("time_sheet_key", "user_name").collect()))
             for e in (entries, entries.drop("user_name"))]
    assert names[0] == names[1] == {("a", "ann"): 20, ("b", "bo"): 3, ("b", "Bo"): 3, (None, None): 1, ("z", None): 1, ("c", None): 2}
    assert joined == [7, 27]
