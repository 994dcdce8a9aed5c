"""Held-out accuracy of the hours model and error bounds of the approximate reports."""

import math

import pytest
from pyspark.sql import functions as F

from capacity_engine.operators import model
from capacity_engine.plans import jobs
from capacity_engine.plans.landing import Landing


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hours_model_beats_the_mean_baseline(spark, data_root, folder):
    daily = Landing(spark, f"{data_root}/{folder}").estimate_chain["daily_totals"]
    predicted = model.hours_model(daily)
    _, test = model.split_by_work_date(daily)
    assert predicted.count() == test.count()
    assert model.mean_absolute_error(predicted) <= 1.05 * model.mean_absolute_error(
        model.baseline_predictions(daily))


def test_most_specific_median_is_found_with_one_join_for_all_levels_of_a_pair(spark):
    # Made-up totals: ann's designs for C have their own median by service A, but too few rows by service B.
    rows = [("ann", "Design", "C", "A", 1.0)] * 3 + [("ann", "Design", "C", "B", 5.0)] * 2 + [("ann", "Design", "D", "A", 8.0)] * 4 \
        + [("bo", "Copy", "C", "A", 2.0)] * 3
    columns = ["user_name", "task_name", "client_name", "service_code"]
    train = spark.createDataFrame(rows, [*columns, "actual_hours"])
    asked = {("ann", "Design", "C", "A"): 1.0, ("ann", "Design", "C", "B"): 1.0, ("ann", "Design", "E", "A"): 5.0,
             ("cy", "Copy", "C", "A"): 2.0, ("cy", "Design", "C", "B"): 5.0, ("cy", "Other", "C", "A"): 9.0, (None, "Copy", None, "B"): 2.0}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = model.predict(spark.createDataFrame(list(asked), columns), model.fit_medians(train), 9.0)
        joins = found._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin")
        assert {tuple(r[:4]): r.predicted for r in found.collect()} == asked
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert joins == 3  # with person and task, task and service, and task


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = math.floor(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_daily_quantiles_within_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    daily = jobs.daily_task_hours(spark, d)
    groups = daily.groupBy("user_name", "task_name").agg(F.collect_list("actual_hours").alias("v"))
    exact = {(r.user_name, r.task_name): r.v for r in groups.collect()}
    for r in jobs.daily_hours_quantiles(spark, d).collect():
        values = exact[(r.user_name, r.task_name)]
        assert r.n == len(values)
        assert _rank_ok(values, 0.5, r.p50) and _rank_ok(values, 0.9, r.p90)


def test_latency_percentiles_within_rank_error(spark, data_root):
    d = f"{data_root}/sf0.1"
    log = spark.read.parquet(f"{d}/fetch_log.parquet")
    exact = {r.endpoint: r.v for r in log.groupBy("endpoint").agg(F.collect_list("elapsed_ms").alias("v")).collect()}
    for r in jobs.fetch_latency_percentiles(spark, d).collect():
        values = exact[r.endpoint]
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(values, q, got)


def test_active_staff_estimates_within_bounds(spark, data_root):
    d = f"{data_root}/sf0.1"
    sheets = jobs.scan_timesheets(spark, d).where("user_name is not null and week_start is not null")
    exact = {r.week_start: r.n for r in sheets.groupBy("week_start").agg(F.count_distinct("user_name").alias("n")).collect()}
    got = {r.week_start: r.approx_people for r in jobs.approx_active_staff_per_week(spark, d).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[w] - exact[w]) / exact[w] for w in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
