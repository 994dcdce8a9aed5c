"""Rate-bounded fetching with an injected transport, retries, and batch union."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from capacity_engine.sources.fetch import fetch_by_key, fetch_with_retries, growth
from capacity_engine.sources.landed import union_batches


def flaky(request):
    """A made-up transport for the test: keys ending in 7 fail once, 'boom' always raises."""
    key = request["request_key"]
    if key == "boom":
        raise ConnectionError("connection reset")
    if key.endswith("7") and request["attempt"] == 0:
        return 503, "Service Unavailable", "<html>busy</html>"
    return 200, "OK", None


def _requests(spark):
    keys = [str(i) for i in range(20)] + ["boom"]
    return spark.createDataFrame([("time", k) for k in keys], "endpoint string, request_key string")


def test_failures_become_rows(spark):
    got = {r.request_key: (r.status_code, r.reason) for r in fetch_by_key(_requests(spark), flaky, 4, delay_seconds=0).collect()}
    assert len(got) == 21
    assert got["7"] == (503, "Service Unavailable")
    assert got["boom"][0] is None and "ConnectionError" in got["boom"][1]
    assert got["3"] == (200, "OK")


def test_retries_refetch_only_failures(spark, scratch):
    out = fetch_with_retries(spark, _requests(spark), flaky, scratch, max_rounds=3, parallelism=4, delay_seconds=0)
    per_round = {r.attempt: r.n for r in out.groupBy("attempt").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_round == {0: 21, 1: 3, 2: 1}
    final = out.groupBy("request_key").agg(F.max_by("status_code", "attempt").alias("s"))
    assert {r.request_key for r in final.where("s is null or s <> 200").collect()} == {"boom"}


def test_union_batches_fills_missing_columns(spark):
    a = spark.createDataFrame([("k1", "x", 1)], "key string, name string, n int")
    b = spark.createDataFrame([("k1", 1), ("k1", 1)], "key string, n int")
    rows = union_batches(a, b).collect()
    assert len(rows) == 3
    assert Counter((r.key, r.name, r.n) for r in rows) == Counter(
        {("k1", None, 1): 2, ("k1", "x", 1): 1})


@pytest.mark.parametrize("parallelism", [1, 4])
def test_the_whole_job_keeps_one_rate(spark, parallelism):
    times = sorted(r.fetched_at for r in fetch_by_key(_requests(spark), flaky, parallelism, delay_seconds=0.1).collect())
    # 21 calls start at intervals of 0.1 s; with several tasks the last turn may not be full.
    assert (times[-1] - times[0]).total_seconds() >= 0.1 * (len(times) - parallelism)


def test_a_second_run_calls_only_what_is_missing(spark, scratch):
    requests = _requests(spark)
    first = fetch_by_key(requests, flaky, 2, 0, scratch)
    assert first.count() == 21 and fetch_by_key(requests, flaky, 2, 0, scratch).count() == 21
    more = requests.union(spark.createDataFrame([("time", "new"), ("time", None)], requests.schema))
    rows = fetch_with_retries(spark, more, flaky, scratch, max_rounds=2, parallelism=2, delay_seconds=0, calls_per_write=2)
    assert sorted((r.request_key, r.attempt) for r in rows.exceptAll(first).collect()) == [("17", 1), ("7", 1), ("boom", 1), ("new", 0)]


def test_quick_calls_are_landed_in_few_writes(spark, scratch):
    requests = spark.range(400).selectExpr("'time' AS endpoint", "concat(id, 'x') AS request_key")
    rows = fetch_with_retries(spark, requests, flaky, scratch, parallelism=2, delay_seconds=0, calls_per_write=5)
    assert rows.count() == rows.select("request_key").distinct().count() == 400
    assert len(os.listdir(f"{scratch}/responses")) < 10


def test_writes_grow_towards_a_minute_each(spark, scratch):
    requests = spark.range(400).selectExpr("'time' AS endpoint", "concat(id, 'x') AS request_key")
    rows = fetch_with_retries(spark, requests, flaky, scratch, parallelism=2, delay_seconds=0, calls_per_write=5)
    assert rows.count() == 400 and len(os.listdir(f"{scratch}/responses")) < 6
    assert [growth(s) for s in (0, 3, 20, 60, 2800)] == [10, 10, 3, 1, 1]


def test_first_attempts_go_before_repeated_ones(spark, scratch):
    requests = spark.range(60).selectExpr("'time' AS endpoint", "concat(id, '7') AS request_key")
    rows = fetch_with_retries(spark, requests, flaky, scratch, parallelism=2, delay_seconds=0, calls_per_write=7)
    times = rows.groupBy("attempt").agg(F.count("*"), F.min("fetched_at"), F.max("fetched_at")).orderBy("attempt").collect()
    assert [t[:2] for t in times] == [(0, 60), (1, 60)] and times[0][3] <= times[1][2]
    assert len(os.listdir(f"{scratch}/responses")) < 10
