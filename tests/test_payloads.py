"""Decoding response bodies, and landing what they hold."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from capacity_engine.plans import ingest
from capacity_engine.sources.payloads import ENDPOINTS, parse_payloads
from capacity_engine.sources.schemas import LANDED_SCHEMAS, LANDING_KEYS
from capacity_engine.sources.tables import RunTables
from compare import as_multiset, spark_rows
from landing import T0

RESPONSES = LANDED_SCHEMAS["api_responses"]


def bodies(landed, endpoint):
    """One response per landing, whose body holds the given landed rows."""
    table, collection = ENDPOINTS[endpoint]
    key = LANDING_KEYS[table]
    fields = [F.col(c).alias("taskUser" if c == "task_users" else c) for c in landed.columns if c not in (key, "fetched_at")]
    grouped = landed.groupBy(F.col(key).alias("request_key"), "fetched_at").agg(F.collect_list(F.struct(*fields)).alias(collection))
    return grouped.select(F.lit(endpoint).alias("endpoint"), "request_key", "fetched_at", F.lit(200).alias("status_code"),
                          F.to_json(F.struct(F.struct(collection).alias("data"))).alias("body"))


@pytest.mark.parametrize("endpoint", ENDPOINTS)
def test_round_trip(spark, data_root, endpoint):
    landed = spark.read.parquet(f"{data_root}/odd/{ENDPOINTS[endpoint][0]}.parquet")
    decoded = parse_payloads(bodies(landed, endpoint), endpoint)
    assert decoded.columns == landed.columns
    # A report position comes from the place in the body, not from the record.
    assert as_multiset(spark_rows(decoded.drop("report_pos"))) == as_multiset(spark_rows(landed.drop("report_pos")))


def test_failed_and_malformed_bodies_give_no_rows(spark):
    # Invented responses: one good, the others with an error, a web page, text behind the object, or no list.
    good = '{"data": {"task": [{"taskKey": "t1", "actComplete": null}]}}'
    texts = [(200, good), (400, '{"error": "Bad Request"}'), (400, good), (200, "<html>busy</html>"), (200, good + " trailing"),
             (200, good + "," + good), (200, good + "]"), (200, '{"data": {"task": {}}}'), (200, ""), (200, None), (None, good)]
    rows = [(k, "tasks", str(k), T0, status, body) for k, (status, body) in enumerate(texts)]
    got = parse_payloads(spark.createDataFrame(rows, RESPONSES), "tasks").collect()
    assert [(r.task_key, r.request_key) for r in got] == [("t1", "0")]


def test_positions_numbers_and_field_names(spark):
    """Made-up report page: numbers stand for texts, and names differ in case and underscores."""
    body = ('{"data": {"report": [{"project_Number": 12345678.0, "project_Name": "1e7"}, {"projectNumber": 1.5e9},'
            ' {"PROJECT_NUMBER": " 7 ", "client_Name": 0.25}]}}')
    page = spark.createDataFrame([(1, "report", "500", T0, 200, body), (2, "report", "first", T0, 200, body)], RESPONSES)
    got = [(r.page_key, r.report_pos, r.project_number, r.project_name, r.client_name) for r in parse_payloads(page, "report").collect()]
    assert got[:3] == [("500", 500, "12345678", "1e7", None), ("500", 501, "1500000000", None, None), ("500", 502, " 7 ", None, "0.25")]
    assert [r[1] for r in got[3:]] == [0, 1, 2]


def test_landing_responses_twice_adds_nothing(spark, scratch):
    """Made-up responses of two endpoints with the same key, one of them repeated."""
    task = '{"data": {"tasks": [{"taskKey": "a", "taskUser": [{"taskKey": "a", "userName": "ann"}]}, {"taskKey": "b"}]}}'
    rows = [(1, "project", "7", T0, 200, task), (2, "project", "7", T0, 200, task),
            (3, "tasks", "7", T0, 200, '{"data": {"task": [{"taskKey": "a"}]}}'), (4, "time", "x", T0, 400, "{}"),
            (5, "time", "y", T0, 200, "busy"), (6, "other", "z", T0, 200, "{}")]
    spark.createDataFrame(rows, RESPONSES).write.parquet(f"{scratch}/in/api_responses.parquet")
    for _ in range(2):
        got = ingest.land_responses(spark, f"{scratch}/in", f"{scratch}/out")
        assert sorted((r.table_name, r.landing_key, r.record_key, r.n_nested) for r in got.collect()) == [
            ("project_tasks", "7", "a", 1), ("project_tasks", "7", "a", 1), ("project_tasks", "7", "b", 0),
            ("project_tasks", "7", "b", 0), ("task_status", "7", "a", None)]
        rejected = RunTables(spark, f"{scratch}/out").all_runs("quarantine", StructType.fromDDL("response_id long, reject_reason string"))
        assert sorted(map(tuple, rejected.collect())) == [(4, "failed"), (5, "bad_body"), (6, "unknown_endpoint")]
