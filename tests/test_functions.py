import datetime as dt

from pyspark.sql import functions as F

from capacity_engine.functions import (
    normalize_project_number, parse_wall_clock, period_label, planning_period_end,
    planning_period_start,
)


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_parse_wall_clock_drops_offsets_without_converting(spark):
    cases = {
        "2023-03-01T08:00:00-06:00": dt.datetime(2023, 3, 1, 8),
        "2023-03-01T08:00:00Z": dt.datetime(2023, 3, 1, 8),
        "2023-03-01T08:00:00+05:30": dt.datetime(2023, 3, 1, 8),
        "2023-03-01 08:00:00": dt.datetime(2023, 3, 1, 8),
        "2023-03-01": dt.datetime(2023, 3, 1),
        "2023-03-01T08:00:00.250": dt.datetime(2023, 3, 1, 8, 0, 0, 250000),
        "": None, "TBD": None, "n/a": None, "0000-00-00T00:00:00": None, "31/12/2026": None,
        "2026-02-30T00:00:00": None, "2023-03-01T08:00": None, " 2023-03-01": None,
        "2023-03-01\n": None, None: None,
    }
    df = _one_col(spark, list(cases)).select("v", parse_wall_clock("v").alias("p"))
    got = {r.v: r.p for r in df.collect()}
    assert got == cases
    assert dict(df.dtypes)["p"] == "timestamp_ntz"


def test_normalize_project_number(spark):
    cases = {"1001.0": "1001", "1001.00": "1001", "10.05": "10.05", "A-100": "A-100",
             "1000123": "1000123", "100.": "100.", "1.0.0": "1.0", None: None}
    df = _one_col(spark, list(cases)).select("v", normalize_project_number("v").alias("n"))
    assert {r.v: r.n for r in df.collect()} == cases


def test_planning_period_bounds(spark):
    cases = {
        dt.date(2024, 2, 14): (dt.datetime(2024, 2, 15), dt.datetime(2024, 2, 29)),
        dt.date(2023, 2, 1): (dt.datetime(2023, 2, 15), dt.datetime(2023, 2, 28)),
        dt.date(2023, 11, 15): (dt.datetime(2023, 12, 1), dt.datetime(2023, 12, 14)),
        dt.date(2023, 12, 15): (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 14)),
        dt.date(2023, 12, 31): (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 14)),
    }
    df = _one_col(spark, list(cases), "date").select(
        "v", planning_period_start("v").alias("s"), planning_period_end("v").alias("e"))
    assert {r.v: (r.s, r.e) for r in df.collect()} == cases


def test_planning_period_always_starts_after_the_run_day(spark):
    days = spark.range(0, 800).select(F.date_add(F.lit("2023-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    bad = days.where(planning_period_start("d") <= F.col("d").cast("timestamp_ntz")).count()
    assert bad == 0


def test_period_label(spark):
    cases = {dt.date(2023, 3, 1): "Early March 2023", dt.date(2023, 3, 15): "Late March 2023",
             dt.date(2023, 3, 7): "On 07March2023", dt.date(2026, 11, 15): "Late November 2026"}
    df = _one_col(spark, list(cases), "date").select("v", period_label("v").alias("l"))
    assert {r.v: r.l for r in df.collect()} == cases
