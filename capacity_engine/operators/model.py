"""Predicting a person's daily hours on a task, with back-off for unseen pairs.

The model is a hierarchy of approximate medians of the training daily totals:
(user, task name, client, service), then (user, task name, client), then
(user, task name), (task name, service), (task name), and the overall median.
A prediction uses the most specific level holding at least ``min_rows``
training rows. Medians minimise absolute error and shrug off corrections
and outliers; every level is a partial aggregation with a bounded sketch, so
a hot person or task never gathers its rows in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capacity_engine.operators.estimates import DAILY_KEYS

LEVELS = [
    ("user_name", "task_name", "client_name", "service_code"),
    ("user_name", "task_name", "client_name"),
    ("user_name", "task_name"),
    ("task_name", "service_code"),
    ("task_name",),
]
PAIR = ("user_name", "task_name")


def split_by_work_date(daily_totals: DataFrame, split_date: str = "2026-07-01"):
    """(train, test): training rows have work-date text before ``split_date`` (first ten characters)."""
    day = F.substring("work_date", 1, 10)
    return daily_totals.where(day < F.lit(split_date)), daily_totals.where(~(day < F.lit(split_date)))


def fit_medians(train: DataFrame, accuracy: int = 10_000) -> dict[tuple[str, ...], DataFrame]:
    """Per level: the approximate median and row count of training totals per group.

    All levels come from one GROUPING SETS aggregation (one shuffle); each
    level is then the slice of that result with its grouping id.
    """
    columns = sorted({c for level in LEVELS for c in level})
    stats = train.groupingSets([list(level) for level in LEVELS], *columns).agg(
        F.percentile_approx("actual_hours", 0.5, accuracy).alias("_median"),
        F.count(F.lit(1)).alias("_rows"),
        F.grouping_id(*columns).alias("_gid"),
    )
    out = {}
    for i, level in enumerate(LEVELS):
        gid = sum(1 << (len(columns) - 1 - j) for j, c in enumerate(columns) if c not in level)
        out[level] = stats.where(F.col("_gid") == gid).select(
            *level, F.col("_median").alias(f"_m{i}"), F.col("_rows").alias(f"_n{i}"))
    return out


def predict(rows: DataFrame, medians: dict[tuple[str, ...], DataFrame], overall: float,
            min_rows: int = 3) -> DataFrame:
    """Add ``predicted`` to ``rows`` from the most specific level with enough history.

    The levels of a person and task come in one join: a pair carries the medians of its
    clients and services, so that rows are exchanged once for all of these levels.
    """
    enough = {level: stats.where(F.col(f"_n{i}") >= min_rows).na.drop(subset=list(level))
              .select(*level, F.col(f"_m{i}").alias("_m")) for i, (level, stats) in enumerate(medians.items())}
    of_pairs = [level for level in enough if set(PAIR) <= set(level)]
    out, picks = rows, []
    if of_pairs:
        parts = [enough[level].select(*PAIR, F.lit(i).alias("_level"), _rest(level).alias("_rest"), "_m")
                 for i, level in enumerate(of_pairs)]
        found = reduce(DataFrame.union, parts).groupBy(*PAIR).agg(*[
            F.map_from_entries(F.collect_list(F.when(F.col("_level") == i, F.struct("_rest", "_m")))).alias(f"_p{i}")
            for i in range(len(of_pairs))])
        # Only the medians found go on with the rows, not those of the whole pair.
        out = out.join(found, list(PAIR), "left").select(*rows.columns, *[
            F.col(f"_p{i}")[_rest(level)].alias("_m" + "_".join(level)) for i, level in enumerate(of_pairs)])
    for level, stats in enough.items():
        found_here = "_m" + "_".join(level)
        if level not in of_pairs:
            out = out.join(stats.withColumnRenamed("_m", found_here), list(level), "left")
        picks.append(F.col(found_here))
    return out.select(*rows.columns, F.coalesce(*picks, F.lit(float(overall))).alias("predicted"))


def _rest(level: tuple[str, ...]) -> Column:
    """What a level adds to person and task, as a key; null if a part of it is null."""
    more = [F.col(c) for c in level if c not in PAIR]
    return F.when(reduce(lambda a, b: a & b, [c.isNotNull() for c in more], F.lit(True)),
                  F.to_json(F.array(F.lit(""), *more)))


def hours_model(daily_totals: DataFrame, split_date: str = "2026-07-01", min_rows: int = 3) -> DataFrame:
    """Predictions for every test row (work date on or after ``split_date``).

    The daily totals feed the fit and the predictions, so they are
    checkpointed once (to the shared checkpoint folder) instead of being
    recomputed from the landings for each use.
    """
    train, test = split_by_work_date(daily_totals.checkpoint(eager=True), split_date)
    overall = train.agg(F.percentile_approx("actual_hours", 0.5, 10_000).alias("m")).first()["m"]
    predicted = predict(test, fit_medians(train), overall if overall is not None else 0.0, min_rows)
    return predicted.select(*DAILY_KEYS, "actual_hours", "predicted")


def baseline_predictions(daily_totals: DataFrame, split_date: str = "2026-07-01") -> DataFrame:
    """The baseline predictor: mean training hours of the (user, task name), else the overall mean."""
    train, test = split_by_work_date(daily_totals, split_date)
    overall = train.agg(F.avg("actual_hours").alias("m")).first()["m"]
    means = train.groupBy("user_name", "task_name").agg(F.avg("actual_hours").alias("_mean"))
    return test.join(means, ["user_name", "task_name"], "left").select(
        *DAILY_KEYS, "actual_hours",
        F.coalesce("_mean", F.lit(float(overall or 0.0))).alias("predicted"))


def mean_absolute_error(predictions: DataFrame) -> float:
    return predictions.agg(F.avg(F.abs(F.col("predicted") - F.col("actual_hours")))).first()[0]
