"""Forecasts compared with a day-by-day simulation, on rows made up for the test."""

import datetime as dt
import random

import pytest

from capacity_engine.operators.forecasts import delivery_forecast, service_demand_forecast

AS_OF = dt.datetime(2026, 3, 10, 12)
PLAN = ("project_number string, task_key string, task_name string, user_name string, plan_start timestamp_ntz, "
        "plan_complete timestamp_ntz, act_complete timestamp_ntz, estimate double")
CALENDAR = "user_name string, day timestamp_ntz, scheduled_hours double, absent_hours double"


def at(day, hour=9):
    return None if day is None else dt.datetime(2026, 3, 1, hour) + dt.timedelta(days=day)


def simulated(plan, calendar):
    """Each person's tasks worked off one after another, a day's hours at a time."""
    offer = {}
    for user, day, scheduled, absent in calendar:
        offer[user, day.date()] = offer.get((user, day.date()), 0) + (scheduled or 0) - (absent or 0)
    done = {row[:2] for row in plan if row[6]}
    tasks = {}
    for row in plan:
        if row[1] and row[3] and row[:2] not in done:
            tasks.setdefault(row[:4], []).append(row)
    order = sorted(tasks, key=lambda t: (min((r[4] for r in tasks[t] if r[4]), default=dt.datetime.min), t[0] or "", t[1], t[2] or ""))
    left, out = {k: max(v, 0) for k, v in offer.items()}, {}
    for task in order:
        rows, user = tasks[task], task[3]
        start = max(min((r[4].date() for r in rows if r[4]), default=AS_OF.date()), AS_OF.date())
        due, need, finish = max((r[5].date() for r in rows if r[5]), default=None), rows[0][7] or 0, None
        days = sorted(d for u, d in left if u == user and d >= AS_OF.date())
        if need > 0:
            for day in days:
                if day < start:
                    left[user, day] = 0  # waiting for the start; later tasks start no earlier
                    continue
                used = min(need, left[user, day])
                need, left[user, day] = need - used, left[user, day] - used
                if need < 1e-6:
                    finish = day
                    break
        out[task] = rows[0][7], finish, (finish - due).days if finish and due else None
    return out


@pytest.mark.parametrize("seed", range(3))
def test_tasks_end_when_the_simulation_ends_them(spark, seed):
    rng = random.Random(seed)
    usual = {(u, n): rng.choice([None, 0.0, 0.1, 2.5, 4.0, 8.0, 13.3]) for u in ("ann", "bo", "cy", "di", None) for n in ("Copy", "Print", None)}
    plan = []
    for _ in range(150):
        user, name = rng.choice(["ann", "ann", "bo", "cy", "di", None]), rng.choice(["Copy", "Print", None])
        plan.append((rng.choice(["1", "2"]), rng.choice([None, *map(str, range(40))]), name, user, at(rng.choice([None, *range(0, 60)]), rng.randrange(24)),
                     at(rng.choice([None, *range(5, 70)])), at(3) if rng.random() < 0.05 else None, usual[user, name]))
    plan += plan[:10]
    # "cy" has a gap and an early end, "di" no calendar, and some days have two rows or more absence than work.
    calendar = [(u, at(d, 0), rng.choice([8.0, 4.0, None]), rng.choice([None, 2.0, 9.0]))
                for u, days in (("ann", range(0, 120)), ("bo", range(5, 90)), ("cy", [*range(9, 15), *range(30, 40)]), (None, range(9)))
                for d in days for _ in range(rng.choice([1, 1, 1, 2]))]
    got = delivery_forecast(spark.createDataFrame(plan, PLAN), spark.createDataFrame(calendar, CALENDAR), AS_OF).collect()
    found = {tuple(r)[:4]: tuple(r)[4:] for r in got}
    assert len(found) == len(got) and sum(r.finish_day is not None for r in got) > 20
    assert found == simulated(plan, calendar)


def test_nothing_planned(spark):
    assert delivery_forecast(spark.createDataFrame([], PLAN), spark.createDataFrame([], CALENDAR), AS_OF).count() == 0


def test_services_are_predicted_from_the_half_months_before(spark):
    entries = [("DSN", dt.datetime(2026, 2, 28, 23), 6.0), ("DSN", dt.datetime(2026, 2, 15), 6.0), ("DSN", dt.datetime(2025, 12, 1), 3.0),
               ("DSN", dt.datetime(2026, 2, 14), None), ("DSN", dt.datetime(2026, 3, 1), 99.0), ("DSN", dt.datetime(2027, 1, 1), 99.0),
               ("OLD", dt.datetime(2020, 1, 1), 5.0), ("", None, 5.0), (None, dt.datetime(2026, 2, 1), 5.0)]
    frame = spark.createDataFrame(entries, "service_code string, work_date timestamp_ntz, actual_hours double")
    rows = {(r.service_code, r.period_start): (r.logged_hours, r.predicted) for r in service_demand_forecast(frame, AS_OF).collect()}
    assert len(rows) == 3 * 18
    dsn = {day: row for (code, day), row in rows.items() if code == "DSN"}
    # March 1 to 14 isn't over on the 10th: it is neither shown nor learned from.
    assert min(dsn) == dt.date(2025, 9, 1) and max(dsn) == dt.date(2026, 6, 1) and dt.date(2026, 3, 1) not in dsn
    assert dsn[dt.date(2026, 2, 15)] == (12.0, 0.5) and dsn[dt.date(2025, 12, 1)] == (3.0, 0.0)
    assert all(dsn[day] == (None, 2.5) for day in dsn if day > dt.date(2026, 3, 1))
    assert all(row in ((0.0, 0.0), (None, 0.0)) for (code, _), row in rows.items() if code != "DSN")
