"""Every batch job equals its SQL statement (run by DuckDB) on the shared tables."""

import pytest

from capacity_engine.plans import jobs
from capacity_engine.plans.statements import LANDED_TABLES, job_sql
from compare import diff, duck_connection

SQL = job_sql()
JOB_FOR = {"interactive_capacity_plan": jobs.interactive_capacity_plan_rows}
BATCH = sorted(n for n in SQL if n in JOB_FOR or hasattr(jobs, n))


def _job(name):
    return JOB_FOR.get(name) or getattr(jobs, name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    return duck_connection(folder, LANDED_TABLES)


@pytest.mark.parametrize("name", BATCH)
def test_job_matches_job_sql(spark, folder, duck, name):
    assert diff(_job(name)(spark, folder), duck, SQL[name]) is None
