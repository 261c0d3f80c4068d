"""Every job that has SQL for its result, on the small tables with nulls,
repeated rows and repeated keys."""

import importlib
import os
import pkgutil

import pytest

import eventide.plans
from tests.oracle import assert_same


def _jobs():
    found = []
    for info in pkgutil.iter_modules(eventide.plans.__path__):
        module = importlib.import_module(f"eventide.plans.{info.name}")
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(module, name[: -len("_SQL")].lower(), None)
                if callable(job):
                    found.append((f"{info.name}.{job.__name__}", job, getattr(module, name)))
    return sorted(found, key=lambda x: x[0])


JOBS = _jobs()


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_jobs_found():
    assert len(JOBS) > 70


@pytest.mark.parametrize("label,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql_on_odd_rows(spark, odd, label, job, sql):
    assert_same(job(spark, odd), odd, sql)
