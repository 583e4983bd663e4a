"""Check that every batch job with a DuckDB reference query returns exactly the same rows as that query."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import panelcast.plans
from tests.support import assert_same_rows, run_sql


def _discover_sql_jobs():
    for module in pkgutil.iter_modules(panelcast.plans.__path__, "panelcast.plans."):
        if module.name.endswith("_sql"):
            sql_module = importlib.import_module(module.name)
            job_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, job in vars(job_module).items():
                statement = getattr(sql_module, f"{name.upper()}_SQL", None)
                if statement and job.__module__ == job_module.__name__:
                    yield pytest.param(job, statement, id=name)


@pytest.mark.parametrize(("job", "statement"), list(_discover_sql_jobs()))
def test_job_matches_reference_sql(spark, odd_dir, job, statement):
    expected = run_sql(statement, odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, odd_dir), expected)
