"""Compare every job that has a reference SQL query against DuckDB, on typical and edge-case data."""

from __future__ import annotations

import importlib
import importlib.util
import re

import pytest

from ledgersift.plans.catalog import all_jobs
from tests.support import assert_matches_sql, get_physical_plan


def _cases():
    for name, job in all_jobs().items():
        module = f"{job.__module__}_sql"
        if importlib.util.find_spec(module) and (
            sql := getattr(importlib.import_module(module), name.upper(), None)
        ):
            yield pytest.param(job, sql, id=name)


@pytest.mark.parametrize(("job", "sql"), list(_cases()))
def test_matches_sql_on_typical_data(spark, small_dir, job, sql):
    result_df = job(spark, small_dir)
    assert_matches_sql(result_df, sql, small_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("job", "sql"), list(_cases()))
def test_matches_sql_on_edge_case_data_with_large_table_plans(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)
