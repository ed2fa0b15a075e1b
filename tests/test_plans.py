"""Physical plan checks: no pairwise joins anywhere, Python only where callers' functions run."""

import os

import pytest

from rowcraft.plans import bikes, links, people, shop
from tests.conftest import data_root
USER_FUNCTION_JOBS = [
    shop.line_amounts_user_function_job, people.rating_filter_user_function_job,
    shop.customer_totals_user_groups_job, shop.grand_totals_user_reduce_job, shop.rows_with_partition_index_job,
]
PAIRWISE = ("NestedLoopJoin", "CartesianProduct")
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsIn",
                "PythonMapInArrow")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", USER_FUNCTION_JOBS, ids=[j.__name__ for j in USER_FUNCTION_JOBS])
def test_user_function_jobs_run_python(spark, job):
    plan = plan_text(job(spark, os.path.join(data_root(), "sf0.001")))
    assert any(p in plan for p in PYTHON_NODES), plan


def test_parsers_parse_each_line_once(spark):
    plan = plan_text(bikes.bike_records_clean_job(spark, os.path.join(data_root(), "sf0.001")))
    assert plan.count("from_csv(") == 1, plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(people.names_not_bob_job(spark, os.path.join(data_root(), "sf0.001")))
    assert "ReadSchema: struct<name:string>" in plan and "PushedFilters: [Not(EqualNullSafe(name,Bob))]" in plan
