"""Test that each job's output matches its SQL definition on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql_definition
from tillage.jobs import all_jobs, sql_definitions

# Physical operators that compare all pairs of rows or serialize rows to Python workers.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)

SCENARIO_FIXTURES = {
    "sample": ("spark", "medium_dir"),
    "awkward": ("spark_at_scale", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


def check_job(spark, source_dir, name):
    result_df = all_jobs()[name](spark, source_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if name in sql_definitions():
        assert_matches_sql_definition(result_df, name, source_dir)
    else:
        result_df.write.format("noop").mode("overwrite").save()


@pytest.fixture(scope="module", params=SCENARIO_FIXTURES)
def checks(request):
    """Yield a future for each selected job's check. They run concurrently because a small job uses few cores."""
    spark, source_dir = map(request.getfixturevalue, SCENARIO_FIXTURES[request.param])
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(check_job, spark, source_dir, name)
        for name in dict.fromkeys(job_names)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", all_jobs())
def test_job_runs_and_matches_sql_definition_if_present(checks, name):
    checks[name].result()
