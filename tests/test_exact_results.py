"""Check each job with an exact result against its SQL or Python reference implementation."""

import re

import pytest

from deedmill.jobs import JOBS
from deedmill.plans.statements import statement_names
from tests.brute_force import downloads, layout, listings, parties, texts
from tests.support import assert_same_rows, get_query_plan, run_sql

SQL_JOB_NAMES = [name for name in statement_names() if name in JOBS]
REFERENCE_IMPLEMENTATIONS = {
    name: implementation
    for module in (downloads, layout, listings, parties, texts)
    for name, implementation in vars(module).items()
    if name in JOBS
}


def run_job_to_arrow(spark, data_dir, name):
    result = JOBS[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition", get_query_plan(result)
    )
    return result.toArrow()


@pytest.mark.parametrize("name", SQL_JOB_NAMES)
def test_job_matches_sql_reference(spark, data_dir, name):
    result = run_job_to_arrow(spark, data_dir, name)
    expected = run_sql(name, data_dir)
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_python_reference(spark, data_dir, name):
    assert_same_rows(
        run_job_to_arrow(spark, data_dir, name),
        REFERENCE_IMPLEMENTATIONS[name](data_dir),
    )
