"""Each job against its expected-result SQL, run by DuckDB over the same export tables."""

import pytest

from tenantlens.plans.expected_sql import expected_sql
from tests.compare import diff
from tests.jobs import all_jobs

JOBS = all_jobs()
SQL = expected_sql()
# Free-text messages are not part of the comparison; rule codes and stages are.
MESSAGE_COLUMNS = {"validate_grants": ["error_message"], "validate_deployment_specs": ["error_message"]}


def test_every_statement_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_expected_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    df = JOBS[name](spark, tables_dir)
    df = df.drop(*MESSAGE_COLUMNS.get(name, []))
    problem = diff(df, tables_dir, SQL[name])
    assert problem is None, problem
