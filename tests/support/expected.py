"""Expected results for each exact job, from its reference SQL if available, otherwise from the brute-force oracle."""

from functools import cache
from importlib import import_module, util

from offermill.cli import all_jobs
from tests.support.brute_force import BruteForceOracle
from tests.support.tables import assert_same_rows, run_sql

JOBS = all_jobs()

get_oracle = cache(BruteForceOracle)


def assert_matches_expected(result_df, folder, job_name):
    """Assert that ``result_df`` matches the job's expected output for ``folder`` and return the row count."""
    sql_module = f"{JOBS[job_name].__module__}_sql"
    if util.find_spec(sql_module) and (
        query := getattr(import_module(sql_module), job_name.upper(), None)
    ):
        columns, expected = run_sql(folder, query)
        assert result_df.columns == columns
    else:
        expected = list(getattr(get_oracle(folder), job_name)())
    assert_same_rows(result_df, expected)
    return len(expected)
