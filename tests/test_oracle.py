"""Every job with a fully determined result, against its DuckDB statement."""

from __future__ import annotations

import os

import pytest

from momoflow.plans import jobs, oracle
from tests.oracle_compare import compare

NAMES = sorted(oracle.expected_sql())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf001, name):
    problems = compare(getattr(jobs, name)(spark, sf001), sf001, oracle.expected_sql()[name])
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    problems = compare(getattr(jobs, name)(spark, odd), odd, oracle.expected_sql()[name])
    assert not problems, "\n".join(problems)
