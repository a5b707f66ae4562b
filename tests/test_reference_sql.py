"""Every job that has reference SQL returns exactly the SQL's rows.

The SQL reads the raw tables in DuckDB and shares no code with the library, so
this checks parsing, stop rules, keep-first, joins and aggregates independently.
The odd sample has nulls, re-sent rows, repeated keys and malformed pages.
"""

import pytest

from retail_star import jobs
from retail_star.plans.oracles import load_oracles

from oracle_compare import compare

ORACLES = load_oracles()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql_on_odd_sample(spark, data_dir, name):
    root = f"{data_dir}/odd"
    assert compare(getattr(jobs, name)(spark, root), root, ORACLES[name]) == []
