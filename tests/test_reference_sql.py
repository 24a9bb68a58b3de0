"""Every batch job against the DuckDB SQL that states its result, on small data folders.

``odd`` holds nulls, repeated rows and repeated keys; ``sf0.001`` is the smallest regular size.
"""

import os

import pytest

import compare
from playmaker.plans.catalog import JOBS, EXPECTED_SQL

CHECKED = sorted(n for n in EXPECTED_SQL if n in JOBS)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_expected_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    df = JOBS[name](spark, root)
    expected = compare.duckdb_result(EXPECTED_SQL[name], root)
    compare.assert_same(df, expected, f"{name}@{folder}")
