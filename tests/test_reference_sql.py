"""Every job that has reference SQL returns the same rows as that SQL in DuckDB."""

import os

import pytest

from comparison import differences, duckdb_rows
from impactlens.plans import jobs
from impactlens.sql_reference import all_reference_sql

NAMES = sorted(all_reference_sql())


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    folders = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        folders.append(odd)
    return folders


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(folder, all_reference_sql()[name])
    assert df.columns == cols
    diff = differences(df.collect(), expected)
    assert not diff, diff
