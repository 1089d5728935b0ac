"""Every query with reference SQL returns the same rows as DuckDB running
that SQL over the same tables (sf0.01 and the odd-rows copy)."""

import os

import pytest
from compare import diff, rows_of
from conftest import data_dir, duck

from quotelens.plans import jobs

NAMES = jobs.reference_sql_names()


@pytest.fixture(scope="module")
def connections():
    out = {}
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_dir(), name)
        if os.path.isdir(folder):
            out[name] = (folder, duck(folder))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, connections, folder_name, name):
    if folder_name not in connections:
        pytest.skip(f"{folder_name} not present")
    folder, con = connections[folder_name]
    df = getattr(jobs, f"{name}_job")(spark, folder)
    result = con.execute(jobs.reference_sql(name))
    expected_cols = [c[0] for c in result.description]
    assert df.columns == expected_cols
    problems = diff(rows_of(df.collect()), rows_of(result.fetchall()))
    assert not problems, "\n".join(problems)


def test_every_job_with_sql_exists():
    for name in NAMES:
        assert hasattr(jobs, f"{name}_job"), name
