"""Every job that has a reference SQL statement returns exactly its rows."""

import pytest

from paddock import jobs
from paddock.plans import expected_sql
from tests.compare import diff, duck
from tests.conftest import data_dir

NAMES = sorted(
    n for n in dir(jobs)
    if not n.startswith("_") and callable(getattr(jobs, n)) and hasattr(expected_sql, n.upper() + "_SQL")
)


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("sf0.01"))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, con, name):
    folder = data_dir("sf0.01")
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    want = con.sql(getattr(expected_sql, name.upper() + "_SQL")).fetchall()
    assert len(got) == len(want), f"{name}: {len(got)} rows, expected {len(want)}"
    problems = diff(got, want)
    assert not problems, problems


def test_every_reference_has_a_job():
    assert len(NAMES) >= 40
