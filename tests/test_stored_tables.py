"""The derived tables as the jobs store them, equal to the same tables computed in one plan."""

import pytest

from paddock import jobs
from paddock.plans import marts
from paddock.sources.datasets import DROP_DATES
from paddock.sources.landed import landed
from tests.compare import diff
from tests.conftest import data_dir


@pytest.mark.parametrize("stored, replay", [
    (jobs.stored_driver_standings, marts.driver_standings),
    (jobs.stored_calculated_race_results, marts.calculated_race_results),
    (jobs.rebuilt_race_results, marts.rebuild_race_results),
])
def test_stored_table_equals_one_plan(spark, stored, replay):
    want = replay(landed(spark, data_dir("sf0.001")), DROP_DATES[-1])
    got = stored(spark, data_dir("sf0.001"))
    assert got.columns == want.columns or set(got.columns) == set(want.columns)
    assert not diff(got.select(want.columns).collect(), want.collect())
