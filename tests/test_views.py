"""SQL over the registered views, parameters bound as values, equals the DataFrame jobs."""

from paddock import jobs
from paddock.plans import reports, views
from paddock.sources.landed import landed
from tests.compare import diff
from tests.conftest import data_dir


def test_sql_reports_equal_dataframe_reports(spark):
    folder = data_dir("sf0.01")
    views.register_views(spark, landed(spark, folder), "2021-04-18")
    season = "SELECT * FROM driver_standings WHERE race_year = :year"
    got = [tuple(r) for r in views.run(spark, season, year=2020).collect()]
    want = [tuple(r) for r in jobs.season_table(spark, folder).collect()]
    assert got and not diff(got, want)
    views.register_views(spark, landed(spark, folder), "2021-03-28")
    got = [tuple(r) for r in views.run(spark, views.AFFECTED_SEASONS_QUERY, file_date="2021-03-28").collect()]
    want = [tuple(r) for r in jobs.affected_seasons(spark, folder).collect()]
    assert not diff(got, want)
    assert reports.DRIVER_ERAS[1] == (2001, 2010)
