"""Named views for analysts who prefer SQL.

``register_views`` names the derived tables as session temp views
(race_results, driver_standings, constructor_standings, calculated_race_results),
so reports can be written as Spark SQL over them. Parameters are bound as
values with named markers, never spliced into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.plans import marts
from paddock.sources.landed import Landed

# One drop's touched seasons, every row of them, with the drop date bound as :file_date.
AFFECTED_SEASONS_QUERY = """
SELECT * FROM race_results
WHERE race_year IN (SELECT race_year FROM race_results WHERE file_date = :file_date)
"""


def register_views(spark: SparkSession, landed: Landed, through: str) -> list[str]:
    """Registers the derived tables, as built through drop ``through``, as temp views."""
    rr = marts.race_results(landed, through)
    views = {
        "race_results": rr,
        "driver_standings": marts.driver_standings_from(rr),
        "constructor_standings": marts.constructor_standings_from(rr),
        "calculated_race_results": marts.calculated_race_results(landed, through),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run(spark: SparkSession, query: str, **params) -> DataFrame:
    """Runs SQL over the registered views with named parameters bound as values."""
    return spark.sql(query, args=params)
