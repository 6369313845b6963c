"""Predicting points finishes from the grid and earlier form.

Label: a classified finish in the top ten. Features per race_results row:

* ``grid`` and the race's field size (how many cars started), and the grid slot
  as a share of the field (a pit-lane start, grid 0, counts as the last slot);
* the driver name's and the team's summed points in the previous season (0 if none);
* the driver name's number of earlier rows (experience).

The model is Spark ML logistic regression, trained on the seasons up to a cut-off
and scored on later seasons. Feature building is skew-safe: a driver's earlier
rows are counted per season and summed across seasons, so no window ever holds
a whole career (one driver may hold a twelfth of all results).
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import saved

log = logging.getLogger(__name__)

RESULT_COLUMNS = ("race_id", "race_year", "driver_name", "team", "grid", "position", "points")
FEATURES = ("grid_slot", "grid_share", "field_size", "prev_driver_points", "prev_team_points", "log_experience")


def points_finish_features(race_results_df: DataFrame) -> DataFrame:
    """One row per race_results row with the label and the model features."""
    rr = race_results_df.select(*RESULT_COLUMNS)
    field = rr.groupBy("race_id").agg(F.count(F.lit(1)).alias("field_size"))
    season_driver = rr.groupBy("driver_name", "race_year").agg(
        F.coalesce(F.sum("points"), F.lit(0.0)).cast("double").alias("pts"), F.count(F.lit(1)).alias("rows"))
    # Rows in earlier seasons: a running sum over one driver's seasons (a few dozen rows per name).
    seasons = Window.partitionBy("driver_name").orderBy("race_year").rowsBetween(Window.unboundedPreceding, -1)
    season_driver = season_driver.withColumn("earlier_seasons_rows", F.coalesce(F.sum("rows").over(seasons), F.lit(0)))
    prev_driver = season_driver.select("driver_name", (F.col("race_year") + 1).alias("race_year"),
                                       F.col("pts").alias("prev_driver_points"))
    prev_team = rr.groupBy("team", "race_year").agg(F.coalesce(F.sum("points"), F.lit(0.0)).cast("double")
                                                   .alias("prev_team_points")) \
        .select("team", (F.col("race_year") + 1).alias("race_year"), "prev_team_points")
    # Rows earlier in the same season: a window over one driver's season (about twenty races).
    in_season = Window.partitionBy("driver_name", "race_year").orderBy("race_id") \
        .rangeBetween(Window.unboundedPreceding, -1)
    j = (
        rr.withColumn("earlier_in_season", F.count(F.lit(1)).over(in_season))
        .join(field, "race_id")
        .join(season_driver.select("driver_name", "race_year", "earlier_seasons_rows"), ["driver_name", "race_year"],
              "left")
        .join(prev_driver, ["driver_name", "race_year"], "left")
        .join(prev_team, ["team", "race_year"], "left")
    )
    slot = F.when((F.col("grid") >= 1), F.col("grid")).otherwise(F.col("field_size")).cast("double")
    experience = F.coalesce(F.col("earlier_seasons_rows"), F.lit(0)) + F.col("earlier_in_season")
    return j.select(
        "race_id", "race_year", "driver_name",
        F.coalesce(F.col("position").between(1, 10), F.lit(False)).alias("label"),
        slot.alias("grid_slot"),
        (slot / F.col("field_size")).alias("grid_share"),
        F.col("field_size").cast("double").alias("field_size"),
        F.coalesce(F.col("prev_driver_points"), F.lit(0.0)).alias("prev_driver_points"),
        F.coalesce(F.col("prev_team_points"), F.lit(0.0)).alias("prev_team_points"),
        F.log1p(experience.cast("double")).alias("log_experience"),
    )


def predict_points_finish(race_results_df: DataFrame, train_until: int = 2015, score_from: int = 2016,
                          score_until: int = 2020) -> tuple[DataFrame, float]:
    """Trains on seasons up to ``train_until`` and scores ``score_from``-``score_until``.

    Returns the scored rows (race_id, driver_name, label, probability) and the
    area under the ROC curve on them. Results and features are read many times,
    so both are stored once.
    """
    results = saved(race_results_df.select(*RESULT_COLUMNS), "form-results")
    feats = saved(points_finish_features(results).withColumn("y", F.col("label").cast("double")), "form-features")
    train = feats.where(F.col("race_year") <= train_until)
    test = feats.where(F.col("race_year").between(score_from, score_until))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="y", maxIter=100, regParam=0.0),
    ]).fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="y", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    log.info("points-finish model: test AUC %.4f", auc)
    out = scored.select("race_id", "driver_name", "label",
                        vector_to_array("probability")[1].alias("probability"))
    return out, auc
