"""Predicting points finishes."""

from paddock.plans.prediction import predict_points_finish


def test_results_are_read_once_for_training_and_scoring(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    # Seasons, names and places are made up for the test.
    rows = [(year, year, f"driver {i}", f"team {i // 2}", i, 1 + (i * 7 + year) % 20, 5.0) for year in range(2010, 2019) for i in range(1, 21)]
    schema = "race_id long, race_year int, driver_name string, team string, grid int, position int, points float"
    results = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), schema)
    scored, auc = predict_points_finish(results)
    assert scored.count() == 60 and scored.where("label").count() == 30 and 0 <= auc <= 1
    assert read.value == len(rows)
