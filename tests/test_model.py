"""The demand forest on a planted signal."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftcast.functions.calendar import MODEL_FEATURES
from shiftcast.operators import model as M
from shiftcast.operators.evaluation import regression_metrics
from shiftcast.operators.features import demand_features


@pytest.fixture(scope="module")
def planted(spark):
    # Orders are a noiseless function of place and hour that no business flag captures.
    rows = []
    for d in range(28):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=d)
        for place in (100, 200, 300):
            for hour in range(6, 24):
                orders = (place // 100) * 6 + (hour - 6)
                rows.append((place, day, hour, day.strftime("%A"), orders))
    df = spark.createDataFrame(rows, "place_id BIGINT, date DATE, hour INT, weekday STRING, orders BIGINT")
    return demand_features(df).cache()


def test_forest_learns_the_signal(spark, planted):
    train = planted.where(F.col("date") < dt.date(2024, 1, 22))
    test = planted.where(F.col("date") >= dt.date(2024, 1, 22))
    model = M.fit_demand_model(train)
    scored = M.score_holdout(model, test)
    metrics = regression_metrics(scored).first()
    mean_train = train.agg(F.avg("orders")).first()[0]
    baseline = regression_metrics(test.select("orders", F.lit(mean_train).alias("prediction"))).first()
    assert metrics["rmse"] < baseline["rmse"] / 3
    hi = train.agg(F.max("orders")).first()[0]
    assert scored.where((F.col("prediction") < 0) | (F.col("prediction") > hi)).count() == 0
    assert scored.count() == test.count()

    imp = M.feature_importance(spark, model).collect()
    assert sorted(r["feature"] for r in imp) == sorted(MODEL_FEATURES)
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9
    top = {r["feature"] for r in imp if r["rank"] <= 2}
    assert top == {"place_id", "hour"}


def test_predictions_round_half_even_and_floor(spark, planted):
    model = M.fit_demand_model(planted.limit(200))
    out = M.predict_demand(model, planted.limit(50).drop("orders", "weekday"))
    assert out.where(F.col("predicted_orders") < 0).count() == 0
    assert dict(out.dtypes)["predicted_orders"] == "bigint"


def test_one_place_alone_matches_its_slice(spark, planted):
    model = M.fit_demand_model(planted)
    grid = planted.drop("orders", "weekday")
    alone = M.predict_demand(model, grid.where(F.col("place_id") == 200))
    sliced = M.predict_demand(model, grid).where(F.col("place_id") == 200)
    assert sorted(alone.collect()) == sorted(sliced.collect())


def test_many_places_add_no_training_rows(spark):
    """Beyond one place for each bin, rows of neighbouring places are learned as one, and none is lost."""
    settings = M.ForestSettings(num_trees=5, max_depth=4, max_bins=32, min_instances=1)
    slots = "cast(id % {0} as bigint) as place_id", "date_add(date'2024-01-01', int(id / {0}) % 7) as date", "int(6 + id / {0} / 7) as hour"
    seen, original = [], M._model_input
    M._model_input = lambda df, parts: seen.append(df.agg(F.count("*"), F.sum("rows")).first()) or original(df, parts)
    try:
        for places in (64, 640):
            rows = spark.range(places * 7 * 4).selectExpr(*[s.format(places) for s in slots])
            rows = demand_features(rows.withColumn("orders", F.when(F.col("place_id") < places / 2, 2).otherwise(10)))
            model = M.fit_demand_model(rows, settings)
            assert M.score_holdout(model, rows).where("abs(residual) > 1e-6").isEmpty()
    finally:
        M._model_input = original
    assert [tuple(s) for s in seen] == [(32 * 28, 64 * 28), (32 * 28, 640 * 28)]


def test_places_of_one_range_are_predicted_once(spark, monkeypatch):
    rows = spark.range(640 * 4).selectExpr("id % 640 as place_id", "date'2024-01-01' as date", "int(6 + id / 640) as hour", "id % 640 div 64 as orders")
    rows = demand_features(rows)
    model = M.fit_demand_model(rows, M.ForestSettings(num_trees=5, max_depth=4, max_bins=32, min_instances=1))
    each = {(r["place_id"], r["hour"]): r["raw_prediction"] for r in model.transform(rows).collect()}
    seen, transform = [], M.PipelineModel.transform
    monkeypatch.setattr(M.PipelineModel, "transform", lambda self, df: seen.append(df.count()) or transform(self, df))
    predicted = M.raw_predictions(model, rows)
    assert seen == [32 * 4]
    assert predicted.columns == [*rows.columns, "raw_prediction"]
    assert {(r["place_id"], r["hour"]): r["raw_prediction"] for r in predicted.collect()} == each and predicted.count() == 640 * 4


def test_a_range_of_places_lies_in_one_part(spark):
    merged = spark.range(320).selectExpr("double(id % 32) as place_range", "id div 32 as hour", "1D as label", "1D as rows")
    parts = M._model_input(merged, 4).groupBy(F.spark_partition_id().alias("part")).agg(F.min("place_range"), F.max("place_range"), F.count("*"))
    assert sorted(map(tuple, parts.collect())) == [(i, 8.0 * i, 8.0 * i + 7, 80) for i in range(4)]
