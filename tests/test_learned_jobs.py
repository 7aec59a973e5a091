"""Jobs with a learned forest: exact parts exact, learned parts within their laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shiftcast.functions.staffing import policy_staff
from shiftcast.operators.evaluation import regression_metrics
from shiftcast.plans import alert_jobs, model_jobs, nightly, schedule_jobs
from shiftcast.plans import inputs


@pytest.fixture(scope="module")
def split(spark, sf_dir):
    return inputs.split(spark, sf_dir)


def _mean_predictor_rmse(split):
    mean_train = split.where("split = 'train'").agg(F.avg("orders")).first()[0]
    test = split.where("split = 'test'").select("orders", F.lit(mean_train).alias("prediction"))
    return regression_metrics(test).first()["rmse"]


def test_score_holdout(spark, sf_dir, split):
    scored = model_jobs.score_holdout(spark, sf_dir).cache()
    test = split.where("split = 'test'").select("place_id", "date", "hour", "orders")
    assert scored.select("place_id", "date", "hour", "orders").exceptAll(test).count() == 0
    assert scored.count() == test.count()
    hi = split.where("split = 'train'").agg(F.max("orders")).first()[0]
    assert scored.where((F.col("prediction") < 0) | (F.col("prediction") > hi)).count() == 0
    assert scored.where(F.abs(F.col("residual") - (F.col("orders") - F.col("prediction"))) > 1e-9).count() == 0
    assert regression_metrics(scored).first()["rmse"] < _mean_predictor_rmse(split)


def test_feature_importance(spark, sf_dir):
    rows = model_jobs.feature_importance(spark, sf_dir).collect()
    assert len(rows) == 9
    assert abs(sum(r["importance"] for r in rows) - 1) < 1e-9
    assert sorted(r["rank"] for r in rows) == list(range(1, 10))
    assert all(r["importance"] >= 0 for r in rows)


def test_evaluation_report_is_consistent(spark, sf_dir, split, tmp_path):
    report = model_jobs.train_evaluate_demand_model(spark, sf_dir, str(tmp_path)).first()
    sides = {r["split"]: r for r in model_jobs.split_summary(spark, sf_dir).collect()}
    assert (report["train_rows"], report["test_rows"]) == (sides["train"]["rows"], sides["test"]["rows"])
    assert (report["train_start"], report["test_end"]) == (sides["train"]["first_date"], sides["test"]["last_date"])
    assert (report["n_trees"], report["max_depth"], report["n_features"]) == (100, 10, 9)
    scored = spark.read.parquet(str(tmp_path / "scored_holdout"))
    m = regression_metrics(scored).first()
    assert math.isclose(report["mae"], m["mae"]) and math.isclose(report["rmse"], m["rmse"])
    assert report["residual_min"] <= report["residual_mean"] <= report["residual_max"]
    assert report["rmse"] < _mean_predictor_rmse(split)
    assert spark.read.parquet(str(tmp_path / "residual_histogram")).count() == 50
    assert spark.read.parquet(str(tmp_path / "feature_importance")).count() == 9


def test_place_accuracy_laws(spark, sf_dir):
    rows = model_jobs.place_forecast_accuracy(spark, sf_dir).collect()
    overall = regression_metrics(model_jobs.score_holdout(spark, sf_dir)).first()
    assert all(r["rmse"] >= r["mae"] - 1e-12 >= -1e-12 for r in rows)
    n = sum(r["n"] for r in rows)
    assert math.isclose(sum(r["mae"] * r["n"] for r in rows) / n, overall["mae"], rel_tol=1e-9)


def _staff_follows(df):
    return df.where(F.col("staff_needed") != policy_staff("predicted_orders")).count() == 0


def test_weekly_staffing_plan(spark, sf_dir, split, tmp_path):
    plan = schedule_jobs.weekly_staffing_plan(spark, sf_dir, str(tmp_path)).cache()
    assert plan.count() == 126
    busiest = (
        split.where("split = 'train'").groupBy("place_id").agg(F.sum("orders").alias("t"))
        .orderBy(F.desc("t"), "place_id").first()["place_id"]
    )
    assert {r[0] for r in plan.select("place_id").distinct().collect()} == {busiest}
    grid = schedule_jobs.forecast_grid(spark, sf_dir).where(F.col("place_id") == busiest)
    assert plan.select(*grid.columns).exceptAll(grid).count() == 0
    assert _staff_follows(plan)
    hi = split.where("split = 'train'").agg(F.max("orders")).first()[0]
    assert plan.where((F.col("predicted_orders") < 0) | (F.col("predicted_orders") > hi)).count() == 0
    assert spark.read.parquet(str(tmp_path / "daily_summary")).count() == 7
    csv = spark.read.option("header", True).csv(str(tmp_path / "schedule_csv"))
    assert csv.columns == ["Place", "Date", "Day", "Hour", "Shift", "Predicted Orders", "Staff Needed"]
    assert csv.count() == 126 and csv.where("Hour = '06:00'").count() == 7


def test_forecast_all_places(spark, sf_dir):
    plan = schedule_jobs.forecast_all_places(spark, sf_dir).cache()
    grid = schedule_jobs.forecast_grid(spark, sf_dir)
    assert plan.count() == grid.count()
    assert plan.select(*grid.columns).exceptAll(grid).count() == 0
    assert _staff_follows(plan)
    hi = inputs.demand(spark, sf_dir).agg(F.max("orders")).first()[0]
    assert plan.where((F.col("predicted_orders") < 0) | (F.col("predicted_orders") > hi)).count() == 0
    assert plan.where(~F.col("shift").isin("Morning", "Afternoon", "Evening", "Night")).count() == 0


def test_forecast_alert_feed_ranks_each_place(spark, sf_dir):
    feed = alert_jobs.forecast_alert_feed(spark, sf_dir)
    ranks = feed.groupBy("place_id").agg(F.count("*").alias("n"), F.max("alert_rank").alias("m"), F.countDistinct("alert_rank").alias("d"))
    assert ranks.where((F.col("n") != F.col("m")) | (F.col("n") != F.col("d"))).count() == 0


def test_fit_demand_model(spark, sf_dir):
    row = model_jobs.fit_demand_model(spark, sf_dir).first()
    assert (row["n_trees"], row["max_depth"], row["n_features"]) == (100, 10, 9)
    assert row["deepest_tree"] <= 10


def test_nightly_run_writes_everything(spark, sf_dir, tmp_path):
    out = {r["output"]: r["rows"] for r in nightly.nightly_planning_run(spark, sf_dir, str(tmp_path)).collect()}
    demand_rows = inputs.demand(spark, sf_dir).count()
    assert out["hourly_demand"] == demand_rows
    assert out["schedule"] == schedule_jobs.forecast_grid(spark, sf_dir).count()
    assert out["model"] == 100
    # A second run finds nothing new and leaves demand unchanged.
    again = {r["output"]: r["rows"] for r in nightly.nightly_planning_run(spark, sf_dir, str(tmp_path)).collect()}
    assert again["hourly_demand"] == demand_rows
