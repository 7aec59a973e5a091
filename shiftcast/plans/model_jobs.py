"""Split, fit, score and evaluate the demand model."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shiftcast.operators import evaluation as E
from shiftcast.operators import features as Fe
from shiftcast.operators import model as M
from shiftcast.plans import inputs
from shiftcast.session import work_path
from shiftcast.sources.sinks import replace_table


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.split(spark, data_dir)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fe.split_summary(inputs.split(spark, data_dir))


def baseline_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.baseline_holdout_scores(inputs.split(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.regression_metrics(baseline_holdout_scores(spark, data_dir))


def residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.residual_stats(baseline_holdout_scores(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.residual_histogram(baseline_holdout_scores(spark, data_dir), 50)


def _test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fe.demand_features(inputs.split(spark, data_dir).where("split = 'test'").drop("split"))


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by the forest fitted on the train side."""
    return M.score_holdout(inputs.model(spark, data_dir, "train"), _test_features(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.feature_importance(spark, inputs.model(spark, data_dir, "train"))


def fit_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the shared forest on all demand history, save it, and describe it."""
    settings = M.DEFAULT_FOREST
    fitted = inputs.model(spark, data_dir, "all", settings)
    return M.forest_summary(spark, fitted, inputs.demand(spark, data_dir).count(), settings)


def place_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.place_forecast_accuracy(score_holdout(spark, data_dir))


def train_evaluate_demand_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split, fit, score and evaluate; write the scored rows, residual histogram,
    feature importances and the one-row report; return the report."""
    out_dir = out_dir or work_path(spark, "evaluation")
    settings = M.DEFAULT_FOREST
    scored_path = os.path.join(out_dir, "scored_holdout")
    replace_table(score_holdout(spark, data_dir), scored_path)
    scored = spark.read.parquet(scored_path)
    replace_table(E.residual_histogram(scored, 50), os.path.join(out_dir, "residual_histogram"))
    replace_table(feature_importance(spark, data_dir), os.path.join(out_dir, "feature_importance"))
    report = E.evaluation_report(
        Fe.split_summary(inputs.split(spark, data_dir)), scored, settings.num_trees, settings.max_depth, settings.n_features
    )
    report_path = os.path.join(out_dir, "report")
    replace_table(report.coalesce(1), report_path)
    return spark.read.parquet(report_path).select(*E.EVALUATION_REPORT_COLUMNS)

