"""The shared demand model: one random forest over all places.

The regression maps the nine calendar and place inputs to hourly orders.  It
is an MLlib pipeline, so fitting is a series of distributed jobs and scoring
is a narrow transformation.  Every input row must carry the feature columns
of :func:`shiftcast.operators.features.demand_features`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.functions.calendar import MODEL_FEATURES


#: The column of the place range that stands for a place id when there are more places than bins.
PLACE_RANGE = "place_range"
#: Tasks that share the predictions for ranges of places: few bytes, but each row goes through every tree.
PREDICTING_TASKS = 48


@dataclass(frozen=True)
class ForestSettings:
    """Forest size and randomness.

    Every split considers all nine inputs (``feature_subset='all'``), as a
    classic regression forest does; Spark's default would sample a third.
    ``max_bins`` bounds the candidate split points per input: place ids are a
    plain number, so with more places than bins neighbouring ids share a bin, and
    their rows of one day and hour are learned as one, weighted by their number.

    Hourly counts are small integers with much noise, and the calendar inputs
    (month, ISO week) take values in the forecast period that training never
    saw.  Leaves of at least ``min_instances`` rows and a bootstrap sample of
    half the rows for each tree (``subsampling_rate``; together the trees see
    all rows) keep the forest from memorizing that noise, so it generalizes
    past the training period.
    """

    num_trees: int = 100
    max_depth: int = 10
    seed: int = 42
    max_bins: int = 256
    feature_subset: str = "all"
    subsampling_rate: float = 0.5
    min_instances: int = 10
    # The number of parts follows from the rows, so that the fitted forest doesn't depend on the cluster.
    least_parts: int = 32
    rows_per_part: int = 100_000
    # Parts by place range, of which each task sums statistics of all nodes: the fewer, the less there is to shuffle.
    least_range_parts: int = 12
    rows_per_range_part: int = 200_000
    # Memory for split statistics per pass: more nodes per pass means fewer
    # passes over the data for deep trees.
    max_memory_mb: int = 2048

    @property
    def n_features(self) -> int:
        return len(MODEL_FEATURES)


DEFAULT_FOREST = ForestSettings()


def _forest(settings: ForestSettings) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol="features",
        labelCol="label",
        weightCol="rows",
        predictionCol="raw_prediction",
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        seed=settings.seed,
        featureSubsetStrategy=settings.feature_subset,
        subsamplingRate=settings.subsampling_rate,
        bootstrap=True,
        maxMemoryInMB=settings.max_memory_mb,
        minInstancesPerNode=settings.min_instances,
        cacheNodeIds=True,
    )


def _place_ranges(features: DataFrame, bins: int) -> Bucketizer | None:
    """Ranges of neighbouring place ids with about equal shares of the rows, one for each bin; None if no places need to share a bin."""
    places = features.groupBy("place_id").agg(F.count(F.lit(1)).alias("rows"))
    shares = [i / bins for i in range(1, bins)]
    found = places.agg(F.count("place_id").alias("places"), F.percentile("place_id", shares, F.col("rows")).alias("edges")).first()
    if found["places"] <= bins:
        return None
    edges = [-math.inf, *sorted(set(found["edges"])), math.inf]
    return Bucketizer(splits=edges, inputCol="place_id", outputCol=PLACE_RANGE)


def _merged_rows(features: DataFrame, inputs: list[str]) -> DataFrame:
    """One row for all that are equal in the inputs: their mean orders as the label, and how many ``rows`` they are.

    No split can part such rows, so their mean and number say as much as they do.  A year
    has at most 2.3 million merged rows with 256 ranges of places, however many places there are.
    """
    return features.groupBy(*inputs).agg(F.avg("orders").alias("label"), F.count(F.lit(1)).cast("double").alias("rows"))


def _model_input(merged: DataFrame, parts: int) -> DataFrame:
    """Merged rows in the given number of parts and a fixed order.

    Bootstrap samples are drawn per part in row order: the same rows give the
    same forest however the input was partitioned.
    """
    inputs = [c for c in merged.columns if c not in ("label", "rows")]
    if PLACE_RANGE not in inputs:
        return merged.repartition(parts, *inputs).sortWithinPartitions(*inputs)
    ranges = merged.agg(F.max(PLACE_RANGE)).first()[0] + 1
    # Neighbouring places share a part, so most nodes of a tree get rows in few parts and are empty elsewhere.
    return merged.repartitionById(parts, F.floor(F.col(PLACE_RANGE) * parts / ranges).cast("int")).sortWithinPartitions(*inputs)


def fit_demand_model(features: DataFrame, settings: ForestSettings = DEFAULT_FOREST) -> PipelineModel:
    """Fit the forest of ``orders`` on the nine inputs of ``features``.

    The rows are dealt to tasks by hash, or by place if places share bins, more tasks the
    more rows there are.  Without any rows the forest expects no orders anywhere.
    """
    if features.isEmpty():
        features = features.sparkSession.range(100).select(F.col("id").alias("place_id"), *[F.lit(0).alias(c) for c in (*MODEL_FEATURES[1:], "orders")])
    ranges = _place_ranges(features, settings.max_bins)
    inputs = list(MODEL_FEATURES)
    if ranges:
        features, inputs[0] = ranges.transform(features), PLACE_RANGE
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="error")
    merged = _merged_rows(features, inputs)
    least, size = (settings.least_range_parts, settings.rows_per_range_part) if ranges else (settings.least_parts, settings.rows_per_part)
    rows = _model_input(merged, max(least, -(-merged.count() // size)))
    forest = _forest(settings).fit(assembler.transform(rows))
    return PipelineModel([*([ranges] if ranges else []), assembler, forest])


def raw_predictions(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with a ``raw_prediction`` column (other columns kept).

    Places that share a range have the same prediction for a day and hour.  It is made
    once for all of them, so more places take no more walks through the trees.
    """
    ranges, *rest = model.stages
    if not isinstance(ranges, Bucketizer):
        return model.transform(df).drop("features")
    inputs = [PLACE_RANGE, *MODEL_FEATURES[1:]]
    ranged = ranges.transform(df)
    different = ranged.select(*inputs).distinct().repartition(PREDICTING_TASKS, *inputs)
    return ranged.join(PipelineModel(rest).transform(different).drop("features"), inputs).select(*df.columns, "raw_prediction")


def score_holdout(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Predict test rows: prediction floored at 0 and not rounded; residual = actual - predicted."""
    scored = raw_predictions(model, test)
    prediction = F.greatest(F.col("raw_prediction"), F.lit(0.0))
    return scored.select(
        "place_id",
        "date",
        "hour",
        F.col("orders").cast("long").alias("orders"),
        prediction.alias("prediction"),
        (F.col("orders") - prediction).alias("residual"),
    )


def predict_demand(model: PipelineModel, grid: DataFrame) -> DataFrame:
    """Add ``predicted_orders``: the forecast rounded half to even, floored at 0."""
    scored = raw_predictions(model, grid)
    p = F.col("raw_prediction")
    predicted = F.when(p.isNotNull(), F.greatest(F.rint(p), F.lit(0.0))).cast("long")
    return scored.withColumn("predicted_orders", predicted).drop("raw_prediction")


def forest_of(model: PipelineModel):
    return model.stages[-1]


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Impurity importances of the nine inputs, ranked (ties to the input listed first)."""
    values = forest_of(model).featureImportances.toArray().tolist()
    rows = [(name, float(values[i]) if i < len(values) else 0.0, i) for i, name in enumerate(MODEL_FEATURES)]
    ordered = sorted(rows, key=lambda r: (-r[1], r[2]))
    ranks = {r[0]: k for k, r in enumerate(ordered, start=1)}
    return spark.createDataFrame(
        [(name, imp, ranks[name]) for name, imp, _ in rows], "feature STRING, importance DOUBLE, rank INT"
    )


def forest_summary(spark: SparkSession, model: PipelineModel, train_rows: int, settings: ForestSettings) -> DataFrame:
    forest = forest_of(model)
    trees = forest.trees
    return spark.createDataFrame(
        [
            (
                len(trees),
                settings.max_depth,
                settings.n_features,
                int(train_rows),
                int(sum(t.numNodes for t in trees)),
                int(max((t.depth for t in trees), default=0)),
            )
        ],
        "n_trees INT, max_depth INT, n_features INT, train_rows BIGINT, total_nodes BIGINT, deepest_tree INT",
    )
