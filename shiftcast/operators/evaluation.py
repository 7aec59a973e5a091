"""Hold-out scoring and accuracy measures.

Any scored table with ``orders`` (actual) and ``prediction`` columns works;
the baseline scorer gives a deterministic one that needs no model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.functions.staffing import round_half_even


def baseline_holdout_scores(split_df: DataFrame) -> DataFrame:
    """Score test rows by the training mean of the same place and hour,
    rounded half to even (0 when that place and hour never trained)."""
    train = split_df.where(F.col("split") == "train")
    test = split_df.where(F.col("split") == "test")
    means = train.groupBy("place_id", "hour").agg(F.avg("orders").alias("_mean"))
    scored = test.join(means, ["place_id", "hour"], "left")
    prediction = F.coalesce(round_half_even(F.col("_mean")), F.lit(0.0))
    return scored.select(
        "place_id",
        "date",
        "hour",
        F.col("orders").cast("long").alias("orders"),
        prediction.alias("prediction"),
        (F.col("orders") - prediction).alias("residual"),
    )


def regression_metrics(scored: DataFrame, actual: str = "orders", predicted: str = "prediction") -> DataFrame:
    """n, MAE, RMSE, R² (1 - MSE / population variance) and the two means, in one aggregate."""
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    err = a - p
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("_mse"),
        F.var_pop(a).alias("_var"),
        F.avg(a).alias("mean_actual"),
        F.avg(p).alias("mean_predicted"),
    )
    mse, var = F.col("_mse"), F.col("_var")
    r2 = F.when(var > 0, 1 - mse / var).when(mse == 0, 1.0).when(mse.isNotNull(), 0.0)
    return agg.select("n", "mae", F.sqrt(mse).alias("rmse"), r2.alias("r2"), "mean_actual", "mean_predicted")


def residual_stats(scored: DataFrame, residual: str = "residual") -> DataFrame:
    """Mean, sample standard deviation (null below two rows), minimum and maximum."""
    r = F.col(residual).cast("double")
    return scored.agg(
        F.avg(r).alias("mean"), F.stddev_samp(r).alias("std"), F.min(r).alias("min"), F.max(r).alias("max")
    )


def residual_histogram(scored: DataFrame, bins: int = 50, residual: str = "residual") -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max] (widened by 0.5 each way
    when all residuals are equal).  Bin i covers [lo + i*w, lo + (i+1)*w); the last
    bin also holds the maximum.  Every bin gets a row, empty ones with count 0."""
    spark = scored.sparkSession
    r = F.col(residual).cast("double")
    low, high = scored.agg(F.min(r), F.max(r)).first()
    if low is None:
        return spark.createDataFrame([], "bin INT, lower DOUBLE, upper DOUBLE, count BIGINT")
    if low == high:
        low, high = low - 0.5, high + 0.5
    lo, w = F.lit(float(low)), F.lit((float(high) - float(low)) / bins)
    # First guess by division, then corrected against the bin edges themselves so
    # that a value equal to an edge always opens the bin that starts there.
    guess = F.floor((r - lo) / w).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    down = F.when((guess > 0) & (r < lo + guess * w), guess - 1).otherwise(guess)
    idx = F.when((down < bins - 1) & (r >= lo + (down + 1) * w), down + 1).otherwise(down)
    counts = scored.where(r.isNotNull()).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (lo + F.col("bin") * w).alias("lower"),
        (lo + (F.col("bin") + 1) * w).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def place_forecast_accuracy(scored: DataFrame) -> DataFrame:
    """Per place with test rows: n, summed actual orders, MAE and RMSE."""
    err = F.col("orders").cast("double") - F.col("prediction")
    return scored.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("orders").cast("long").alias("actual_orders"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


EVALUATION_REPORT_SCHEMA = (
    "train_rows BIGINT, test_rows BIGINT, train_start DATE, train_end DATE, test_start DATE, test_end DATE, "
    "n_trees INT, max_depth INT, n_features INT, mae DOUBLE, rmse DOUBLE, r2 DOUBLE, "
    "residual_mean DOUBLE, residual_std DOUBLE, residual_min DOUBLE, residual_max DOUBLE"
)
EVALUATION_REPORT_COLUMNS = (
    "train_rows", "test_rows", "train_start", "train_end", "test_start", "test_end",
    "n_trees", "max_depth", "n_features",
    "mae", "rmse", "r2", "residual_mean", "residual_std", "residual_min", "residual_max",
)


def evaluation_report(split_summary_df: DataFrame, scored: DataFrame, n_trees: int, max_depth: int, n_features: int) -> DataFrame:
    """One row: split sizes and periods, forest settings, accuracy and residuals.

    Each part is a one-row aggregate; the row is assembled on the driver."""
    s = split_summary_df
    sides = s.agg(
        F.max(F.when(F.col("split") == "train", F.col("rows"))).alias("train_rows"),
        F.max(F.when(F.col("split") == "test", F.col("rows"))).alias("test_rows"),
        F.max(F.when(F.col("split") == "train", F.col("first_date"))).alias("train_start"),
        F.max(F.when(F.col("split") == "train", F.col("last_date"))).alias("train_end"),
        F.max(F.when(F.col("split") == "test", F.col("first_date"))).alias("test_start"),
        F.max(F.when(F.col("split") == "test", F.col("last_date"))).alias("test_end"),
    )
    metrics = regression_metrics(scored).select("mae", "rmse", "r2").first()
    resid = residual_stats(scored).first()
    side = sides.first()
    row = (
        int(side["train_rows"] or 0), int(side["test_rows"] or 0),
        side["train_start"], side["train_end"], side["test_start"], side["test_end"],
        n_trees, max_depth, n_features,
        metrics["mae"], metrics["rmse"], metrics["r2"],
        resid["mean"], resid["std"], resid["min"], resid["max"],
    )
    return s.sparkSession.createDataFrame([row], EVALUATION_REPORT_SCHEMA)
