"""Bounded-memory summaries: heavy-hitter places and order-count quantiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_heavy_hitters(weights: DataFrame, key: str, weight: str, share: float = 0.01, error: float = 0.0025) -> DataFrame:
    """Keys believed to hold at least ``share`` of the total weight, with estimates.

    Spark's top-k sketch keeps a bounded number of counters per task, enough to keep
    every estimate within ``error`` x total of the truth.  Reporting estimates of at
    least (share - error) x total therefore returns every key at or above ``share``
    and none below share - 2 x error.
    """
    each = weights.where(F.col(key).isNotNull() & (F.col(weight) > 0)).select(F.col(key), F.explode(F.sequence(F.lit(1), F.col(weight).cast("int"))))
    counters = 4 * math.ceil(1 / error)
    top = each.agg(F.expr(f"approx_top_k({key}, {math.ceil(1 / (share - error))}, {counters})").alias("top"), F.count(F.lit(1)).alias("total"))
    found = top.select(F.explode("top").alias("found"), "total").where(F.col("found.count") >= F.lit(share - error) * F.col("total"))
    return found.select(F.col("found.item").alias(key), F.col("found.count").cast("long").alias("est_orders"))


def approx_top_places(demand: DataFrame, share: float = 0.01) -> DataFrame:
    """Places with at least ``share`` of all demand orders, estimated in one pass."""
    return approx_heavy_hitters(demand, "place_id", "orders", share=share)


def approx_order_quantiles(demand: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per place: demand rows and the approximate median, 90th and 99th percentile
    of hourly orders (Greenwald-Khanna summaries, rank error about n / accuracy)."""
    q = F.percentile_approx("orders", [0.5, 0.9, 0.99], accuracy)
    return demand.groupBy("place_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "place_id",
        "n",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )
