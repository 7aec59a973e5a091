"""Forecasts of many places or requests are shared out among tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from shiftcast.operators import schedule as S


def test_a_short_list_of_places_is_forecast_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(S, "DAYS_PER_TASK", 70)
    places = spark.range(40).select(F.col("id").alias("place_id"))
    grid = S.forecast_grid(places.withColumn("date", F.lit("2024-01-01").cast("date")))
    rows = grid.groupBy(F.spark_partition_id()).count().collect()
    assert len(rows) > 1 and sum(r["count"] for r in rows) == 40 * 126
