"""Inputs that arrive late, change or lack columns, and schedules that must not be published."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shiftcast.operators import schedule as S
from shiftcast.operators.demand import hourly_demand_from_raw
from shiftcast.operators.features import demand_features
from shiftcast.operators.model import ForestSettings, fit_demand_model
from shiftcast.plans import demand_jobs, inputs, nightly
from shiftcast.sources.tables import RAW_SCHEMAS

NOON = dt.datetime(2024, 1, 5, 12)


def orders(spark, rows):
    """Order rows (id, created) that all arrived at the same moment."""
    values = [(i, 1, None, created, created, 1.0, "completed", "table", None, None, NOON, None, None, None) for i, created in rows]
    return spark.createDataFrame(values, RAW_SCHEMAS["fct_orders"])


def test_demand_needs_its_columns_and_leaves_the_old_table(spark):
    folder, out = tempfile.mkdtemp(prefix="run-"), os.path.join(tempfile.mkdtemp(prefix="run-"), "demand")
    path = os.path.join(folder, "fct_orders.parquet")
    orders(spark, [(1, 1704450000)]).write.parquet(path)
    assert demand_jobs.build_hourly_demand(spark, folder, out).count() == 1
    orders(spark, [(1, 1704450000)]).drop("created").write.mode("overwrite").parquet(path)
    with pytest.raises(ValueError, match="created"):
        demand_jobs.build_hourly_demand(spark, folder, out)
    assert spark.read.parquet(out).count() == 1


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_shared_demand_follows_the_files(spark, scheme):
    folder = scheme + tempfile.mkdtemp(prefix="run-")
    for rows in (1, 3):
        orders(spark, [(i, 1704450000) for i in range(rows)]).write.mode("overwrite").parquet(f"{folder}/fct_orders.parquet")
        assert inputs.demand(spark, folder).first()["orders"] == rows


def test_the_forest_does_not_depend_on_the_partitioning(spark):
    days = spark.range(2000).selectExpr(
        "id % 5 as place_id", "date_add(date'2024-01-01', int(id / 60)) as date", "int(6 + id % 18) as hour", "1 + (id * 7919) % 11 as orders"
    )
    settings, rows = ForestSettings(num_trees=5, max_depth=4), demand_features(days)
    fitted = [fit_demand_model(rows.repartition(n, *by), settings) for n, by in ((4, ["hour"]), (6, ["date"]))]
    a, b = (model.transform(rows).agg(F.sum(F.round("raw_prediction", 9))).first()[0] for model in fitted)
    assert a == pytest.approx(b, abs=1e-6)


def full_week(spark):
    days = spark.range(7 * 18).selectExpr("1L as place_id", "date_add(date'2024-01-01', int(id / 18)) as date", "int(6 + id % 18) as hour", "20L as predicted_orders")
    return S.build_schedule(demand_features(days))


def test_an_invalid_schedule_is_not_published(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "schedule")
    good = full_week(spark)
    assert [r["valid"] for r in S.publish_schedule(good, path).collect()] == [True]
    for bad in (good.where("hour <> 9"), good.withColumn("staff_needed", F.lit(99)), good.withColumn("predicted_orders", F.lit(-1).cast("long"))):
        with pytest.raises(S.ScheduleRejected):
            S.publish_schedule(bad, path)
    assert spark.read.parquet(path).count() == 126


def test_the_nightly_run_publishes_valid_schedules_only(spark, monkeypatch):
    folder, out = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    orders(spark, [(i, 1704096000 + 3600 * i) for i in range(200)]).write.parquet(os.path.join(folder, "fct_orders.parquet"))
    spark.sql("select 1L as id, 'made up' as title").write.parquet(os.path.join(folder, "dim_places.parquet"))
    build = S.build_schedule
    monkeypatch.setattr(S, "build_schedule", lambda *a: build(*a).where("hour <> 9"))
    with pytest.raises(S.ScheduleRejected):
        nightly.nightly_planning_run(spark, folder, out)
    assert not os.path.exists(os.path.join(out, "schedule"))
