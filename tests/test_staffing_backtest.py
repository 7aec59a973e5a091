"""The backtest of last week's staff on made-up orders."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

from pyspark.sql import functions as F

from shiftcast.plans.schedule_jobs import staffing_backtest

FIRST, LAST = dt.date(2024, 1, 1), dt.date(2024, 1, 28)


def _orders(spark, last_week_orders: int) -> str:
    """Two places with 20 orders at every noon and 3 at every 18:00; in the last week noon has ``last_week_orders``."""
    days = spark.sql(f"SELECT explode(sequence(DATE '{FIRST}', DATE '{LAST}')) AS date, explode(array(1L, 2L)) AS place_id")
    noon = F.when(F.col("date") > F.lit(LAST - dt.timedelta(days=7)), last_week_orders).otherwise(20)
    slots = days.withColumn("slot", F.explode(F.array(F.struct(F.lit(12).alias("hour"), noon.alias("n")), F.struct(F.lit(18).alias("hour"), F.lit(3).alias("n")))))
    single = slots.withColumn("i", F.explode(F.sequence(F.lit(1), F.col("slot.n")))).coalesce(1)
    created = (F.unix_date("date").cast("long") * 24 + F.col("slot.hour")) * 3600
    folder = tempfile.mkdtemp(prefix="run-")
    single.select(F.monotonically_increasing_id().alias("id"), "place_id", created.alias("created"), created.alias("updated")).write.parquet(
        os.path.join(folder, "fct_orders.parquet")
    )
    return folder


def _staff(orders: int) -> int:
    return min(15, max(2, math.ceil(orders / 8)))


def test_last_week_is_planned_from_earlier_orders_only(spark):
    planned = {}
    for orders in (20, 90):
        warnings = os.path.join(tempfile.mkdtemp(prefix="run-"), "warnings")
        rows = staffing_backtest(spark, _orders(spark, orders), warnings).collect()
        assert len(rows) == 2 * 7 * 18 and min(r["date"] for r in rows) == dt.date(2024, 1, 22)
        for r in rows:
            assert r["actual_orders"] == {12: orders, 18: 3}.get(r["hour"], 0)
            assert (r["required_staff"], r["planned_staff"]) == (_staff(r["actual_orders"]), _staff(r["predicted_orders"]))
            assert r["shortage"] - r["surplus"] == r["required_staff"] - r["planned_staff"] and min(r["shortage"], r["surplus"]) == 0
            assert 0 <= r["predicted_orders"] <= 20
        planned[orders] = {(r["place_id"], r["date"], r["hour"]): r["predicted_orders"] for r in rows}
        short = {(r["place_id"], r["date"], r["hour"]) for r in rows if r["shortage"]}
        assert {tuple(r) for r in spark.read.parquet(warnings).select("place_id", "date", "hour").collect()} == short
        if orders == 90:
            assert {hour for _, _, hour in short} == {12} and len(short) == 14
    assert planned[20] == planned[90]
