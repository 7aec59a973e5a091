"""Rollups of a schedule: per day, shift, weekday and place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.functions.calendar import PLANNED_HOURS, day_of_week, shift_rank
from shiftcast.functions.staffing import round_half_even


def daily_summary(schedule: DataFrame) -> DataFrame:
    """Per place and day: total forecast orders, staff range and mean (1 decimal, half even)."""
    return schedule.groupBy("place_id", "date").agg(
        F.first("day_name").alias("day_name"),
        F.sum("predicted_orders").cast("long").alias("total_orders"),
        F.min("staff_needed").alias("min_staff"),
        F.max("staff_needed").alias("max_staff"),
        round_half_even(F.avg("staff_needed"), 1).alias("avg_staff"),
    )


def shift_summary(schedule: DataFrame) -> DataFrame:
    """Per place, day and shift: summed orders and the maximum (not summed) staff."""
    return schedule.groupBy("place_id", "date", "shift").agg(
        F.first("day_name").alias("day_name"),
        F.sum("predicted_orders").cast("long").alias("orders"),
        F.max("staff_needed").alias("staff_needed"),
    ).select("place_id", "date", "day_name", "shift", "orders", "staff_needed")


def weekday_shift_summary(schedule: DataFrame) -> DataFrame:
    """Per place, day name and shift across all dates (weeks merge)."""
    return (
        schedule.groupBy("place_id", "day_name", "shift")
        .agg(
            F.first(day_of_week("date")).alias("day_of_week"),
            F.sum("predicted_orders").cast("long").alias("orders"),
            F.max("staff_needed").alias("staff_needed"),
        )
        .select("place_id", "day_of_week", "day_name", shift_rank("shift").alias("shift_order"), "shift", "orders", "staff_needed")
    )


def schedule_kpis(schedule: DataFrame) -> DataFrame:
    return schedule.groupBy("place_id").agg(
        F.sum("predicted_orders").cast("long").alias("total_orders"),
        round_half_even(F.avg("staff_needed"), 1).alias("avg_staff"),
        F.max("staff_needed").alias("peak_staff"),
        F.countDistinct("date").alias("days"),
    )


def kpis_with_history(kpis: DataFrame, place_stats_df: DataFrame) -> DataFrame:
    """Schedule KPIs beside the historical mean hourly orders (0 without history)."""
    hist = place_stats_df.select("place_id", F.col("avg_hourly_orders").alias("_hist"))
    return kpis.join(hist, "place_id", "left").select(
        *kpis.columns, F.coalesce(F.col("_hist"), F.lit(0.0)).alias("hist_avg_hourly_orders")
    )


def demand_heatmap(schedule: DataFrame) -> DataFrame:
    """Weekday x hour matrix of mean forecast orders per place; empty cells are 0."""
    lo, hi = PLANNED_HOURS
    hours = list(range(lo, hi + 1))
    # day_name is a function of the date like day_of_week, so grouping by both is one pass.
    pivot = (
        schedule.groupBy("place_id", day_of_week("date").alias("day_of_week"), "day_name")
        .pivot("hour", hours)
        .agg(F.avg("predicted_orders"))
    )
    cells = [F.coalesce(F.col(f"`{h}`"), F.lit(0.0)).cast("double").alias(f"h{h}") for h in hours]
    return pivot.select("place_id", "day_of_week", "day_name", *cells)
