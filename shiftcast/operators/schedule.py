"""Forecast slots, staffing and the hourly schedule.

A schedule has one row per place, date and planned hour (6-23) with the model
inputs, ``predicted_orders``, ``staff_needed``, ``shift`` and ``day_name``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.functions.calendar import (
    PLANNED_HOURS,
    day_abbrev,
    day_name,
    shift_of,
    slot_start,
    with_calendar_features,
)
from shiftcast.functions.staffing import DEFAULT_POLICY, StaffingPolicy, policy_staff
from shiftcast.sources.sinks import replace_table

GRID_COLUMNS = (
    "place_id", "date", "hour", "day_of_week", "day_of_month", "month", "week_of_year",
    "is_weekend", "is_lunch", "is_dinner",
)
SCHEDULE_COLUMNS = GRID_COLUMNS + ("predicted_orders", "staff_needed", "shift", "day_name")


#: Days of a place whose slots one task forecasts.
DAYS_PER_TASK = 10_000


def spread(asked: DataFrame, days: int, *keys: str) -> DataFrame:
    """Places or requests dealt to as many tasks as forecasting ``days`` days for each of them takes.

    Such lists are short, so tasks made up by size would leave them whole to one, but
    each of their slots goes through every tree of a forest.
    """
    return asked.repartition(max(1, -(-asked.count() * days // DAYS_PER_TASK)), *keys)


def last_demand_date(demand: DataFrame) -> dt.date | None:
    """Latest demand date over all places (one scalar aggregate)."""
    return demand.agg(F.max("date")).first()[0]


def forecast_grid(demand: DataFrame, start: dt.date | None = None, days: int = 7, places: DataFrame | None = None) -> DataFrame:
    """Every place (of ``places``, else of ``demand``) x ``days`` days x hours 6-23,
    with the model inputs.  The default start is the day after the latest demand
    date over all places.

    Each place row expands into its slots with ``explode(sequence(...))``, a
    narrow step: no join, no broadcast, and the output is spread like the
    place list (see :func:`spread`).
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    if start is None:
        last = last_demand_date(demand)
        if last is None:
            return _empty_grid(demand.sparkSession)
        start = last + dt.timedelta(days=1)
    lo, hi = PLANNED_HOURS
    ids = (places if places is not None else demand).select(F.col("place_id").cast("long")).distinct()
    dates = F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1)))
    grid = spread(ids, days, "place_id").select("place_id", F.explode(dates).alias("date")).select(
        "place_id", "date", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("hour")
    )
    return with_calendar_features(grid).select(*GRID_COLUMNS)


def _empty_grid(spark) -> DataFrame:
    return spark.createDataFrame(
        [],
        "place_id BIGINT, date DATE, hour INT, day_of_week INT, day_of_month INT, month INT, "
        "week_of_year INT, is_weekend INT, is_lunch INT, is_dinner INT",
    )


def replay_forecast(demand: DataFrame, days: int = 7) -> DataFrame:
    """The last ``days`` days of actual demand as a forecast: the grid of those days
    for every place, with ``predicted_orders`` = the slot's orders or 0.

    A deterministic stand-in for the learned forecast.  The date filter is a
    literal, so a demand table partitioned by date is read only for those days.
    """
    last = last_demand_date(demand)
    if last is None:
        return _empty_grid(demand.sparkSession).withColumn("predicted_orders", F.lit(None).cast("long"))
    start = last - dt.timedelta(days=days - 1)
    grid = forecast_grid(demand, start=start, days=days)
    recent = demand.where(F.col("date").between(F.lit(start), F.lit(last))).select("place_id", "date", "hour", "orders")
    return grid.join(recent, ["place_id", "date", "hour"], "left").select(
        *GRID_COLUMNS, F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("predicted_orders")
    )


def staff_needed(forecast: DataFrame, policy: StaffingPolicy = DEFAULT_POLICY) -> DataFrame:
    return forecast.withColumn("staff_needed", policy_staff("predicted_orders", policy))


def label_shifts(df: DataFrame) -> DataFrame:
    return df.withColumns({"shift": shift_of("hour"), "day_name": day_name("date")})


def build_schedule(forecast: DataFrame, policy: StaffingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Forecast rows to the hourly schedule: staff, shift and day name."""
    return label_shifts(staff_needed(forecast, policy)).select(*SCHEDULE_COLUMNS)


def plan_schedule(
    model,
    demand: DataFrame,
    policy: StaffingPolicy = DEFAULT_POLICY,
    start: dt.date | None = None,
    days: int = 7,
    places: DataFrame | None = None,
) -> DataFrame:
    """Grid, forecast, staff and labels end to end: the hourly schedule of the
    ``days`` after ``start`` (default: after the last demand date) for every
    place of ``places`` (default: every place with demand)."""
    from shiftcast.operators.model import predict_demand

    return build_schedule(predict_demand(model, forecast_grid(demand, start, days, places)), policy)


def schedule_timeline(schedule: DataFrame) -> DataFrame:
    """Each slot's zone-free start timestamp and a short label such as 'Sat 6:00'."""
    label = F.format_string("%s %d:00", day_abbrev("date"), F.col("hour"))
    return schedule.select(
        "place_id", "date", "hour",
        slot_start("date", "hour").alias("slot_start"),
        label.alias("label"),
        "predicted_orders", "staff_needed",
    )


def validate_schedule(schedule: DataFrame, policy: StaffingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per place: coverage, hour, staff and order checks; ``valid`` when all counts are 0.

    missing_slots counts (date, planned hour) pairs of the place's dates with no
    row; bad_hours counts rows outside the planned hours plus rows repeating a
    date and hour; bad_staff counts rows whose staff does not follow from the
    forecast under ``policy`` (or is null); negative_orders counts null or
    negative forecasts.
    """
    lo, hi = PLANNED_HOURS
    expected = policy_staff("predicted_orders", policy)
    per_slot = schedule.groupBy("place_id", "date", "hour").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(F.col("staff_needed").isNull() | expected.isNull() | (F.col("staff_needed") != expected), 1).otherwise(0)).alias("_bad_staff"),
        F.sum(F.when(F.col("predicted_orders").isNull() | (F.col("predicted_orders") < 0), 1).otherwise(0)).alias("_neg"),
    )
    in_day_slot = F.col("hour").between(lo, hi)
    per_place = per_slot.groupBy("place_id").agg(
        F.sum("_n").alias("slots"),
        F.countDistinct("date").alias("distinct_dates"),
        F.sum(F.when(in_day_slot, 1).otherwise(0)).alias("_covered"),
        F.sum(F.when(~in_day_slot, F.col("_n")).otherwise(F.col("_n") - 1)).alias("bad_hours"),
        F.sum("_bad_staff").alias("bad_staff"),
        F.sum("_neg").alias("negative_orders"),
    )
    missing = F.col("distinct_dates") * (hi - lo + 1) - F.col("_covered")
    out = per_place.select(
        "place_id",
        F.col("slots").cast("long").alias("slots"),
        F.col("distinct_dates").cast("long").alias("distinct_dates"),
        missing.cast("long").alias("missing_slots"),
        F.col("bad_hours").cast("long").alias("bad_hours"),
        F.col("bad_staff").cast("long").alias("bad_staff"),
        F.col("negative_orders").cast("long").alias("negative_orders"),
    )
    valid = (F.col("missing_slots") == 0) & (F.col("bad_hours") == 0) & (F.col("bad_staff") == 0) & (F.col("negative_orders") == 0)
    return out.withColumn("valid", valid)


class ScheduleRejected(ValueError):
    """Raised when a schedule fails validation and must not be published."""


def publish_schedule(schedule: DataFrame, path: str, policy: StaffingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Validate, then write the schedule partitioned by date.  Nothing is written
    when any place is invalid.  Returns the validation rows."""
    report = validate_schedule(schedule, policy).cache()
    bad = report.where(~F.col("valid")).select("place_id").limit(20).collect()
    if bad:
        report.unpersist()
        raise ScheduleRejected(f"schedule invalid for places {[r[0] for r in bad]}")
    replace_table(schedule, path, partition_by=["date"])
    return report
