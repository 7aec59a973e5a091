"""The roster of shifts against forecast and arriving orders, and what it costs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.functions.calendar import PLANNED_HOURS
from shiftcast.functions.epoch import EPOCH_MAX_SECONDS, utc_date_of_seconds, utc_hour_of_seconds
from shiftcast.functions.staffing import DEFAULT_POLICY, StaffingPolicy
from shiftcast.operators.cleaning import clean_values, finish_table, normalize_columns

#: Missing staff from which on an understaffed hour is of high or medium urgency.
HIGH_SHORTAGE, MEDIUM_SHORTAGE = 4, 2
WEEK = 7 * 86400
#: The first Monday after the epoch's start, in seconds.
FIRST_MONDAY = 4 * 86400


def counted_shifts(shifts: DataFrame) -> DataFrame:
    """The kept version of every shift that somebody works: ``place_id, employee_id, start_time, end_time``.

    Called-off shifts, those nobody has taken and those without usable times don't count."""
    kept = finish_table(clean_values(normalize_columns(shifts)))
    usable = F.col("start_time").between(0, EPOCH_MAX_SECONDS) & F.col("end_time").between(0, EPOCH_MAX_SECONDS)
    called_off = F.coalesce(F.lower("status") == "called_off", F.lit(False))
    return kept.where(F.col("employee_id").isNotNull() & usable & ~called_off).select("place_id", "employee_id", "start_time", "end_time")


def rostered_staff(shifts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Employees on duty per place, date and hour from ``first`` to ``last``: those whose shifts cover the whole UTC hour."""
    return staff_on_duty(counted_shifts(shifts), first, last)


def staff_on_duty(counted: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """:func:`rostered_staff` of shifts that :func:`counted_shifts` has cleaned."""
    days = [(day - dt.date(1970, 1, 1)).days for day in (first, last)]
    opening = F.greatest(F.ceil(F.col("start_time") / 3600), F.lit(24 * days[0]))
    closing = F.least(F.floor(F.col("end_time") / 3600), F.lit(24 * days[1] + 24)) - 1
    hours = counted.where(closing >= opening).select("place_id", "employee_id", F.explode(F.sequence(opening, closing)).alias("at"))
    at = 3600 * F.col("at")
    slot = [F.col("place_id"), utc_date_of_seconds(at).alias("date"), utc_hour_of_seconds(at).alias("hour")]
    return hours.select(*slot, "employee_id").groupBy("place_id", "date", "hour").agg(F.countDistinct("employee_id").cast("int").alias("rostered_staff"))


def roster_coverage(schedule: DataFrame, shifts: DataFrame) -> DataFrame:
    """Each scheduled hour with its rostered staff, what is missing or too much, and how urgent a shortage is."""
    first, last = schedule.agg(F.min("date"), F.max("date")).first()
    on_duty = rostered_staff(shifts, first or dt.date(1970, 1, 1), last or dt.date(1970, 1, 1))
    staff = F.coalesce("rostered_staff", F.lit(0))
    shortage = F.greatest(F.col("staff_needed") - staff, F.lit(0))
    level = F.when(shortage >= HIGH_SHORTAGE, "high").when(shortage >= MEDIUM_SHORTAGE, "medium").when(shortage > 0, "low")
    return schedule.join(on_duty, ["place_id", "date", "hour"], "left").select(
        "place_id", "date", "hour", "shift", "predicted_orders", "staff_needed", staff.alias("rostered_staff"),
        shortage.alias("shortage"), F.greatest(staff - F.col("staff_needed"), F.lit(0)).alias("surplus"), level.alias("alert_level"),
    )


def order_arrivals(raw_orders: DataFrame) -> DataFrame:
    """When each order first arrived for its place and hour, of those that arrived before the hour's end."""
    created = F.col("created")
    in_time = F.col("received_at") < F.timestamp_seconds(3600 * (F.floor(created / 3600) + 1))
    slots = raw_orders.where(F.col("place_id").isNotNull() & created.between(0, EPOCH_MAX_SECONDS) & in_time).select(
        "place_id", utc_date_of_seconds(created).alias("date"), utc_hour_of_seconds(created).alias("hour"), "id", "received_at"
    )
    return first_arrivals(slots.where(F.col("hour").between(*PLANNED_HOURS)))


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """Of every order the earliest arrival in each slot."""
    return arrivals.groupBy("place_id", "date", "hour", "id").agg(F.min("received_at").alias("received_at"))


def overload_warnings(arrivals: DataFrame, on_duty: DataFrame, policy: StaffingPolicy = DEFAULT_POLICY) -> DataFrame:
    """The hours with more orders than the rostered staff can handle, and when the first order too many arrived.

    Only days on which a place has any staff are watched; an hour without staff can handle no order."""
    # One row per day, so that orders are shuffled once, by place and date, for the join and all that follows.
    days = on_duty.groupBy("place_id", "date").agg(F.map_from_entries(F.collect_list(F.struct("hour", "rostered_staff"))).alias("staff"))
    staff = F.coalesce(F.try_element_at("staff", F.col("hour")), F.lit(0))
    watched = arrivals.join(days, ["place_id", "date"]).withColumn("rostered_staff", staff).drop("staff")
    place = F.row_number().over(Window.partitionBy("place_id", "date", "hour").orderBy("received_at", "id"))
    too_many = F.col("place") == policy.orders_per_staff * F.col("rostered_staff") + 1
    hours = watched.withColumn("place", place).groupBy("place_id", "date", "hour", "rostered_staff").agg(
        F.count(F.lit(1)).alias("orders"), F.min(F.when(too_many, F.col("received_at"))).alias("warned_at")
    )
    return hours.where("warned_at is not null").select("place_id", "date", "hour", "rostered_staff", "orders", "warned_at")


def weekly_staff_hours(shifts: DataFrame) -> DataFrame:
    """Hours worked per place and week (from its Monday); an employee's overlapping shifts count once."""
    own = Window.partitionBy("place_id", "employee_id").orderBy("start_time", "end_time")
    covered = F.max("end_time").over(own.rowsBetween(Window.unboundedPreceding, -1))
    pieces = counted_shifts(shifts).withColumn("from", F.greatest("start_time", F.coalesce(covered, F.lit(0)))).where("end_time > from")
    week = lambda seconds: F.floor((seconds - FIRST_MONDAY) / WEEK)
    weeks = pieces.withColumn("week", F.explode(F.sequence(week(F.col("from")), week(F.col("end_time") - 1))))
    monday = FIRST_MONDAY + WEEK * F.col("week")
    seconds = F.least("end_time", monday + WEEK) - F.greatest("from", monday)
    return weeks.groupBy("place_id", utc_date_of_seconds(monday).alias("week_start")).agg((F.sum(seconds) / 3600).alias("staff_hours"))


def weekly_labour_cost(orders: DataFrame, shifts: DataFrame, policy: StaffingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each place's labour cost and sales per week in which it has both orders and staff.

    ``orders`` holds one row per order; cancelled and refunded ones don't count, and a missing amount adds nothing."""
    created, void = F.col("created"), F.lower("status").isin("cancelled", "refunded")
    counted = orders.where(F.col("place_id").isNotNull() & created.between(0, EPOCH_MAX_SECONDS) & ~F.coalesce(void, F.lit(False)))
    monday = FIRST_MONDAY + WEEK * F.floor((created - FIRST_MONDAY) / WEEK)
    sales = counted.groupBy("place_id", utc_date_of_seconds(monday).alias("week_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce(F.nanvl("total_amount", F.lit(None)), F.lit(0.0))).alias("sales")
    )
    both = sales.join(weekly_staff_hours(shifts), ["place_id", "week_start"]).withColumn("labour_cost", policy.cost_per_staff_hour * F.col("staff_hours"))
    return both.select("place_id", "week_start", "orders", "sales", "staff_hours", "labour_cost", F.try_divide(100 * F.col("labour_cost"), "sales").alias("labour_pct"))
