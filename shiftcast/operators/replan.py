"""What-if re-planning of a schedule for disruptions.

A disruptions table holds one request per row: a place, a date, a type, the
affected period and the request's own staffing policy.  Each request is judged
alone against the base schedule.  Requests join the schedule on place and
date, with the period as an hour-range condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcast.functions.calendar import shift_of
from shiftcast.functions.staffing import DEFAULT_POLICY, clamp, staff_for_orders

DISRUPTION_TYPES = ("call_off", "demand_spike", "event", "promotion")
UPLIFT_TYPES = ("demand_spike", "event", "promotion")

# Affected periods and their inclusive hours.
PERIOD_HOURS = {
    "All Day": (6, 23),
    "Morning": (6, 11),
    "Afternoon": (12, 16),
    "Evening": (17, 21),
    "Night": (22, 23),
    "Lunch": (11, 14),
    "Dinner": (18, 21),
}


def _period_bound(period: Column, index: int) -> Column:
    expr = None
    for name, bounds in PERIOD_HOURS.items():
        expr = F.when(period == name, bounds[index]) if expr is None else expr.when(period == name, bounds[index])
    return expr


def _invalid_reason() -> Column:
    return (
        F.when(F.col("place_id").isNull(), "place_id is null")
        .when(F.col("date").isNull(), "date is null")
        .when(~F.coalesce(F.col("disruption_type").isin(*DISRUPTION_TYPES), F.lit(False)), "unknown disruption_type")
        .when(~F.coalesce(F.col("affected_shift").isin(*PERIOD_HOURS), F.lit(False)), "unknown affected_shift")
        .when(~F.coalesce(F.col("orders_per_staff") >= 1, F.lit(False)), "orders_per_staff below 1")
    )


def check_requests(requests: DataFrame) -> DataFrame:
    """Every request with ``invalid_reason`` (null when valid).  Matching is exact
    and case-sensitive."""
    return requests.withColumn("invalid_reason", _invalid_reason())


def valid_requests(requests: DataFrame) -> DataFrame:
    """Valid requests with their policy bounds (swapped when given in reverse) and period hours."""
    lo = F.least(F.col("min_staff"), F.col("max_staff"))
    hi = F.greatest(F.col("min_staff"), F.col("max_staff"))
    return (
        check_requests(requests)
        .where(F.col("invalid_reason").isNull())
        .select(
            "scenario_id", "place_id", "date", "disruption_type", "affected_shift",
            F.coalesce(F.col("num_calloffs"), F.lit(0)).alias("num_calloffs"),
            F.coalesce(F.col("demand_increase_pct"), F.lit(0)).alias("demand_increase_pct"),
            F.col("orders_per_staff").alias("ops"), lo.alias("lo"), hi.alias("hi"),
            _period_bound(F.col("affected_shift"), 0).alias("first_hour"),
            _period_bound(F.col("affected_shift"), 1).alias("last_hour"),
        )
    )


def invalid_requests(requests: DataFrame) -> DataFrame:
    return check_requests(requests).where(F.col("invalid_reason").isNotNull())


def _affected(schedule: DataFrame, requests: DataFrame) -> DataFrame:
    """Valid requests joined to their slots (equi-join on place and date, hour range)."""
    reqs = valid_requests(requests)
    slots = schedule.select("place_id", "date", "hour", "predicted_orders")
    joined = reqs.join(
        slots,
        (reqs.place_id == slots.place_id)
        & (reqs.date == slots.date)
        & slots.hour.between(reqs.first_hour, reqs.last_hour),
        "inner",
    ).select(reqs["*"], slots.hour, slots.predicted_orders)
    return joined.withColumn(
        "original_staff", staff_for_orders(F.col("predicted_orders"), F.col("ops"), F.col("lo"), F.col("hi"))
    )


def affected_slots(schedule: DataFrame, requests: DataFrame) -> DataFrame:
    return _affected(schedule, requests).select(
        "scenario_id", "place_id", "date", "hour", shift_of("hour").alias("shift"), "predicted_orders", "original_staff"
    )


def _replanned(schedule: DataFrame, requests: DataFrame) -> DataFrame:
    """Every affected slot with new orders and new staff under its request's rule.

    Call-offs add the absent staff, then clamp.  Demand rises scale the forecast
    by (1 + pct / 100) in double precision, round half to even, and restaff.
    """
    a = _affected(schedule, requests)
    call_off = F.col("disruption_type") == "call_off"
    factor = F.lit(1.0) + F.col("demand_increase_pct").cast("double") / F.lit(100.0)
    uplifted = F.rint(F.col("predicted_orders").cast("double") * factor).cast("long")
    new_orders = F.when(call_off, F.col("predicted_orders")).otherwise(uplifted)
    new_staff = F.when(
        call_off, clamp(F.col("original_staff") + F.col("num_calloffs"), F.col("lo"), F.col("hi")).cast("int")
    ).otherwise(staff_for_orders(new_orders, F.col("ops"), F.col("lo"), F.col("hi")))
    return a.withColumn("new_orders", new_orders).withColumn("new_staff", new_staff)


def replan_call_off(schedule: DataFrame, requests: DataFrame) -> DataFrame:
    return (
        _replanned(schedule, requests)
        .where(F.col("disruption_type") == "call_off")
        .select("scenario_id", "place_id", "date", "hour", "predicted_orders", "original_staff", "new_staff")
    )


def replan_demand_uplift(schedule: DataFrame, requests: DataFrame) -> DataFrame:
    return (
        _replanned(schedule, requests)
        .where(F.col("disruption_type").isin(*UPLIFT_TYPES))
        .select("scenario_id", "place_id", "date", "hour", "predicted_orders", "new_orders", "original_staff", "new_staff")
    )


def replan_changes(schedule: DataFrame, requests: DataFrame) -> DataFrame:
    """Slots whose staff a request changes (orders-only changes are left out)."""
    return (
        _replanned(schedule, requests)
        .where(F.col("new_staff") != F.col("original_staff"))
        .select(
            "scenario_id", "place_id", "date", "hour", shift_of("hour").alias("shift"),
            F.col("predicted_orders").alias("original_orders"), "new_orders", "original_staff", "new_staff",
            (F.col("new_staff") - F.col("original_staff")).alias("change"),
        )
    )


def replan_summary(schedule: DataFrame, requests: DataFrame, cost_per_staff_hour: int = DEFAULT_POLICY.cost_per_staff_hour) -> DataFrame:
    """One row per valid request, zeros when nothing is affected or changed:
    affected and changed slots, extra staff-hours, their cost and the new peak
    forecast (demand rises only)."""
    per_request = _replanned(schedule, requests).groupBy("scenario_id").agg(
        F.count(F.lit(1)).alias("_affected"),
        F.count_if(F.col("new_staff") != F.col("original_staff")).alias("_changed"),
        F.sum(F.col("new_staff") - F.col("original_staff")).alias("_extra"),
        F.max(F.when(F.col("disruption_type") != "call_off", F.col("new_orders"))).alias("new_peak_orders"),
    )
    reqs = valid_requests(requests).select("scenario_id", "place_id", "date", "disruption_type", "affected_shift")
    extra = F.coalesce(F.col("_extra"), F.lit(0)).cast("long")
    return reqs.join(per_request, "scenario_id", "left").select(
        "scenario_id", "place_id", "date", "disruption_type", "affected_shift",
        F.coalesce(F.col("_affected"), F.lit(0)).cast("long").alias("affected_slots"),
        F.coalesce(F.col("_changed"), F.lit(0)).cast("long").alias("changed_slots"),
        extra.alias("additional_staff_hours"),
        (extra * cost_per_staff_hour).cast("long").alias("cost"),
        F.col("new_peak_orders").cast("long").alias("new_peak_orders"),
    )


def with_replan_advice(summary: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the advice line of a re-plan: the call-off count to cover, or the new
    peak forecast to staff for, with the extra cost.  The advice quotes the
    request (a call-off of 3 says 3 even where the cap allows fewer)."""
    reqs = requests.select("scenario_id", F.coalesce(F.col("num_calloffs"), F.lit(0)).alias("_calloffs"))
    advice = F.when(
        F.col("disruption_type") == "call_off",
        F.format_string("Cover %d absent staff in the %s period; extra cost %d", F.col("_calloffs"), F.col("affected_shift"), F.col("cost")),
    ).otherwise(
        F.format_string("Staff for a peak of %d orders in the %s period; extra cost %d",
                        F.coalesce(F.col("new_peak_orders"), F.lit(0)), F.col("affected_shift"), F.col("cost"))
    )
    return summary.join(reqs, "scenario_id", "left").withColumn("advice", advice).drop("_calloffs")
