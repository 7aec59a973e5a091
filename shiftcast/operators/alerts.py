"""Staffing alerts raised from a schedule.

Rules work per place and day on :func:`daily_profile`, where ``avg_orders`` is
the unrounded mean of the day's forecast.  Every comparison is strict.  All
five rules are evaluated in one pass over the profile.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.functions.calendar import DINNER_HOURS, LUNCH_HOURS, in_hours, shift_of, yyyymmdd
from shiftcast.functions.staffing import DEFAULT_POLICY, StaffingPolicy

ALERT_COLUMNS = (
    "place_id", "id", "type", "severity", "date", "day_name", "hour", "shift",
    "current_metric", "predicted_metric", "action", "staff_needed", "additional_staff", "reduction", "cost",
)
ALERT_TYPES = ("demand_spike", "low_demand", "weekend_rush", "lunch_rush", "dinner_rush")
SEVERITY_ORDER = ("high", "medium", "low")

# Rule thresholds.
SPIKE_RATIO = 1.5
SPIKE_HIGH_RATIO = 2.0
SPIKE_MIN_ORDERS = 5
LOW_RATIO = 0.5
WEEKEND_MIN_ORDERS = 50
RUSH_RATIO = 1.3
LUNCH_ALERT_HOUR = 12
DINNER_ALERT_HOUR = 19


def daily_profile(schedule: DataFrame) -> DataFrame:
    """Per place and day: totals, mean, peak and low slots (earliest hour wins
    ties), staff range and the lunch and dinner peaks with their maximum staff.

    Peak and low come from ``min`` over (orders, hour) structs, so ties resolve
    the same way on any partitioning.
    """
    o, h, s = F.col("predicted_orders"), F.col("hour"), F.col("staff_needed")
    lunch, dinner = in_hours(h, LUNCH_HOURS), in_hours(h, DINNER_HOURS)
    prof = schedule.groupBy("place_id", "date").agg(
        F.first("day_name").alias("day_name"),
        F.sum(o).cast("long").alias("total_orders"),
        F.avg(o).alias("avg_orders"),
        F.min(F.struct((-o).alias("k"), h.alias("hour"), o.alias("orders"), s.alias("staff"))).alias("_peak"),
        F.min(F.struct(o.alias("k"), h.alias("hour"), o.alias("orders"), s.alias("staff"))).alias("_low"),
        F.min(s).alias("min_staff"),
        F.max(s).alias("max_staff"),
        F.max(F.when(lunch, o)).cast("long").alias("lunch_peak"),
        F.max(F.when(lunch, s)).alias("lunch_max_staff"),
        F.max(F.when(dinner, o)).cast("long").alias("dinner_peak"),
        F.max(F.when(dinner, s)).alias("dinner_max_staff"),
    )
    return prof.select(
        "place_id", "date", "day_name", "total_orders", "avg_orders",
        F.col("_peak.hour").alias("peak_hour"), F.col("_peak.orders").cast("long").alias("peak_orders"),
        F.col("_peak.staff").alias("peak_staff"),
        F.col("_low.hour").alias("low_hour"), F.col("_low.orders").cast("long").alias("low_orders"),
        F.col("_low.staff").alias("low_staff"),
        "min_staff", "max_staff", "lunch_peak", "lunch_max_staff", "dinner_peak", "dinner_max_staff",
    )


def _alert(
    *, id_: Column, type_: str, severity: Column | str, hour: Column | None, shift: Column | str,
    current: Column | None, predicted: Column, action: str, staff: Column,
    additional: Column | None = None, reduction: Column | None = None, cost: Column | None = None,
) -> Column:
    def lit(x, t):
        if x is None:
            return F.lit(None).cast(t)
        return (F.lit(x) if isinstance(x, str) else x).cast(t)

    return F.struct(
        id_.alias("id"),
        F.lit(type_).alias("type"),
        lit(severity, "string").alias("severity"),
        F.col("date").alias("date"),
        F.col("day_name").alias("day_name"),
        lit(hour, "int").alias("hour"),
        lit(shift, "string").alias("shift"),
        lit(current, "long").alias("current_metric"),
        lit(predicted, "long").alias("predicted_metric"),
        F.lit(action).alias("action"),
        lit(staff, "int").alias("staff_needed"),
        lit(additional, "int").alias("additional_staff"),
        lit(reduction, "int").alias("reduction"),
        lit(cost, "int").alias("cost"),
    )


def _trunc(c: Column) -> Column:
    return c.cast("long")


def spike_rule(policy: StaffingPolicy = DEFAULT_POLICY) -> tuple[Column, Column]:
    avg, peak = F.col("avg_orders"), F.col("peak_orders")
    fires = (peak > SPIKE_RATIO * avg) & (peak > SPIKE_MIN_ORDERS)
    additional = F.greatest(F.col("peak_staff") - F.lit(policy.lo), F.lit(0))
    alert = _alert(
        id_=F.format_string("spike_%s_%d", yyyymmdd("date"), F.col("peak_hour")),
        type_="demand_spike",
        severity=F.when(peak > SPIKE_HIGH_RATIO * avg, "high").otherwise("medium"),
        hour=F.col("peak_hour"), shift=shift_of("peak_hour"),
        current=_trunc(avg), predicted=peak, action="increase_staff",
        staff=F.col("peak_staff"), additional=additional, cost=additional * policy.cost_per_staff_hour,
    )
    return fires, alert


def low_demand_rule(policy: StaffingPolicy = DEFAULT_POLICY, basis: str = "scheduled") -> tuple[Column, Column]:
    """``basis='scheduled'`` compares the scheduled (clamped) staff of the low hour,
    which cannot fire while staff is at least a minimum above 1; ``basis='required'``
    compares the unclamped need ``max(1, ceil(low_orders / orders_per_staff))``."""
    if basis == "scheduled":
        need = F.greatest(F.lit(1), F.col("low_staff"))
    elif basis == "required":
        need = F.greatest(F.lit(1), F.ceil(F.col("low_orders") / F.lit(float(policy.orders_per_staff))).cast("int"))
    else:
        raise ValueError(f"unknown basis {basis!r}")
    reduction = F.lit(policy.lo) - need
    fires = (F.col("low_orders") < LOW_RATIO * F.col("avg_orders")) & (reduction > 0)
    alert = _alert(
        id_=F.format_string("low_%s_%d", yyyymmdd("date"), F.col("low_hour")),
        type_="low_demand", severity="low",
        hour=F.col("low_hour"), shift=shift_of("low_hour"),
        current=F.lit(policy.lo), predicted=F.col("low_orders"), action="reduce_staff",
        staff=need, reduction=reduction, cost=reduction * policy.cost_per_staff_hour,
    )
    return fires, alert


def weekend_rule() -> tuple[Column, Column]:
    fires = F.col("day_name").isin("Saturday", "Sunday") & (F.col("total_orders") > WEEKEND_MIN_ORDERS)
    alert = _alert(
        id_=F.concat(F.lit("weekend_"), yyyymmdd("date")),
        type_="weekend_rush", severity="medium", hour=None, shift="All Day",
        current=None, predicted=F.col("total_orders"), action="prepare_weekend", staff=F.col("max_staff"),
    )
    return fires, alert


def lunch_rule() -> tuple[Column, Column]:
    fires = F.col("lunch_peak") > RUSH_RATIO * F.col("avg_orders")
    alert = _alert(
        id_=F.concat(F.lit("lunch_"), yyyymmdd("date")),
        type_="lunch_rush", severity="medium", hour=F.lit(LUNCH_ALERT_HOUR), shift="Afternoon",
        current=_trunc(F.col("avg_orders")), predicted=F.col("lunch_peak"), action="prepare_lunch",
        staff=F.col("lunch_max_staff"),
    )
    return fires, alert


def dinner_rule() -> tuple[Column, Column]:
    fires = F.col("dinner_peak") > RUSH_RATIO * F.col("avg_orders")
    alert = _alert(
        id_=F.concat(F.lit("dinner_"), yyyymmdd("date")),
        type_="dinner_rush", severity="medium", hour=F.lit(DINNER_ALERT_HOUR), shift="Evening",
        current=_trunc(F.col("avg_orders")), predicted=F.col("dinner_peak"), action="prepare_dinner",
        staff=F.col("dinner_max_staff"),
    )
    return fires, alert


_RULES: dict = {}


def _rules(policy: StaffingPolicy, low_basis: str):
    """The five rules as (condition, alert) columns.

    Column expressions are plain descriptions, independent of any DataFrame,
    so they are built once per Spark context and reused: assembling them
    takes hundreds of calls into the JVM.
    """
    key = (id(SparkContext._active_spark_context), policy, low_basis)
    if key not in _RULES:
        _RULES[key] = [spike_rule(policy), low_demand_rule(policy, low_basis), weekend_rule(), lunch_rule(), dinner_rule()]
    return _RULES[key]


def _fire(profile: DataFrame, rules) -> DataFrame:
    """Evaluate rules in one pass: an array of the alerts that fired, exploded."""
    fired = F.array_compact(F.array(*[F.when(fires, alert) for fires, alert in rules]))
    return profile.select("place_id", F.explode(fired).alias("_a")).select("place_id", "_a.*").select(*ALERT_COLUMNS)


def spike_alerts(profile: DataFrame, policy: StaffingPolicy = DEFAULT_POLICY) -> DataFrame:
    return _fire(profile, _rules(policy, "scheduled")[0:1])


def low_demand_alerts(profile: DataFrame, policy: StaffingPolicy = DEFAULT_POLICY, basis: str = "required") -> DataFrame:
    return _fire(profile, _rules(policy, basis)[1:2])


def weekend_alerts(profile: DataFrame) -> DataFrame:
    return _fire(profile, _rules(DEFAULT_POLICY, "scheduled")[2:3])


def lunch_alerts(profile: DataFrame) -> DataFrame:
    return _fire(profile, _rules(DEFAULT_POLICY, "scheduled")[3:4])


def dinner_alerts(profile: DataFrame) -> DataFrame:
    return _fire(profile, _rules(DEFAULT_POLICY, "scheduled")[4:5])


def _rank_of(values, c: Column) -> Column:
    expr = None
    for i, v in enumerate(values, start=1):
        expr = F.when(c == v, i) if expr is None else expr.when(c == v, i)
    return expr


def alert_feed(profile: DataFrame, policy: StaffingPolicy = DEFAULT_POLICY, low_basis: str = "scheduled") -> DataFrame:
    """All five rules, numbered per place: severity high > medium > low, then date,
    then rule order.  The window is per place and holds at most five alerts per
    planned day, so no place can overload one task."""
    alerts = _fire(profile, _rules(policy, low_basis))
    w = Window.partitionBy("place_id").orderBy(
        _rank_of(SEVERITY_ORDER, F.col("severity")), F.col("date"), _rank_of(ALERT_TYPES, F.col("type"))
    )
    return alerts.withColumn("alert_rank", F.row_number().over(w).cast("int"))


def alert_summary(schedule: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per schedule place (zeros when it has no alert): alert counts by severity,
    total orders, truncated mean daily orders, peak staff and labour hours."""
    sched = schedule.groupBy("place_id").agg(
        F.sum("predicted_orders").cast("long").alias("total_orders"),
        F.countDistinct("date").alias("_days"),
        F.max("staff_needed").alias("peak_staff"),
        F.sum("staff_needed").cast("long").alias("labour_hours"),
    )
    counts = alerts.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("total_alerts"),
        F.count_if(F.col("severity") == "high").alias("high"),
        F.count_if(F.col("severity") == "medium").alias("medium"),
        F.count_if(F.col("severity") == "low").alias("low"),
    )

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return sched.join(counts, "place_id", "left").select(
        "place_id", z("total_alerts"), z("high"), z("medium"), z("low"), "total_orders",
        (F.col("total_orders") / F.col("_days")).cast("long").alias("avg_daily_orders"),
        "peak_staff", "labour_hours",
    )


def with_alert_text(alerts: DataFrame) -> DataFrame:
    """Add planner-facing text to alert rows: title, description, message, the
    risk of ignoring the alert and, where it has one, the cost impact."""
    t = F.col("type")
    day = F.concat_ws(" ", F.col("day_name"), F.date_format("date", "yyyy-MM-dd"))
    title = (
        F.when(t == "demand_spike", F.format_string("Demand spike at %d:00", F.col("hour")))
        .when(t == "low_demand", F.format_string("Quiet hour at %d:00", F.col("hour")))
        .when(t == "weekend_rush", F.lit("Busy weekend day"))
        .when(t == "lunch_rush", F.lit("Lunch rush"))
        .when(t == "dinner_rush", F.lit("Dinner rush"))
    )
    description = (
        F.when(t == "demand_spike", F.format_string("%d orders forecast against a daily hourly mean of %d", F.col("predicted_metric"), F.col("current_metric")))
        .when(t == "low_demand", F.format_string("Only %d orders forecast; %d staff are scheduled", F.col("predicted_metric"), F.col("current_metric")))
        .when(t == "weekend_rush", F.format_string("%d orders forecast for the day", F.col("predicted_metric")))
        .otherwise(F.format_string("Peak of %d orders against a daily hourly mean of %d", F.col("predicted_metric"), F.col("current_metric")))
    )
    message = (
        F.when(t == "demand_spike", F.format_string("Add %d staff for this hour (%d in total)", F.col("additional_staff"), F.col("staff_needed")))
        .when(t == "low_demand", F.format_string("Release %d staff for this hour", F.col("reduction")))
        .otherwise(F.format_string("Plan for up to %d staff", F.col("staff_needed")))
    )
    risk = (
        F.when(t == "low_demand", F.lit("Idle staff cost without matching orders"))
        .otherwise(F.lit("Longer waits and lost orders if understaffed"))
    )
    cost = (
        F.when(t == "demand_spike", F.format_string("Extra cost %d", F.col("cost")))
        .when(t == "low_demand", F.format_string("Saving %d", F.col("cost")))
    )
    return alerts.withColumns(
        {"title": title, "description": F.concat_ws(" - ", day, description), "message": message,
         "risk_if_ignored": risk, "cost_impact": cost}
    )
