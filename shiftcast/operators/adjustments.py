"""Applying accepted alerts to a schedule.

Planners accept alerts by clicking them.  Accepted alerts expand into hourly
staff increments; the live schedule adds them all up (capped at the policy
maximum), while the adjustment ledger keeps only the first effective action
per slot, which is what export and cost use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.functions.calendar import DINNER_HOURS, LUNCH_HOURS
from shiftcast.functions.staffing import DEFAULT_POLICY, StaffingPolicy, round_half_up

# Hours a weekend-rush alert raises: late morning to lunch, and dinner.
WEEKEND_HOURS = ((10, 14), (18, 21))


def accepted_alerts(alerts: DataFrame, clicks: DataFrame) -> DataFrame:
    """The alerts each place accepted, numbered in click order.

    Per place, clicks run in (clicked_at, action_id) order; only 'apply' clicks
    after the place's last 'clear_all' count, and only when the alert id matches
    an alert of that place exactly.  Repeated clicks count once, at the first.
    The last clear-all is an aggregate per place and the first click an
    aggregate per alert, so a place with very many clicks never needs one task.
    """
    order_key = F.struct(F.col("clicked_at"), F.col("action_id"))
    last_clear = (
        clicks.where(F.col("action") == "clear_all")
        .groupBy("place_id")
        .agg(F.max(order_key).alias("_cleared"))
    )
    applies = clicks.where(F.col("action") == "apply").join(last_clear, "place_id", "left")
    live = applies.where(F.col("_cleared").isNull() | (order_key > F.col("_cleared")))
    known = alerts.select("place_id", F.col("id").alias("alert_id"), "type", "date")
    matched = live.join(known, ["place_id", "alert_id"], "inner")
    first = matched.groupBy("place_id", "alert_id").agg(
        F.min(F.struct(F.col("clicked_at"), F.col("action_id"))).alias("_first"),
        F.first("type").alias("type"),
        F.first("date").alias("date"),
    )
    # Per place this window holds at most one row per alert of the plan.
    w = Window.partitionBy("place_id").orderBy(F.col("_first.clicked_at"), F.col("_first.action_id"))
    return first.select(
        "place_id", "alert_id", "type", "date",
        F.row_number().over(w).cast("int").alias("apply_order"),
        F.col("_first.clicked_at").alias("clicked_at"),
    )


def _hours(bounds) -> F.Column:
    return F.sequence(F.lit(bounds[0]), F.lit(bounds[1]))


def expand_actions(accepted: DataFrame, alerts: DataFrame, schedule: DataFrame, policy: StaffingPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per accepted alert and hour it raises, on the alert's date, with the increment.

    Spikes raise their own hour by the additional staff (at least 1); weekend
    rushes raise 10-14 and 18-21 by 1; lunch and dinner rushes raise their
    windows by max(1, staff - minimum).  Reductions are never applied.  Only
    hours the schedule has for that place and date are kept.
    """
    a = accepted.select("place_id", "alert_id", "apply_order").join(
        alerts.select("place_id", F.col("id").alias("alert_id"), "type", "date", "hour", "staff_needed", "additional_staff"),
        ["place_id", "alert_id"],
        "inner",
    )
    t = F.col("type")
    rush_inc = F.greatest(F.lit(1), F.col("staff_needed") - F.lit(policy.lo))
    hours = (
        F.when(t == "demand_spike", F.array(F.col("hour")))
        .when(t == "weekend_rush", F.concat(_hours(WEEKEND_HOURS[0]), _hours(WEEKEND_HOURS[1])))
        .when(t == "lunch_rush", _hours(LUNCH_HOURS))
        .when(t == "dinner_rush", _hours(DINNER_HOURS))
    )
    inc = (
        F.when(t == "demand_spike", F.greatest(F.lit(1), F.coalesce(F.col("additional_staff"), F.lit(0))))
        .when(t == "weekend_rush", F.lit(1))
        .otherwise(rush_inc)
    )
    rows = a.where(hours.isNotNull()).select(
        "place_id", "alert_id", "apply_order", "date", F.explode(hours).alias("hour"), inc.cast("int").alias("increment")
    )
    slots = schedule.select("place_id", "date", "hour")
    return rows.join(slots, ["place_id", "date", "hour"], "left_semi").select(
        "place_id", "alert_id", "apply_order", "date", "hour", "increment"
    )


def live_schedule(schedule: DataFrame, actions: DataFrame, policy: StaffingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every accepted action applied, overlapping ones summed, capped at the maximum.

    Increments are positive, so capping after each step equals capping the sum.
    """
    per_slot = actions.groupBy("place_id", "date", "hour").agg(F.sum("increment").alias("_inc"))
    s = schedule.select("place_id", "date", "hour", F.col("staff_needed").alias("original_staff"))
    live = F.least(F.col("original_staff") + F.coalesce(F.col("_inc"), F.lit(0)), F.lit(policy.hi))
    return s.join(per_slot, ["place_id", "date", "hour"], "left").select(
        "place_id", "date", "hour", "original_staff", F.when(F.col("original_staff").isNotNull(), live).cast("int").alias("live_staff")
    )


def adjustment_ledger(schedule: DataFrame, actions: DataFrame, policy: StaffingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per touched slot, the action with the lowest apply_order decides; slots
    whose staff does not change (already at the cap) get no row."""
    first = actions.groupBy("place_id", "date", "hour").agg(
        F.min(F.struct("apply_order", "increment", "alert_id")).alias("_a")
    )
    s = schedule.select("place_id", "date", "hour", "day_name", "shift", F.col("staff_needed").alias("original_staff"))
    new_staff = F.least(F.col("original_staff") + F.col("_a.increment"), F.lit(policy.hi)).cast("int")
    return (
        s.join(first, ["place_id", "date", "hour"], "inner")
        .select(
            "place_id", "date", "hour", "day_name", "shift", "original_staff",
            new_staff.alias("new_staff"), F.col("_a.alert_id").alias("alert_id"),
        )
        .withColumn("change", F.col("new_staff") - F.col("original_staff"))
        .where(F.col("change") != 0)
        .select("place_id", "date", "hour", "day_name", "shift", "original_staff", "new_staff", "change", "alert_id")
    )


def overlay_adjustments(schedule: DataFrame, ledger: DataFrame) -> DataFrame:
    """The schedule with ledger staff where a ledger row exists (the exported plan)."""
    led = ledger.select("place_id", "date", "hour", F.col("new_staff").alias("_new"))
    return schedule.join(led, ["place_id", "date", "hour"], "left").select(
        "place_id", "date", "hour", "day_name", "shift", "predicted_orders",
        F.coalesce(F.col("_new"), F.col("staff_needed")).cast("int").alias("staff_needed"),
        F.col("_new").isNotNull().alias("adjusted"),
    )


def adjusted_kpis(live: DataFrame) -> DataFrame:
    """Mean live staff (1 decimal, half up) and peak live staff per place."""
    return live.groupBy("place_id").agg(
        round_half_up(F.avg("live_staff"), 1).alias("avg_staff"), F.max("live_staff").alias("peak_staff")
    )


def adjustment_impact(schedule: DataFrame, ledger: DataFrame, policy: StaffingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per schedule place: ledger rows, added staff-hours and cost (zeros without adjustments)."""
    places = schedule.select("place_id").distinct()
    per = ledger.groupBy("place_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("change").alias("_sum"))
    added = F.coalesce(F.col("_sum"), F.lit(0)).cast("long")
    return places.join(per, "place_id", "left").select(
        "place_id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("adjustments"),
        added.alias("added_staff_hours"),
        (added * policy.cost_per_staff_hour).cast("long").alias("cost"),
    )
