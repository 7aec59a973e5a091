"""Alerts that fire, clicks that count and schedules that are refused, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from shiftcast.functions.staffing import StaffingPolicy
from shiftcast.operators import alerts as A
from shiftcast.operators.adjustments import accepted_alerts
from shiftcast.operators.schedule import ScheduleRejected, build_schedule, publish_schedule, validate_schedule

MONDAY = dt.date(2024, 1, 8)


def planned(spark, orders: dict[int, int], usual: int = 2, policy: StaffingPolicy = StaffingPolicy()):
    """One place's Monday with ``usual`` orders an hour but for the given hours."""
    rows = [(7, MONDAY, hour, 0, 8, 1, 2, 0, 0, 0, orders.get(hour, usual)) for hour in range(6, 24)]
    calendar = "day_of_week INT, day_of_month INT, month INT, week_of_year INT, is_weekend INT, is_lunch INT, is_dinner INT"
    return build_schedule(spark.createDataFrame(rows, f"place_id BIGINT, date DATE, hour INT, {calendar}, predicted_orders BIGINT"), policy)


def test_a_spike_at_lunch_fires_both_alerts(spark):
    # 17 hours of 2 orders and one of 40: 74 orders, 4.1 an hour; 40 orders need 5 staff, 3 above the minimum.
    profile = A.daily_profile(planned(spark, {12: 40})).cache()
    spike = A.spike_alerts(profile).first()
    assert (spike["id"], spike["severity"], spike["current_metric"], spike["predicted_metric"]) == ("spike_20240108_12", "high", 4, 40)
    assert (spike["staff_needed"], spike["additional_staff"], spike["cost"]) == (5, 3, 45)
    lunch = A.lunch_alerts(profile).first()
    assert (lunch["id"], lunch["predicted_metric"], lunch["staff_needed"]) == ("lunch_20240108", 40, 5)
    assert A.dinner_alerts(profile).count() == A.weekend_alerts(profile).count() == 0


def test_a_quiet_hour_fires_when_it_needs_less_than_the_minimum(spark):
    # 17 hours of 10 orders and one of 1, which one person could serve instead of two.
    low = A.low_demand_alerts(A.daily_profile(planned(spark, {9: 1}, usual=10))).first()
    assert (low["id"], low["predicted_metric"], low["staff_needed"], low["reduction"], low["cost"]) == ("low_20240108_9", 1, 1, 1, 15)


def test_clicks_before_the_last_clear_do_not_count(spark):
    at = lambda minute: dt.datetime(2024, 1, 8, 9, minute)
    alerts = spark.createDataFrame(
        [(7, "a", "lunch_rush", MONDAY), (7, "b", "dinner_rush", MONDAY), (8, "a", "lunch_rush", MONDAY)],
        "place_id BIGINT, id STRING, type STRING, date DATE",
    )
    clicks = spark.createDataFrame(
        [
            (1, 7, "a", "apply", at(0)),
            (2, 7, None, "clear_all", at(1)),
            (3, 7, "b", "apply", at(1)),  # same minute as the clearing, but after it
            (4, 7, "b", "apply", at(2)),
            (5, 7, "unknown", "apply", at(3)),
            (6, 8, "a", "apply", at(0)),  # the other place's clearing doesn't matter here
        ],
        "action_id BIGINT, place_id BIGINT, alert_id STRING, action STRING, clicked_at TIMESTAMP",
    )
    rows = accepted_alerts(alerts, clicks).orderBy("place_id").collect()
    assert [(r["place_id"], r["alert_id"], r["apply_order"], r["clicked_at"]) for r in rows] == [(7, "b", 1, at(1)), (8, "a", 1, at(0))]


def test_a_schedule_with_a_gap_or_wrong_staff_is_refused(spark):
    good = planned(spark, {12: 40})
    assert validate_schedule(good).first()["valid"]
    for bad, fault in ((good.where("hour <> 9"), "missing_slots"), (good.replace(5, 4, ["staff_needed"]), "bad_staff")):
        assert validate_schedule(bad).first()[fault] == 1
        path = os.path.join(tempfile.mkdtemp(prefix="run-"), "schedule")
        with pytest.raises(ScheduleRejected):
            publish_schedule(bad, path)
        assert not os.path.exists(path)
