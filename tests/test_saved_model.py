"""Forecasts from a saved forest, for chosen places and days."""

from __future__ import annotations

import datetime as dt

from shiftcast.functions.staffing import StaffingPolicy
from shiftcast.operators.model import predict_demand
from shiftcast.operators.schedule import forecast_grid
from shiftcast.plans import inputs
from shiftcast.plans.schedule_jobs import answer_planning_requests, schedule_from_saved_model
from shiftcast.sources.tables import read_table


def test_a_saved_forest_plans_as_the_fitted_one(spark, odd_dir):
    fitted = inputs.model(spark, odd_dir, "all")
    demand = inputs.demand(spark, odd_dir)
    places = demand.select("place_id").distinct().orderBy("place_id").limit(2)
    start = dt.date(2030, 1, 7)
    saved = inputs.model_path(spark, odd_dir, "all")
    got = schedule_from_saved_model(spark, odd_dir, saved, start, 2, places, StaffingPolicy(min_staff=3)).collect()
    expected = predict_demand(fitted, forecast_grid(demand, start, 2, places)).collect()
    key = lambda r: (r["place_id"], r["date"], r["hour"], r["predicted_orders"])
    assert sorted(map(key, got)) == sorted(map(key, expected))
    assert len(got) == 2 * 2 * 18 and min(r["staff_needed"] for r in got) >= 3


def test_every_planning_request_is_answered_by_its_own_policy(spark, odd_dir):
    asked = read_table(spark, odd_dir, "disruption_requests").where("place_id is not null and date is not null and orders_per_staff >= 1")
    policies = {r["scenario_id"]: r for r in asked.collect()}
    rows = answer_planning_requests(spark, odd_dir).collect()
    assert len(rows) == len({(r["scenario_id"], r["date"], r["hour"]) for r in rows}) == 7 * 18 * len(policies)
    forecasts = {}
    for r in rows:
        policy = policies[r["scenario_id"]]
        low, high = sorted((policy["min_staff"], policy["max_staff"]))
        assert r["staff_needed"] == min(max(-(-r["predicted_orders"] // policy["orders_per_staff"]), low), high)
        assert forecasts.setdefault((r["place_id"], r["date"], r["hour"]), r["predicted_orders"]) == r["predicted_orders"]
