"""Roster, live warnings, labour cost, item forecast and imported histories."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shiftcast.operators import roster as R
from shiftcast.plans import demand_jobs, roster_jobs, schedule_jobs
from shiftcast.plans import reference_sql as SQL
from shiftcast.sources.tables import RAW_SCHEMAS, read_table
from shiftcast.streaming import overload_stream
from shiftcast.streaming.overload_stream import start_overload_stream
from tests.conftest import assert_same_rows, data_root, duck_for

MONDAY = 1704672000  # 2024-01-08 00:00 UTC


def shifts(spark, rows):
    """Made-up shifts (id, place, employee, start hour, end hour, status) from Monday on."""
    made = [(i, p, e, int(MONDAY + 3600 * a), int(MONDAY + 3600 * b), status, 0, i) for i, p, e, a, b, status in rows]
    return spark.createDataFrame(made, RAW_SCHEMAS["staff_shifts"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_costs_and_warnings_equal_their_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    cost = roster_jobs.weekly_labour_cost(spark, path)
    assert cost.count() > 0
    assert_same_rows(cost.withColumns({"sales": F.round("sales", 4), "labour_pct": F.round("labour_pct", 6)}), duck_for(path), SQL.WEEKLY_LABOUR_COST)
    assert_same_rows(roster_jobs.live_overload_warnings(spark, path, tempfile.mkdtemp(prefix="run-")), duck_for(path), SQL.OVERLOAD_WARNINGS)


def test_only_whole_hours_count_once_per_employee(spark):
    rows = [(1, 7, 1, 6.5, 9, "planned"), (2, 7, 1, 8, 10, None), (3, 7, 2, 8, 9, " Called_Off "), (4, 8, 1, 8, 9, "planned"), (5, 7, None, 8, 9, "planned"), (6, 7, 3, 23, 26, "x")]
    on_duty = R.rostered_staff(shifts(spark, rows), dt.date(2024, 1, 8), dt.date(2024, 1, 8))
    assert sorted((r["place_id"], r["hour"], r["rostered_staff"]) for r in on_duty.collect()) == [(7, 7, 1), (7, 8, 1), (7, 9, 1), (7, 23, 1), (8, 8, 1)]
    hours = {(r["place_id"], str(r["week_start"])): r["staff_hours"] for r in R.weekly_staff_hours(shifts(spark, [*rows, (7, 8, 1, 166, 170, "x")])).collect()}
    assert hours == {(7, "2024-01-08"): 6.5, (8, "2024-01-08"): 3.0, (8, "2024-01-15"): 2.0}


def test_the_first_order_too_many_warns_and_a_restart_changes_nothing(spark):
    landing, root = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    nine = MONDAY + 9 * 3600
    arrived = lambda seconds: dt.datetime.fromtimestamp(nine + seconds, dt.timezone.utc).replace(tzinfo=None)
    rows = [(i, 7, None, nine, None, 1.0, "x", "y", None, None, arrived(60 * i), None, None, None) for i in range(12)]
    rows += [rows[3], (50, 7, None, nine, None, 1.0, "x", "y", None, None, arrived(3600), None, None, None)]
    orders, staff = spark.createDataFrame(rows, RAW_SCHEMAS["fct_orders"]), shifts(spark, [(1, 7, 1, 9, 10, "planned")])
    found = []
    for part in ("id < 5", "id >= 5", None):
        if part:
            orders.where(part).coalesce(1).write.mode("append").parquet(landing)
        query, warnings = start_overload_stream(spark, landing, staff, root)
        query.awaitTermination()
        found.append([tuple(r) for r in warnings().collect()])
    assert found == [[], *[[(7, dt.date(2024, 1, 8), 9, 1, 12, arrived(480))]] * 2]


def test_the_roster_is_cleaned_once_for_all_batches(spark, monkeypatch):
    """Orders of three days in four files, each file a batch; the last day's staff are needed twice."""
    landing, root = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for file, day in enumerate((0, 1, 2, 2)):
        at = MONDAY + 86400 * day + 9 * 3600
        arrived = dt.datetime.fromtimestamp(at + file, dt.timezone.utc).replace(tzinfo=None)
        rows = [(100 * file + i, 7, None, at, None, 1.0, "x", "y", None, None, arrived, None, None, None) for i in range(5 + day)]
        spark.createDataFrame(rows, RAW_SCHEMAS["fct_orders"]).coalesce(1).write.mode("append").parquet(landing)
    cleaned, finish, arriving = [], R.finish_table, overload_stream.arriving_orders
    monkeypatch.setattr(R, "finish_table", lambda df: cleaned.append(df) or finish(df))
    monkeypatch.setattr(overload_stream, "arriving_orders", lambda session, source: arriving(session, source, 1))
    staff = shifts(spark, [(1, 7, 1, 10, 11, "planned"), (2, 7, 2, 57, 58, "planned")])
    query, warnings = start_overload_stream(spark, landing, staff, root)
    query.awaitTermination()
    found = sorted((str(r["date"]), r["hour"], r["rostered_staff"], r["orders"]) for r in warnings().collect())
    assert found == [("2024-01-08", 9, 0, 5), ("2024-01-10", 9, 1, 14)]
    assert len(cleaned) == 1


def test_coverage_and_item_forecast_follow_the_schedule(spark, sf_dir):
    coverage = roster_jobs.roster_coverage(spark, sf_dir)
    schedule = schedule_jobs.forecast_all_places(spark, sf_dir)
    assert coverage.count() == schedule.count() and coverage.where("rostered_staff > 0").count() > 0
    wrong = "shortage <> greatest(0, staff_needed - rostered_staff) or surplus <> greatest(0, rostered_staff - staff_needed) or (alert_level is null) <> (shortage = 0)"
    assert coverage.where(wrong).isEmpty()
    units = schedule_jobs.weekly_item_forecast(spark, sf_dir, os.path.join(tempfile.mkdtemp(prefix="run-"), "schedule"))
    per_place = units.groupBy("place_id").agg(F.min(F.round(F.expr("expected_units / units_per_order"), 6)).alias("a"), F.max(F.round(F.expr("expected_units / units_per_order"), 6)).alias("b"))
    expected = {r[0]: r[1] for r in schedule.groupBy("place_id").agg(F.sum("predicted_orders")).collect()}
    assert all(r["a"] == r["b"] == expected[r["place_id"]] for r in per_place.collect())
    top = demand_jobs.most_ordered_items(spark, sf_dir).select("place_id", "item_id", F.col("units").alias("units_sold"))
    assert top.exceptAll(units.select("place_id", "item_id", "units_sold")).isEmpty()


@pytest.mark.parametrize("rows", ["", "x,2024-01-08,9,7.0,4\nx,2024-01-09,9,7.0,5\n" * 1])
def test_an_imported_history_is_planned_from(spark, rows):
    folder = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, "history.csv"), "w", encoding="utf-8") as file:
        file.write("source,date,hour,place_id,orders\n" + rows)
    history = demand_jobs.import_demand_history(spark, os.path.join(folder, "history.csv"), folder)
    assert [(r["place_id"], r["weekday"], r["orders"]) for r in history.orderBy("date").collect()] == ([(7, "Monday", 4), (7, "Tuesday", 5)] if rows else [])
    assert schedule_jobs.forecast_all_places(spark, folder).count() == (126 if rows else 0)
