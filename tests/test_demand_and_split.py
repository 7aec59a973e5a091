"""Hourly demand, calendar features and the chronological split."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shiftcast.functions.calendar import shift_of, with_calendar_features
from shiftcast.operators.demand import hourly_demand_from_raw
from shiftcast.operators.features import chronological_split
from shiftcast.sources.tables import RAW_SCHEMAS


def _orders(spark, rows):
    full = []
    for r in rows:
        id_, place, created, updated = r
        full.append((id_, place, None, created, updated, 1.0, "completed", "table", None, None, dt.datetime(2024, 1, 1), None, None, None))
    return spark.createDataFrame(full, RAW_SCHEMAS["fct_orders"])


def test_demand_counts_each_order_once_in_its_latest_slot(spark):
    t = int(dt.datetime(2024, 1, 2, 10, 59, 59, tzinfo=dt.timezone.utc).timestamp())
    rows = [
        (1, 10, t, 100),
        (1, 10, t, 100),            # exact copy
        (2, 10, t + 1, 100),        # 11:00:00, next hour
        (3, 10, t, 100),
        (3, 11, t + 7200, 200),     # later version moves place and hour
        (4, None, t, 100),          # no place
        (5, 10, None, 100),         # no time
        (6, 10, 5_000_000_000, 1),  # time out of range
        (7, 10, t, None),
        (7, 12, t, 50),             # a dated version beats a null one
    ]
    got = sorted(tuple(r) for r in hourly_demand_from_raw(_orders(spark, rows)).collect())
    assert got == [
        (10, dt.date(2024, 1, 2), 10, "Tuesday", 1),
        (10, dt.date(2024, 1, 2), 11, "Tuesday", 1),
        (11, dt.date(2024, 1, 2), 12, "Tuesday", 1),
        (12, dt.date(2024, 1, 2), 10, "Tuesday", 1),
    ]


def test_calendar_features_on_iso_week_boundary(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3), 14), (dt.date(2024, 2, 17), 18)], "date DATE, hour INT")
    rows = with_calendar_features(df).collect()
    assert (rows[0]["day_of_week"], rows[0]["week_of_year"], rows[0]["is_weekend"], rows[0]["is_lunch"]) == (6, 53, 1, 1)
    assert (rows[1]["day_of_week"], rows[1]["week_of_year"], rows[1]["is_dinner"], rows[1]["day_of_month"]) == (5, 7, 1, 17)


def test_flags_and_shifts_change_at_their_bounds(spark):
    hours = [5, 6, 11, 12, 14, 15, 16, 17, 18, 21, 22]
    df = spark.createDataFrame([(dt.date(2024, 1, 1), h) for h in hours], "date DATE, hour INT")
    rows = with_calendar_features(df).withColumn("shift", shift_of("hour")).collect()
    assert [r["is_lunch"] for r in rows] == [0, 0, 1, 1, 1, 0, 0, 0, 0, 0, 0]
    assert [r["is_dinner"] for r in rows] == [0, 0, 0, 0, 0, 0, 0, 0, 1, 1, 0]
    assert [r["shift"] for r in rows] == [
        "Night", "Morning", "Morning", "Afternoon", "Afternoon", "Afternoon", "Afternoon", "Evening", "Evening", "Evening", "Night",
    ]


def test_split_is_exact_for_any_partitioning(spark):
    rows = [(p, dt.date(2024, 1, 1 + d), h, "x", 1) for d in range(3) for p in (2, 1) for h in (9, 8)]
    demand = spark.createDataFrame(rows[:11], "place_id BIGINT, date DATE, hour INT, weekday STRING, orders BIGINT")
    for parts in (1, 3, 7):
        out = chronological_split(demand.repartition(parts)).collect()
        train = sorted((r["date"], r["place_id"], r["hour"]) for r in out if r["split"] == "train")
        assert len(train) == 8
        everything = sorted((r["date"], r["place_id"], r["hour"]) for r in out)
        assert train == everything[:8]


def test_split_of_one_row_is_all_test(spark):
    demand = spark.createDataFrame([(1, dt.date(2024, 1, 1), 9, "x", 1)], "place_id BIGINT, date DATE, hour INT, weekday STRING, orders BIGINT")
    assert [r["split"] for r in chronological_split(demand).collect()] == ["test"]
    assert chronological_split(demand.where(F.lit(False))).count() == 0


def test_demand_needs_place_and_time_columns(spark):
    import pytest

    df = spark.createDataFrame([(1, 2)], "id BIGINT, updated BIGINT")
    with pytest.raises(ValueError, match="place_id"):
        hourly_demand_from_raw(df)
